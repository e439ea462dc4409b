"""Job tests with small hand-written inputs and expected results. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from siftwell.jobs.indexes import ADDRESS, PROFILE
from siftwell.jobs.registry import JOBS
from tests.support import assert_same_rows, write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_event(
    seq: int, entity_id: int, op: str = "update", entity: str = "profile", **values: str
) -> dict:
    payload = None if op == "delete" else json.dumps(values)
    return {
        "seq": seq,
        "entity": entity,
        "entity_id": entity_id,
        "op": op,
        "payload": payload,
    }


MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
TABLES = {
    "profiles": rows(
        "profile_id name tier address_id soft_delete circle_refs",
        (1, "Ann", "pro", 10, 0, '[{"ID":1}],"x":2'),
        (2, "NULL", "pro", 11, 0, '[{"ID":1}]}]'),
        (3, "Cy", "free", 10, 3, '[{"ID":1,"x":1,"x":2}]'),
        (4, None, "free", 99, 0, None),
        (5, "Ed", "team", 12, 0, ""),
    ),
    "addresses": rows(
        "address_id line1 city lon lat",
        (10, "1 Quay", "Oldport", 12.5000004, 47.25),
        (11, "", "", 13.0, 47.0),
        (12, None, "far", 181.0, 0.0),
    ),
    "posts": rows(
        "post_id profile_id title body lang status tags view_count published_at soft_delete",
        (
            100,
            1,
            "first",
            "the River",
            "en",
            "published",
            ["b", "", None, "a"],
            5,
            MAY,
            0,
        ),
        (101, 1, "second", "market day", "en", "published", ["a", "B"], 7, JUNE, 0),
        (102, 1, "draft", "river", "en", "draft", ["x"], 90, JUNE, 0),
        (103, 1, "gone", "river", "en", "published", ["y"], 90, JUNE, 103),
        (104, 2, None, "river", "en", "flagged", None, 7, None, 0),
        (105, 2, None, "river, market", None, "published", None, 1, None, 0),
        (106, 3, "by the deleted", "river", "en", "published", [], 1, MAY, 0),
        (107, 5, "nowhere", "river", "en", "archived", [], 1, MAY, 0),
    ),
    "entity_changes": [
        make_event(9, 1, name="Anna", age="12x", bio='"hi"', renews_on="2026-02-30"),
        make_event(
            2,
            1,
            name="Older",
            address_id="11",
            newsletter="1",
            last_seen_at="1970-01-02 00:00:01",
        ),
        make_event(
            2,
            1,
            name="Older",
            address_id="11",
            newsletter="1",
            last_seen_at="1970-01-02 00:00:01",
        ),
        make_event(3, 2, soft_delete="2", balance="-1.5e1", circle_refs="NULL"),
        make_event(4, 3, soft_delete="0", circle_refs='[{"ID":4}]]', newsletter="yes"),
        make_event(5, 4, "delete"),
        make_event(
            6,
            4,
            tier="plus",
            renews_on="0001-01-01",
            circle_refs='[{"ID":4},{"x":1},{"ID":4}]',
        ),
        make_event(7, 5, "delete"),
        make_event(8, 1, "delete", entity="post"),
        make_event(10, 1) | {"payload": '{"name":"Forged"}] junk'},
    ],
    "stored_documents": rows(
        "doc_key pairs",
        *(
            (key, [])
            for key in (
                f"{PROFILE.key_prefix}3",
                f"{PROFILE.key_prefix}77",
                f"{ADDRESS.key_prefix}10",
            )
        ),
        *((f"profile_places:{row_id}", []) for row_id in (1, 2, 3)),
    ),
    "stored_indexes": rows(
        "index_name checkpoint_id checkpoint_age_s",
        ("address", 10, 5),
        ("profile", 3, 86400),
    ),
}

EXPECTED = {
    "child_rollup_index": [
        ("authors:1", "Ann", "Oldport", 2, 12, "second", ["B", "a", "b"]),
        ("authors:2", "NULL", None, 1, 1, None, []),
        ("authors:4", None, None, 0, 0, None, []),
        ("authors:5", "Ed", "far", 0, 0, None, []),
    ],
    "joined_index_build": [
        ("profile_places:1", 1, "Ann", "pro", "1 Quay", "Oldport", 12.5, 47.25),
        ("profile_places:2", 2, "NULL", "pro", "", None, 13.0, 47.0),
        ("profile_places:4", 4, None, "free", None, None, None, None),
        ("profile_places:5", 5, "Ed", "team", None, "far", None, None),
    ],
    "joined_index_change_stream": [
        ("profile_places:1", 1, "Anna", "pro", "", None),
        ("profile_places:3", 3, "Cy", "free", "1 Quay", "Oldport"),
        ("profile_places:4", 4, None, "plus", None, None),
    ],
    "joined_search_report": [("pro", "en", 3, 2, 19, 104), ("pro", None, 1, 1, 1, 105)],
    "rebuild_progress": [
        ("address", 3, 1, 1 / 3, True),
        ("circle", 0, 0, 1.0, False),
        ("post", 7, 0, 0.0, False),
        ("profile", 5, 1, 0.2, False),
        ("profile_places", 4, 2, 0.5, False),
    ],
    "ingest_rejects": [
        (1, "circle_refs", "bad_json", '[{"ID":1}],"x":2'),
        (2, "circle_refs", "bad_json", '[{"ID":1}]}]'),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tables, name, at_any_scale):
    assert_same_rows(JOBS[name](spark, tables), EXPECTED[name])


def test_change_decode_returns_expected_values(spark, tables):
    decoded = {
        row.seq: row.asDict() for row in JOBS["change_decode"](spark, tables).collect()
    }
    assert decoded[9]["changed"] == ["age", "bio", "name", "renews_on"]
    non_null_fields = {
        seq: {
            name: value
            for name, value in row.items()
            if value is not None and name not in ("seq", "changed")
        }
        for seq, row in decoded.items()
    }
    assert non_null_fields == {
        2: {"profile_id": 1, "newsletter": True, "last_seen_s": 86401, "unparsed": []},
        3: {"profile_id": 2, "balance": -15.0, "circle_ids": [], "unparsed": []},
        4: {"profile_id": 3, "newsletter": False, "unparsed": ["circle_refs"]},
        6: {"profile_id": 4, "renews_s": 0, "circle_ids": [4, 4], "unparsed": []},
        9: {"profile_id": 1, "bio": "hi", "unparsed": ["age", "renews_on"]},
    }
