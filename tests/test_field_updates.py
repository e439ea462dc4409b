"""Tests for batch and streaming field index updates, compared with plain dicts. Documents and events are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from siftwell import Field, FieldType, Geo, Index, Int, Page, Query, Tag
from siftwell.jobs.tables import SCHEMAS
from siftwell.operators.catalog import build_definitions
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.saved.fields import field_searches, filter_clauses
from siftwell.sources.logs import follow
from siftwell.streaming.live_store import IndexedStore
from tests.support import assert_same_rows, append_log_file, make_df

FIELDS = [
    Field("n", FieldType.INTEGER, sortable=True),
    Field("tag", FieldType.TAG),
    Field("geo", FieldType.POINT),
]
INDEXES = [Index("item", "id", FIELDS, "i:"), Index("other", "id", FIELDS, "i:1")]
# Saved filters, each paired with the equivalent Python predicate on a document.
FILTERS = [
    ([], lambda fields: True),
    (
        [("n", "numeric", False, 5.0, 30.0, None)],
        lambda fields: 5 <= int(fields["n"]) <= 30,
    ),
    ([("tag", "tag", True, None, None, ["a"])], lambda fields: fields["tag"] != "a"),
]


def flat(spark, documents):
    rows = [(key, fields and list(fields.items())) for key, fields in documents]
    return make_df(spark, SCHEMAS["stored_documents"], rows)


def random_fields(rng):
    return {
        "n": str(rng.randrange(40)),
        "tag": rng.choice("abc"),
        "geo": rng.choice(["1,2", "50,60"]),
    }


def assert_all_pages_match(spark, index, documents):
    searches, expected = [], []
    for definition in INDEXES:
        for filters, predicate in FILTERS:
            keys = sorted(
                key
                for key in documents
                if key.startswith(definition.key_prefix) and predicate(documents[key])
            )
            for page in range(len(keys) // 9 + 2):
                request = {
                    "entity": definition.name,
                    "filters": filters,
                    "page_no": page + 1,
                    "page_size": 9,
                }
                searches.append({"search_id": len(expected), **request})
                page_keys = keys[9 * page :][:9]
                expected.append(
                    (
                        len(expected),
                        len(keys),
                        page_keys,
                        [documents[key]["n"] for key in page_keys],
                    )
                )
    clauses_df = filter_clauses(
        make_df(spark, SCHEMAS["saved_searches"], searches), index.definitions()
    )
    assert_same_rows(field_searches(clauses_df, index, "n"), expected)


def apply_random_updates(spark, index_dir, *batches):
    """Upsert or delete each batch of IDs at random; return the index, its segment history and the live documents."""
    rng = random.Random(3)
    documents = {f"i:{n}": random_fields(rng) for n in range(0, 900, 2)}
    index = FieldIndex(spark, str(index_dir)).build(
        flat(spark, documents.items()), build_definitions(spark, INDEXES)
    )
    snapshots = [index.segments().listed]
    for ids in batches:
        changes = {
            f"i:{n}": random_fields(rng) if rng.random() < 0.7 else None for n in ids
        }
        snapshots.append(index.update(flat(spark, changes.items())).segments().listed)
        documents |= changes
    return (
        FieldIndex(spark, str(index_dir)),
        snapshots,
        {key: fields for key, fields in documents.items() if fields},
    )


def test_pages_reflect_current_documents_after_updates(spark, tmp_path):
    batches = (
        range(0, 900, 61),
        [*range(0, 900, 122), *range(100, 120)],
        [0, 61, 101, 102, 898],
    )
    index, snapshots, documents = apply_random_updates(spark, tmp_path, *batches)
    assert (
        list(map(len, snapshots)) == [1, 2, 2, 3]
        and snapshots[3][0] == snapshots[0][0]
        and snapshots[3][2].size < 20
    )
    assert_all_pages_match(spark, index, documents)


def test_large_update_compacts_to_one_segment_without_stale_versions(spark, tmp_path):
    index, (*_, (merged,)), documents = apply_random_updates(
        spark, tmp_path, range(0, 900, 61), range(300)
    )
    assert merged.size == sum(
        key.startswith(definition.key_prefix)
        for definition in INDEXES
        for key in documents
    )
    assert_all_pages_match(spark, index, documents)


def test_sorted_radius_search_breaks_ties_by_key_across_segments(spark, tmp_path):
    index, _, documents = apply_random_updates(spark, tmp_path, range(0, 900, 11))
    expected = sorted(
        (int(fields["n"]), key)
        for key, fields in documents.items()
        if fields["geo"] == "1,2"
    )
    actual_df = index.search(
        "item",
        Query().where(Geo("geo").within(1, 2, 5, "km")).sort_by("n"),
        Page(2, 100),
    )
    assert (
        len(index.segments().listed) == 2
        and [(row.n, row.doc_key) for row in actual_df.collect()] == expected[100:200]
    )


def test_sparse_update_across_blocks_writes_only_changed_rows(spark, tmp_path):
    def make_tagged_df(ids, tag):
        pairs_expr = f"array(named_struct('name', 'tag', 'value', '{tag}')) AS pairs"
        return spark.range(ids.start, ids.stop, ids.step).selectExpr(
            "format_string('i:%06d', id) AS doc_key", pairs_expr
        )

    initial_ids = range(0, 140_000, 2)
    updated_ids = range(0, 140_000, 1400)
    new_ids = range(1, 140_000, 1400)
    index = FieldIndex(spark, str(tmp_path)).build(
        make_tagged_df(initial_ids, "a"), build_definitions(spark, INDEXES[:1])
    )
    index.update(make_tagged_df(updated_ids, "b").union(make_tagged_df(new_ids, "a")))
    assert [segment.size for segment in index.segments().listed] == [
        len(initial_ids),
        2 * len(updated_ids) + len(new_ids),
    ]

    ids = sorted({*initial_ids, *new_ids} - {*updated_ids})
    actual_df = index.search(
        "item", Query().where(Tag("tag").any_of("a")), Page(33, 1000)
    )
    expected = [(f"i:{n:06d}", pos, len(ids)) for pos, n in enumerate(ids, 1)]
    assert [
        (row.doc_key, row.pos, row.total) for row in actual_df.collect()
    ] == expected[32_000:33_000]


def test_update_handles_invalid_input_duplicates_and_replayed_batches(
    spark, tmp_path, at_any_scale
):
    documents = {f"i:{n}": {"n": str(n), "tag": "b"} for n in range(20, 60)}
    index = FieldIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.update(flat(spark, []))
    initial_segments = index.build(
        flat(spark, documents.items()), build_definitions(spark, INDEXES)
    ).segments()
    with pytest.raises(ValueError, match="one version"):
        index.update(flat(spark, [("i:20", None), ("i:20", {"n": "1"})]))
    assert (
        index.update(flat(spark, [(None, {"n": "1"})])).segments() == initial_segments
    )

    index.update(
        flat(
            spark,
            [("i:20", None), ("i:20", None), ("i:absent", None), ("j:1", {"n": "7"})],
        ),
        "only deletes",
    )
    index.update(flat(spark, [("i:21", None)]), "only deletes")
    del documents["i:20"]
    assert_all_pages_match(spark, index, documents)


@pytest.mark.parametrize("streamed", [True, False])
def test_store_recovers_from_failure_before_batch_is_indexed(spark, tmp_path, streamed):
    changes = [
        (9, 20, "update", {"n": "1"}),
        (8, 20, "update", {"n": "50", "tag": "late"}),
        (3, 21, "delete", None),
    ]
    changes += [
        (4, 7, "insert", {"n": "2", "tag": "b"}),
        (5, 22, "update", {"tag": "a"}),
        changes[0],
    ]
    events = [
        {
            "seq": seq,
            "entity": "item",
            "entity_id": row_id,
            "op": op,
            "payload": values and json.dumps(values),
        }
        for seq, row_id, op, values in changes
    ]
    log_path = append_log_file(tmp_path / "log", SCHEMAS["entity_changes"], events)

    def fail_update(*args):
        raise RuntimeError("stopped on purpose")

    def run(inject_failure=False):
        store = IndexedStore(
            spark, str(tmp_path / "store"), build_definitions(spark, INDEXES[:1]), {}
        )
        if inject_failure:
            store.fields.update = fail_update
        store.seed(
            flat(spark, [(f"i:{n}", {"n": str(n), "tag": "b"}) for n in range(20, 60)])
        )
        if streamed:
            store.catch_up(follow(spark, log_path, SCHEMAS["entity_changes"]))
        else:
            store.load(spark.read.parquet(log_path), "first")
        return store

    with pytest.raises(Exception, match="stopped on purpose"):
        run(inject_failure=True)
    query = Query().where(Int("n").at_most(23), Tag("tag").none_of("a")).returning("n")
    actual_df = run().fields.search("item", query, Page(1, 10))
    assert actual_df.collect() == [
        ("i:20", 1, 1, 3),
        ("i:23", 23, 2, 3),
        ("i:7", 2, 3, 3),
    ]
