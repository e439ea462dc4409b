"""Test flat document store maintenance. All documents, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from siftwell import (
    Field,
    FieldType,
    Index,
    Query,
    StalledRebuildError,
    UnknownIndexError,
)
from siftwell.maintenance.rebuild import RebuildCheckpoint, quantile_batches, rebuild
from siftwell.maintenance.store import SearchStore
from siftwell.operators import catalog, flat_store
from siftwell.sources.scratch import materialize
from tests.support import assert_same_rows, column, make_df, get_physical_plan

STORE_SCHEMA = "doc_key string, pairs array<struct<name:string,value:string>>"
TOWN = Index(
    "town",
    "id",
    [Field("id", FieldType.INTEGER), Field("name", FieldType.TEXT)],
    key_prefix="t:",
)
DUMP = {
    "t:1": {"id": "1", "name": "Old old town", "zone": "z"},
    "t:5": {"id": "5.0", "name": "n5"},
    "t:8": {"id": "8x", "zone": "z"},
    "t:077": {"id": "77", "name": "NULL"},
    "t_other": {},
}


def pairs(fields) -> list[dict]:
    return [{"name": name, "value": value} for name, value in fields]


def collect_documents(store_df) -> dict:
    return {
        row.doc_key: {pair.name: pair.value for pair in row.pairs}
        for row in store_df.collect()
    }


def written(*ids) -> dict:
    return {f"t:{row_id}": {"id": str(row_id), "name": f"n{row_id}"} for row_id in ids}


@pytest.fixture(scope="module")
def dump(spark):
    return make_df(
        spark,
        STORE_SCHEMA,
        [(key, pairs(fields.items())) for key, fields in DUMP.items()],
    )


@pytest.fixture(scope="module")
def towns(spark):
    return spark.range(1, 10).selectExpr("id", "'n' || id AS name")


@pytest.fixture(scope="module")
def declared(spark):
    return materialize(catalog.build_definitions(spark, [TOWN]))


def test_interrupted_rebuild_resumes_from_checkpoint(
    spark, tmp_path, dump, towns, declared
):
    store = SearchStore(spark, str(tmp_path), dump, declared)
    with pytest.raises(StalledRebuildError):
        rebuild(
            store.documents,
            TOWN,
            towns,
            store.checkpoint("town"),
            start_after=1,
            batch_ends=lambda _: [3, 5, 5],
        )
    assert store.checkpoint("town").last_id() == 5

    remaining_ids = []

    def batch_ends_spy(ids_df):
        remaining_ids.extend(column(ids_df, "source_id"))
        return quantile_batches(at_least=2)(ids_df)

    store = SearchStore(spark, str(tmp_path), dump, declared)
    rebuild(
        store.documents,
        TOWN,
        towns,
        store.checkpoint("town"),
        start_after=1,
        batch_ends=batch_ends_spy,
    )
    assert remaining_ids == [6, 7, 8, 9] and store.checkpoint("town").last_id() is None
    merged = {
        key: DUMP.get(key, {}) | fields
        for key, fields in written(*range(2, 10)).items()
    }
    assert collect_documents(store.documents.read()) == DUMP | merged


def test_quantile_batches_split_by_row_count_despite_id_gaps(spark):
    ids_df = spark.range(1, 13).selectExpr("id * id * id AS source_id")
    assert quantile_batches(rows_per_batch=3)(ids_df) == [27, 216, 729, 1728]
    assert quantile_batches(at_least=3)(ids_df.limit(0)) == []


def test_checkpoint_expires_after_one_day(spark, tmp_path):
    RebuildCheckpoint(spark, str(tmp_path), clock=lambda: 1000).record(42)
    assert RebuildCheckpoint(spark, str(tmp_path), clock=lambda: 87399).last_id() == 42
    assert (
        RebuildCheckpoint(spark, str(tmp_path), clock=lambda: 87400).last_id() is None
    )


def test_force_rebuild_clears_existing_documents_and_checkpoint(
    spark, tmp_path, dump, towns, declared
):
    store = SearchStore(spark, str(tmp_path), dump, declared.limit(0))
    with pytest.raises(UnknownIndexError):
        store.force_rebuild(declared, "Town")
    assert not any(tmp_path.iterdir())

    store.checkpoint("town").record(5)
    for _ in range(2):
        store.force_rebuild(declared, "town")
        assert store.pending_requests() == ["town"] and collect_documents(
            store.documents.read()
        ) == {"t_other": {}}
        store.serve_requests(lambda _: (TOWN, towns))
        assert store.pending_requests() == [] and column(
            store.definitions.read(), "index_name"
        ) == ["town"]
        assert collect_documents(store.documents.read()) == {"t_other": {}} | written(
            *range(1, 10)
        )


def test_force_rebuild_does_not_rewrite_other_indexes(
    spark, tmp_path, dump, towns, declared
):
    store = SearchStore(spark, str(tmp_path), dump, declared)
    store.documents.compact()
    existing_files = set(tmp_path.glob("documents/*/*/*.parquet"))
    store.force_rebuild(declared, "town")
    store.serve_requests(lambda _: (TOWN, towns))
    new_files = set(tmp_path.glob("documents/**/*.parquet")) - existing_files
    assert {
        key for path in new_files for key in pq.read_table(path)["doc_key"].to_pylist()
    } == set(written(*range(1, 10)))
    assert not re.search("Join|Window", get_physical_plan(store.documents.read()))
    assert collect_documents(store.documents.read()) == {"t_other": {}} | written(
        *range(1, 10)
    )


def test_stored_tag_field_is_split_on_separator(spark, tmp_path):
    index = Index("town", "id", [Field("tags", FieldType.TAG)], key_prefix="t:")
    tags_by_key = {"t:1": "a,b", "t:2": "a;b", "t:3": "NULL", "t:4": ",a,"}
    documents_df = make_df(
        spark,
        STORE_SCHEMA,
        [(key, pairs([("tags", text)])) for key, text in tags_by_key.items()],
    )
    store = SearchStore(
        spark, str(tmp_path), documents_df, catalog.build_definitions(spark, [index])
    )
    query = Query().where_raw("@tags:{a}")
    assert column(store.collection("town").matches(query), "doc_key") == ["t:1", "t:4"]
    assert column(
        store.collection("town", {"tags": ";"}).matches(query), "doc_key"
    ) == ["t:2"]


def test_sync_applies_plan_and_is_idempotent(spark, tmp_path, dump):
    unchanged = replace(TOWN, name="same", key_prefix="s:")
    obsolete = replace(TOWN, name="old", key_prefix="t_")
    fields = [
        Field("id", FieldType.TAG, searchable=False),
        Field("name", FieldType.TEXT, sortable=True, weight=2),
    ]
    changed = Index(
        "town", "id", fields, key_prefix="town:", stop_words=["a"], default_score=0.5
    )
    stored_df = catalog.build_definitions(
        spark, [TOWN.plus(Field("zone", FieldType.TAG)), unchanged, obsolete]
    )
    desired = [
        changed.plus(Field("geo", FieldType.POINT)),
        replace(unchanged, default_score=0),
        replace(unchanged, name="new"),
    ]
    declared_df = catalog.build_definitions(spark, desired)

    differences = [
        "default score",
        "field noindex id",
        "field sortable name",
        "field type id",
        "field weight name",
    ]
    changes = [
        *(
            f"different {setting}"
            for setting in [*differences, "prefixes", "stop words"]
        ),
        "new field geo",
    ]
    expected_plan = [("new", "create", ["new index"], 0), ("old", "drop", [], 1)]
    expected_plan.append(("town", "rebuild", [*changes, "unneeded field zone"], 4))
    assert_same_rows(
        SearchStore(spark, str(tmp_path), dump, stored_df).sync(declared_df),
        expected_plan,
    )

    store = SearchStore(spark, str(tmp_path), dump, stored_df)
    assert store.sync(declared_df).isEmpty()
    assert store.pending_requests() == ["new", "town"] and collect_documents(
        store.documents.read()
    ) == {"t_other": {}}


def test_merge_pushes_matches_sequential_replay_and_is_idempotent(
    spark, dump, at_any_scale
):
    rng = random.Random(4)
    keys = [*DUMP, *(f"new:{number}" for number in range(25))]
    pushes = []
    expected = {key: dict(fields) for key, fields in DUMP.items()}
    for push_id in range(90):
        key = rng.choice(["t:1", rng.choice(keys)])
        fields = [(rng.choice("abc"), str(rng.random())) for _ in range(push_id % 4)]
        if rng.random() < 0.2:
            pushes.append((push_id, "delete", key, None))
            expected.pop(key, None)
        else:
            pushes.append(
                (push_id, "set", key, pairs(fields) if fields or push_id % 8 else None)
            )
            expected |= {key: expected.get(key, {}) | dict(fields)} if fields else {}
    pushes_df = make_df(
        spark,
        f"push_id long, op string, {STORE_SCHEMA}",
        rng.sample(pushes + pushes[:30], 120),
    )

    merged_df = materialize(flat_store.merge_pushes(dump, pushes_df))
    assert collect_documents(merged_df) == expected
    assert_same_rows(flat_store.merge_pushes(merged_df, pushes_df), merged_df)


def test_delete_documents_and_purge_stale(spark, dump, towns):
    keys_df = make_df(
        spark, "doc_key string", [("t:1",), ("t:1",), ("t:2",), ("t_other",)]
    )
    assert column(flat_store.delete_documents(dump, keys_df), "doc_key") == [
        "t:077",
        "t:5",
        "t:8",
    ]
    purged_df = flat_store.purge_stale(
        dump, replace(TOWN, soft_delete="gone"), towns.selectExpr("*", "id = 5 AS gone")
    )
    assert column(purged_df, "doc_key") == ["t:1", "t:8", "t_other"]


@pytest.mark.parametrize("drift", [flat_store.drift, flat_store.drift_by_digests])
def test_drift_reports_changed_missing_and_extra_documents(dump, towns, drift):
    expected = [("t:1", "changed", ["name"]), ("t:8", "changed", ["id", "name"])]
    expected += [("t:9", "missing", []), ("t:077", "extra", [])]
    assert_same_rows(drift(TOWN, towns.where("id IN (1, 5, 8, 9)"), dump), expected)


def test_index_is_searchable_from_stored_definition(dump, declared):
    collection = flat_store.decode_collection(
        catalog.index_from_definition(catalog.get_definition(declared, "town")), dump
    )
    assert column(
        collection.matches(Query().where_raw("@id:[2 9] | town")), "doc_key"
    ) == ["t:1", "t:5"]


def test_index_statistics(spark, dump):
    definitions_df = catalog.build_definitions(
        spark, [replace(TOWN, stop_words=["town"]), Index("none", "id", TOWN.fields)]
    )
    expected = [
        ("town", 3, 1, 77, 2, 2, 0, 1.5),
        ("none", 0, 0, None, 0, 0, None, None),
    ]
    assert_same_rows(catalog.statistics(definitions_df, dump), expected)
