"""Test rebuilds of a flat store fed by a change stream against a dict-based model, using synthetic data."""

from __future__ import annotations

import json
import random

import pytest

from siftwell import Field, FieldType, Index, Int, Page, Query
from siftwell.errors import UnknownIndexError
from siftwell.jobs.tables import SCHEMAS
from siftwell.operators.catalog import build_definitions
from siftwell.sources import keyed_table
from siftwell.sources.logs import follow
from siftwell.streaming.live_store import IndexedStore, LiveStore
from tests.support import column, append_log_file, make_df

INDEX = Index(
    "item", "id", [Field("n", FieldType.INTEGER), Field("tag", FieldType.TAG)], "i:"
)
DOCUMENT_SCHEMA = "id bigint, n bigint, tag string"
EVENT_SCHEMA = "seq bigint, entity string, entity_id bigint, op string, payload string"
WATERMARK = 60


def create_store(store_cls, spark, path, documents):
    store = store_cls(spark, str(path), build_definitions(spark, [INDEX]), {})
    store.seed(
        make_df(
            spark,
            SCHEMAS["stored_documents"],
            [(key, [*pairs.items()]) for key, pairs in documents.items()],
        )
    )
    return store


def collect_documents(store):
    return {row.doc_key: dict(row.pairs) for row in store.documents().collect()}


def apply_events(documents, events):
    documents = dict(documents)
    for _, _, item_id, op, payload in sorted(events):
        existing_fields = documents.pop(f"i:{item_id}", {})
        if op != "delete":
            documents[f"i:{item_id}"] = existing_fields | json.loads(payload)
    return documents


@pytest.mark.parametrize("by_digests", [False, True])
def test_rebuild_repairs_drift_and_preserves_events_after_watermark(
    spark, tmp_path, side_by_side, by_digests
):
    def check_rebuild(by_digests):
        rng = random.Random(3)
        store_path = tmp_path / str(by_digests)

        def random_fields():
            return {"n": str(rng.randrange(9)), "tag": rng.choice("abc")}

        def random_event(seq):
            values = dict(
                rng.sample([*random_fields().items()], 2 if seq <= WATERMARK else 1)
            )
            return (
                seq,
                "item",
                rng.randrange(70),
                rng.choice(["delete", "update", "update"]),
                json.dumps(values),
            )

        initial_docs = {f"i:{item_id}": random_fields() for item_id in range(50)}
        events = [random_event(seq) for seq in range(120)]
        snapshot = apply_events(initial_docs, events[: WATERMARK + 1])
        drifted_docs = {
            f"i:{item_id}": random_fields() | {"zone": "x"}
            for item_id in range(0, 90, 4)
        }
        store = create_store(
            LiveStore,
            spark,
            store_path,
            dict([*initial_docs.items()][9:]) | drifted_docs | {"j:1": {"n": "1"}},
        )

        shuffled_events = rng.sample(events, len(events))
        log_path = append_log_file(
            store_path / "log", EVENT_SCHEMA, shuffled_events[:70]
        )
        store.catch_up(follow(spark, log_path, EVENT_SCHEMA))
        rows = [
            (int(key[2:]), int(pairs["n"]), pairs["tag"])
            for key, pairs in snapshot.items()
        ]
        store.rebuild(
            INDEX, make_df(spark, DOCUMENT_SCHEMA, rows), WATERMARK, by_digests
        )
        assert collect_documents(store) == apply_events(
            snapshot, [event for event in shuffled_events[:70] if event[0] > WATERMARK]
        ) | {"j:1": {"n": "1"}}

        append_log_file(store_path / "log", EVENT_SCHEMA, shuffled_events[50:])
        restarted_store = create_store(LiveStore, spark, store_path, {})
        restarted_store.catch_up(follow(spark, log_path, EVENT_SCHEMA))
        assert collect_documents(restarted_store) == apply_events(
            initial_docs, events
        ) | {"j:1": {"n": "1"}}

    side_by_side(check_rebuild)


def test_interrupted_rebuild_completes_on_retry_and_writes_only_changes(
    spark, tmp_path, monkeypatch
):
    def fail_update(*_):
        raise RuntimeError("stopped on purpose")

    store = create_store(
        IndexedStore,
        spark,
        tmp_path,
        {f"i:{n}": {"tag": "a", "n": str(n)} for n in range(1, 40)},
    )
    source_df = make_df(
        spark, DOCUMENT_SCHEMA, [(n, 0 if n == 30 else n, "a") for n in range(2, 41)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(store.fields, "update", fail_update)
        store.rebuild(INDEX, source_df, WATERMARK, by_digests=True)
    store.rebuild(INDEX, source_df, WATERMARK, by_digests=True)
    result_df = store.fields.search(
        "item", Query().where(Int("n").at_most(3)), Page(1, 10)
    )
    assert column(result_df, "doc_key") == ["i:2", "i:3", "i:30"]
    assert column(
        store.fields.segments().documents().where("block > 1"), "doc_key"
    ) == ["i:30", "i:40"]


def test_watermarks_only_advance_and_indexes_must_be_defined(spark, tmp_path):
    store = create_store(LiveStore, spark, tmp_path, {"i:1": {"n": "1"}})
    store.rebuild(INDEX, make_df(spark, DOCUMENT_SCHEMA, []), WATERMARK)
    source_df = make_df(spark, DOCUMENT_SCHEMA, [(2, 2, "a")])
    store.rebuild(INDEX, source_df, WATERMARK)
    with pytest.raises(ValueError, match="later rows"):
        store.rebuild(INDEX, source_df, WATERMARK - 1)
    with pytest.raises(UnknownIndexError):
        store.rebuild(Index("other", "id", INDEX.fields), source_df)
    store.load(
        make_df(
            spark,
            EVENT_SCHEMA,
            [
                (seq, "item", seq, "insert", '{"n":"5"}')
                for seq in (WATERMARK, WATERMARK + 1)
            ],
        )
    )
    assert collect_documents(store) == {f"i:{WATERMARK + 1}": {"n": "5"}}


def create_store_with_many_partitions(store_cls, spark, path, monkeypatch):
    """Create a store with more state partitions than cores, process one event, and return the store and its stream."""
    monkeypatch.setattr(keyed_table, "SLICE_BYTES", 2**15)
    rng = random.Random(5)
    store = create_store(
        store_cls,
        spark,
        path,
        {f"i:{item_id}": {"tag": rng.randbytes(32).hex()} for item_id in range(2500)},
    )
    stream = follow(
        spark,
        append_log_file(
            path / "log", EVENT_SCHEMA, [(1, "item", 1, "update", '{"n":"1"}')]
        ),
        EVENT_SCHEMA,
    )
    store.catch_up(stream)
    assert (
        len(list(path.glob("position/state/0/[0-9]*")))
        > spark.sparkContext.defaultParallelism
    )
    return store, stream


def test_rebuild_that_resizes_large_store_updates_streaming_state(
    spark, tmp_path, monkeypatch
):
    store, stream = create_store_with_many_partitions(
        LiveStore, spark, tmp_path, monkeypatch
    )
    store.rebuild(
        INDEX, make_df(spark, DOCUMENT_SCHEMA, [(1, 5, "a"), (2, 6, "b")]), WATERMARK
    )
    append_log_file(
        tmp_path / "log",
        EVENT_SCHEMA,
        [(WATERMARK + 1, "item", 2, "update", '{"n":"7"}')],
    )
    store.catch_up(stream)
    assert collect_documents(store) == {
        "i:1": {"n": "5", "tag": "a"},
        "i:2": {"n": "7", "tag": "b"},
    }


def test_large_store_field_index_stays_in_sync_with_streaming_state(
    spark, tmp_path, monkeypatch
):
    store, _ = create_store_with_many_partitions(
        IndexedStore, spark, tmp_path, monkeypatch
    )
    assert column(
        store.fields.search("item", Query().where(Int("n").at_least(1)), Page(1, 9)),
        "doc_key",
    ) == ["i:1"]
