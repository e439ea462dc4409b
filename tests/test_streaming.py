"""Test streaming consumers against a sequential event replay. All events, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from siftwell import (
    Aggregation,
    Collection,
    Field,
    FieldType,
    Index,
    Page,
    Query,
    reducers,
)
from siftwell.maintenance.refresh import get_changed_rows, refresh_denormalized_fields
from siftwell.operators.catalog import build_definitions
from siftwell.operators.changes import compact_changes, route_changes
from siftwell.operators.postings import postings
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.logs import follow
from siftwell.streaming.alerts import SearchAlerts
from siftwell.streaming.ledger import EventLedger
from siftwell.streaming.live_index import (
    DerivedTable,
    LiveAggregate,
    LiveIndex,
    LiveSearchIndex,
)
from siftwell.streaming.live_store import LiveStore
from siftwell.streaming.rebuild_requests import RebuildWorker
from siftwell.streaming.routing import ChangeRouter
from tests.brute_force import split
from tests.support import assert_same_rows, column, make_df

INDEX = Index(
    "note",
    "id",
    [Field("title", FieldType.TEXT), Field("n", FieldType.INTEGER)],
    soft_delete="soft_delete",
)
DOCUMENT_SCHEMA = "id long, title string, n long"
EVENT_SCHEMA = "seq long, entity string, entity_id long, op string, payload string"
INITIAL_ROWS = [(row_id, f"old {row_id % 3}", row_id % 5) for row_id in range(60)]
FIELD_VALUES = {
    "title": ["red fox", "Red red hen", "NULL", ""],
    "n": ["1", "2", "-3", "NULL", "12x"],
    "soft_delete": ["0", "0", "7"],
    "other": ["x"],
}


def generate_random_event(rng: random.Random, seq: int) -> tuple:
    op = rng.choices(["update", "insert", "delete"], [8, 1, 1])[0]
    payload = json.dumps(
        {
            name: rng.choice(FIELD_VALUES[name])
            for name in rng.sample(list(FIELD_VALUES), rng.randint(0, 2))
        }
    )
    payload = (
        None if op == "delete" else payload[:-1] if rng.random() < 0.05 else payload
    )
    entity = rng.choices(["note", "visit"], [9, 1])[0]
    return (
        seq,
        entity,
        rng.choice([1, rng.randrange(90), rng.randrange(90)]),
        op,
        payload,
    )


RNG = random.Random(11)
EVENT_LOG = [generate_random_event(RNG, seq) for seq in range(-20, 380)]
DELIVERED_EVENTS = RNG.sample(EVENT_LOG + RNG.sample(EVENT_LOG, 150), 550)


def parse_payload(payload: str | None) -> dict | None:
    return json.loads(payload) if payload and payload.endswith("}") else None


def replay_event_log(strict: bool) -> tuple[list[tuple], list[int]]:
    """Apply the events in order and return the final documents and the sequence numbers of rejected events."""
    notes = {row_id: {"title": title, "n": n} for row_id, title, n in INITIAL_ROWS}
    rejected_seqs = []
    for seq, entity, row_id, op, payload in EVENT_LOG:
        values = parse_payload(payload)
        if entity != "note":
            continue
        if op == "delete" or (values or {}).get("soft_delete", "0") != "0":
            notes.pop(row_id, None)
        elif values is None or (strict and values.get("n") == "12x"):
            rejected_seqs.append(seq)
        elif op == "insert" or values.keys() & {"title", "n"}:
            note = notes.setdefault(row_id, {"title": None, "n": None})
            if "title" in values:
                note["title"] = None if values["title"] == "NULL" else values["title"]
            if "n" in values:
                note["n"] = None if values["n"] in ("NULL", "12x") else int(values["n"])
    return [
        (row_id, note["title"], note["n"]) for row_id, note in notes.items()
    ], rejected_seqs


@pytest.fixture(scope="module")
def stream(spark, tmp_path_factory):
    """Stream the event log in three micro-batches, out of order and with duplicates."""
    log_dir = str(tmp_path_factory.mktemp("log"))
    for batch_index in range(3):
        make_df(spark, EVENT_SCHEMA, DELIVERED_EVENTS[batch_index::3]).coalesce(
            1
        ).write.mode("append").parquet(log_dir)
    return follow(spark, log_dir, EVENT_SCHEMA, files_per_batch=1)


def run_with_restart(make_consumer, stream):
    """Fail after the second batch is written but before Spark commits it, then resume with a new consumer."""
    consumer = make_consumer()
    write_batch = consumer.write_batch

    def write_then_fail(batch, label):
        write_batch(batch, label)
        if label == "batch-1":
            raise InterruptedError("stopped by the test")

    consumer.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        consumer.catch_up(stream)
    restarted_consumer = make_consumer()
    restarted_consumer.catch_up(stream)
    return restarted_consumer


def seed_documents(spark, consumer):
    consumer.seed(make_df(spark, DOCUMENT_SCHEMA, INITIAL_ROWS))
    return consumer


def test_strict_index_handles_out_of_order_events_duplicates_and_restart(
    spark, tmp_path, stream
):
    consumer = run_with_restart(
        lambda: seed_documents(
            spark, LiveIndex(spark, str(tmp_path), INDEX, strict=True)
        ),
        stream,
    )
    expected_rows, rejected_seqs = replay_event_log(strict=True)
    assert_same_rows(consumer.documents().drop("last_seq"), expected_rows)
    assert column(consumer.quarantine(), "seq") == rejected_seqs
    assert set(column(consumer.quarantine(), "reason")) == {
        "bad_payload",
        "bad_number in n",
    }


def test_derived_postings_match_batch_build(spark, tmp_path, stream, at_scale):
    def make_consumer():
        return seed_documents(
            spark,
            DerivedTable(
                spark, str(tmp_path), INDEX, lambda notes_df: postings(INDEX, notes_df)
            ),
        )

    expected_df = postings(
        INDEX, make_df(spark, DOCUMENT_SCHEMA, replay_event_log(strict=False)[0])
    )
    assert_same_rows(run_with_restart(make_consumer, stream).read(), expected_df)


def test_live_aggregate_matches_aggregate_of_final_rows(
    spark, tmp_path, stream, at_any_scale
):
    aggregation = (
        Aggregation()
        .group_by("n", notes=reducers.count(), last=reducers.maximum("id"))
        .keep("notes > 1")
    )
    consumer = run_with_restart(
        lambda: seed_documents(
            spark, LiveAggregate(spark, str(tmp_path), INDEX, aggregation)
        ),
        stream,
    )
    final_rows = replay_event_log(strict=False)[0]
    counts = Counter(n for _, _, n in final_rows)
    max_ids = {n: row_id for row_id, _, n in sorted(final_rows)}
    assert_same_rows(
        consumer.read(),
        [(n, count, max_ids[n]) for n, count in counts.items() if count > 1],
    )


def test_batch_aggregates_only_affected_partitions(spark, tmp_path, at_scale):
    consumer = seed_documents(
        spark,
        LiveAggregate(
            spark, str(tmp_path), INDEX, Aggregation().group_by(n=reducers.maximum("n"))
        ),
    )
    consumer.load(
        make_df(spark, EVENT_SCHEMA, [(1, "note", 7, "update", '{"n":"99"}')])
    )
    partitions_before = set(tmp_path.glob("partials/*/_part=*"))
    assert column(consumer.read(), "n") == [99]
    consumer.load(make_df(spark, EVENT_SCHEMA, [(2, "note", 7, "delete", None)]))
    assert column(consumer.read(), "n") == [4]
    assert (
        len(partitions_before) > 1
        and len(set(tmp_path.glob("partials/*/_part=*")) - partitions_before) == 1
    )


def test_partition_is_rescanned_only_when_extremum_or_most_of_sum_is_retracted(
    spark, tmp_path, at_scale, monkeypatch
):
    metrics = {
        "notes": reducers.count(),
        "total": reducers.total("n"),
        "least": reducers.minimum("n"),
    }
    consumer = seed_documents(
        spark,
        LiveAggregate(
            spark, str(tmp_path), INDEX, Aggregation().group_by("title", **metrics)
        ),
    )
    consumer.load(
        make_df(
            spark,
            EVENT_SCHEMA,
            [
                (1, "note", 3, "update", '{"n":"-9"}'),
                (2, "note", 4, "update", '{"n":"99999"}'),
            ],
        )
    )
    partitions_read = []
    original_read = KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table, parts=None: partitions_read.append(parts)
        or original_read(table, parts),
    )

    consumer.load(
        make_df(
            spark,
            EVENT_SCHEMA,
            [
                (n, "note", n, "update", '{"title":"new","n":"5"}')
                for n in range(9, 60, 10)
            ],
        )
    )
    consumer.load(
        make_df(
            spark,
            EVENT_SCHEMA,
            [(100, "note", 3, "delete", None), (101, "note", 59, "delete", None)],
        )
    )
    consumer.load(
        make_df(spark, EVENT_SCHEMA, [(102, "note", 4, "update", '{"n":"NULL"}')])
    )
    assert list(map(len, partitions_read)) == [0, 1, 1]
    assert_same_rows(
        consumer.read(),
        consumer.documents().groupBy("title").agg(F.count("*"), F.sum("n"), F.min("n")),
    )


def test_incremental_inverted_index_matches_full_scan_of_final_rows(
    spark, tmp_path, stream
):
    inverted = run_with_restart(
        lambda: seed_documents(spark, LiveSearchIndex(spark, str(tmp_path), INDEX)),
        stream,
    ).inverted
    final_df = make_df(spark, DOCUMENT_SCHEMA, replay_event_log(strict=False)[0])
    query = (
        Query()
        .where_raw('("red hen" | old | *ox) -@n:[2 2]')
        .with_scores()
        .returning("n")
    )
    expected = Collection(INDEX, final_df).search(query, Page(1, 100)).collect()
    assert (
        expected
        and inverted.postings.read().count() > postings(INDEX, final_df).count()
    )
    docs = [split(title) for _, title, _ in replay_event_log(strict=False)[0]]
    doc_freq, term_freq = (
        Counter(token for doc in docs for token in container(doc))
        for container in (set, list)
    )
    expected_stats = [
        (
            term,
            doc_freq[term],
            term_freq[term],
            len(docs),
            term_freq.total() / len(docs),
        )
        for term in doc_freq
    ]
    for get_index in (lambda: inverted, inverted.compact):
        assert_same_rows(get_index().search(query, Page(1, 100)), expected)
        assert_same_rows(
            inverted.statistics.report().drop("field_name", "num_terms", "num_records"),
            expected_stats,
        )
    assert inverted.postings.read().count() == postings(INDEX, final_df).count()


def test_live_store_handles_out_of_order_events_duplicates_and_restart(
    spark, tmp_path, stream
):
    index = replace(INDEX.plus(Field("id", FieldType.INTEGER)), key_prefix="n:")
    expected = {
        f"n:{row_id}": {"title": title, "zone": "z"}
        for row_id, title, _ in INITIAL_ROWS
    } | {"other": {}}
    seed_rows = [(key, list(fields.items())) for key, fields in expected.items()]
    for _, entity, row_id, op, payload in EVENT_LOG:
        values = parse_payload(payload)
        if entity == "note" and (
            op == "delete" or (values or {}).get("soft_delete", "0") != "0"
        ):
            expected.pop(f"n:{row_id}", None)
        elif (
            entity == "note"
            and values is not None
            and (op == "insert" or values.keys() & {"title", "n"})
        ):
            fields = expected.setdefault(f"n:{row_id}", {})
            fields["id"] = str(row_id)
            if "title" in values:
                fields["title"] = values["title"].upper()
            if "n" in values:
                fields["n"] = values["n"].replace("NULL", "-9223372036854775807")

    def make_consumer():
        store = LiveStore(
            spark, str(tmp_path), build_definitions(spark, [index]), {"title": upper}
        )
        store.seed(
            make_df(
                spark,
                "doc_key string, pairs array<struct<name:string,value:string>>",
                seed_rows,
            )
        )
        return store

    assert {
        row.doc_key: dict(row.pairs)
        for row in run_with_restart(make_consumer, stream).documents().collect()
    } == expected


def test_malformed_json_is_rejected_and_duplicate_key_uses_last_value(spark, tmp_path):
    payloads = [
        '{"title":"a"},{"title":"b"}',
        '{"title":"a"}] junk',
        '{"n":NaN}',
        '{"title":"first","title":"last"}',
    ]
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(seq, "note", seq, "update", payload) for seq, payload in enumerate(payloads)],
    )
    consumer = LiveIndex(spark, str(tmp_path), INDEX, strict=True)
    consumer.load(events_df)
    assert_same_rows(
        consumer.quarantine().select("seq", "reason"),
        [(seq, "bad_payload") for seq in range(3)],
    )
    assert column(
        route_changes(events_df, build_definitions(spark, [INDEX])), "route"
    ) == ["rejected"] * 3 + ["write"]
    assert (
        [column(consumer.documents(), "title")]
        == column(compact_changes(events_df), "field_values")
        == [["last"]]
    )


def test_running_consumer_processes_new_files(spark, tmp_path):
    def append_events(*events):
        make_df(spark, EVENT_SCHEMA, events).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/log"
        )

    append_events((5, "note", 1, "update", '{"title":"newer"}'))
    consumer = LiveIndex(spark, f"{tmp_path}/out", INDEX)
    streaming_query = consumer.start(follow(spark, f"{tmp_path}/log", EVENT_SCHEMA))
    try:
        streaming_query.processAllAvailable()
        assert_same_rows(consumer.documents(), [(1, "newer", None, 5)])
        append_events((3, "note", 1, "insert", '{"title":"older","n":"2"}'))
        streaming_query.processAllAvailable()
        assert_same_rows(consumer.documents(), [(1, "newer", 2, 5)])
    finally:
        streaming_query.stop()


def test_batch_writes_only_documents_with_tracked_field_updates(spark, tmp_path):
    events = [
        (1, "note", 1, "update", '{"other":"x"}'),
        (2, "note", 2, "update", '{"n":"9"}'),
    ]
    seed_documents(spark, LiveIndex(spark, str(tmp_path), INDEX)).load(
        make_df(spark, EVENT_SCHEMA, events), "load"
    )
    written_df = KeyedTable(spark, f"{tmp_path}/index", ["id"]).written("load")
    assert_same_rows(written_df.select("id", "title", "n"), [(2, "old 2", 9)])


def test_every_event_is_routed_exactly_once(spark, tmp_path, stream):
    definitions = build_definitions(spark, [INDEX])
    routed_df = run_with_restart(
        lambda: ChangeRouter(spark, str(tmp_path), definitions), stream
    ).read()
    assert_same_rows(
        routed_df.select("seq", "entity", "entity_id", "op", "payload"), EVENT_LOG
    )
    partition_dirs = {
        f"{path.parent.name}/{path.name}"
        for path in tmp_path.glob("routed/*/entity=*/route=*")
    }
    routes = ["delete", "rejected", "skip", "soft_remove", "write"]
    assert partition_dirs == {
        "entity=visit/route=no_index",
        *(f"entity=note/route={route}" for route in routes),
    }


def test_ledger_deduplicates_only_against_writes_with_overlapping_id_range(
    spark, tmp_path
):
    ledger = EventLedger(spark, str(tmp_path), "id")
    scanned_dirs = []

    def record_input_dirs(new_events_df):
        scanned_dirs.append(
            {path.split("/")[-2] for path in new_events_df.inputFiles()}
        )
        return new_events_df

    for batch_id, ids in enumerate([[1, 3, 3], [], [10, 12], [12, 11, 20], [2, 3, 20]]):
        ledger.admit(
            make_df(spark, "id long", zip(ids)), str(batch_id), record_input_dirs
        )
    assert column(ledger.read(), "id") == [1, 2, 3, 10, 11, 12, 20]
    assert list(map(len, scanned_dirs)) == [0, 0, 0, 1, 3]


def test_alerts_count_each_event_once(spark, tmp_path, stream):
    query_texts = ["red", "HEN red", "red hen", "fox hen", "null", " "]
    searches_df = make_df(
        spark, "search_id long, query_text string", enumerate(query_texts)
    )
    matches = {}
    for seq, entity, row_id, _, payload in EVENT_LOG:
        values = parse_payload(payload) or {}
        if (
            entity == "note"
            and values.get("soft_delete", "0") == "0"
            and values.get("title", "NULL") != "NULL"
        ):
            for search_id, text in enumerate(query_texts):
                if split(text) and set(split(text)) <= set(split(values["title"])):
                    matches.setdefault((search_id, row_id), []).append(seq)
    alerts = run_with_restart(
        lambda: SearchAlerts(spark, str(tmp_path), INDEX, searches_df), stream
    )
    assert_same_rows(
        alerts.read(), [(*key, min(seqs), len(seqs)) for key, seqs in matches.items()]
    )


def test_rebuild_requests_are_processed_once_and_unknown_indexes_are_skipped(
    spark, tmp_path
):
    schema = "request_id long, index_name string"
    builds = []

    def process_requests(*requests):
        make_df(spark, schema, requests).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/log"
        )
        builders = {
            name: lambda name=name: builds.append(name) or spark.range(3)
            for name in ("a", "b", "c")
        }
        worker = RebuildWorker(spark, f"{tmp_path}/out", builders)
        worker.catch_up(follow(spark, f"{tmp_path}/log", schema))
        return worker

    process_requests((1, "a"), (2, "a"), (3, "A"), (4, None))
    process_requests((1, "a"), (5, "b"))
    worker = process_requests((6, "a"))
    assert builds == ["a", "b", "a"]
    assert {name: index_df.count() for name, index_df in worker.built().items()} == {
        "a": 3,
        "b": 3,
    }
    assert column(worker.requests(), "request_id") == [1, 2, 5, 6]


def test_compaction_returns_net_change_per_row(spark):
    expected = {}
    for seq, entity, row_id, op, payload in EVENT_LOG:
        values = parse_payload(payload)
        net_op, event_count, _, fields = expected.get(
            (entity, row_id), ("patch", 0, None, {})
        )
        if op == "delete":
            expected[entity, row_id] = ("delete", event_count + 1, seq, {})
        elif values is not None:
            expected[entity, row_id] = (
                "patch" if net_op == "patch" else "replace",
                event_count + 1,
                seq,
                fields | values,
            )
    expected_rows = [
        (*key, *net_change, sorted(fields), [fields[name] for name in sorted(fields)])
        for key, (*net_change, fields) in expected.items()
    ]
    assert_same_rows(
        compact_changes(make_df(spark, EVENT_SCHEMA, DELIVERED_EVENTS)), expected_rows
    )


def test_refresh_rewrites_only_documents_with_stale_denormalized_fields(
    spark, tmp_path
):
    before, after = (
        {row_id: tuple(values) for row_id, *values in rows}
        for rows in (INITIAL_ROWS, replay_event_log(strict=False)[0])
    )

    def denormalize(notes_by_id):
        return [
            (key, key % 95, *notes_by_id.get(key % 95, (None, None)))
            for key in range(200)
        ]

    table = KeyedTable(spark, str(tmp_path), ["key"]).replace(
        make_df(spark, f"key long, {DOCUMENT_SCHEMA}", denormalize(before))
    )
    changed_df = get_changed_rows(
        INDEX,
        make_df(spark, DOCUMENT_SCHEMA, INITIAL_ROWS),
        make_df(spark, EVENT_SCHEMA, DELIVERED_EVENTS),
    )
    stale_keys = [
        new[0]
        for old, new in zip(denormalize(before), denormalize(after))
        if old != new
    ]
    assert (
        column(refresh_denormalized_fields(table, changed_df, on="id"), "key")
        == stale_keys
    )
    assert_same_rows(table.read(), denormalize(after))
    assert refresh_denormalized_fields(table, changed_df, on="id").isEmpty()
