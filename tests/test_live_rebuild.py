"""Compare index rebuilds during a change stream with an event replay. Events and requests are synthetic."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta

import pytest

from siftwell import Query, UnknownIndexError
from siftwell.sources.logs import follow
from siftwell.streaming.live_rebuild import RebuildingStore, union_with_requests
from tests.brute_force import replay_events
from tests.support import assert_same_rows, append_log_file, make_df
from tests.test_streaming import (
    EVENT_SCHEMA,
    INDEX,
    generate_random_event,
    run_with_restart,
    parse_payload,
)

CHANGES = f"{EVENT_SCHEMA}, logged_at timestamp_ntz"
REQUESTS = "index_name string, requested_at timestamp_ntz"
TABLE = {
    n: {"title": f"old {n}", "n": n, "soft_delete": n if n % 3 == 0 else 0}
    for n in range(60)
}
RNG = random.Random(5)


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2025, 3, 9) + timedelta(minutes=minute)


# Events are logged up to an hour late and delivered out of order.
LOG = [
    (
        *generate_random_event(RNG, seq),
        timestamp_at_minute(seq + RNG.choice([0, 0, 0.001, 60])),
    )
    for seq in range(400)
]
DELIVERED_EVENTS = RNG.sample(LOG + LOG[::5], 480)


def expected(events, requested_at: datetime | None) -> list[tuple]:
    cutoff_seq = max(
        (
            seq
            for seq, *_, logged_at in events
            if requested_at and logged_at < requested_at
        ),
        default=-math.inf,
    )
    snapshot = replay_events(
        TABLE,
        "note",
        [event[:5] for event in events if event[0] <= cutoff_seq],
        ["title"],
    )
    rebuilt = {
        key: {"title": row["title"], "n": row["n"]}
        for key, row in snapshot.items()
        if not row["soft_delete"]
    }
    later_events = [
        (
            seq,
            entity,
            row_id,
            (
                op
                if (parse_payload(payload) or {}).get("soft_delete", "0") == "0"
                else "delete"
            ),
            payload,
        )
        for seq, entity, row_id, op, payload, _ in events
        if seq > cutoff_seq and entity == "note"
    ]
    retained_ids = rebuilt.keys() - {
        row_id for _, _, row_id, op, _ in later_events if op == "delete"
    }
    return [
        (n, *row.values(), n in retained_ids)
        for n, row in replay_events(rebuilt, "note", later_events, ["title"]).items()
    ]


def make_seeded_store(spark, out_dir, **options) -> RebuildingStore:
    rows = [{"id": row_id, **row} for row_id, row in TABLE.items()]
    source_df = make_df(spark, "id long, title string, n long, soft_delete long", rows)
    store = RebuildingStore(spark, str(out_dir), {INDEX: lambda: source_df}, **options)
    store.seed()
    return store


def found(store: RebuildingStore):
    return store.collection("note").matches(Query()).drop("doc_key")


def test_no_changes_lost_with_out_of_order_events_rebuilds_and_restart(spark, tmp_path):
    requests = [
        [("note", timestamp_at_minute(90))],
        [("note", timestamp_at_minute(250.0005)), ("Note", timestamp_at_minute(300))],
        [("note", timestamp_at_minute(20))],
    ]
    for batch_id, batch_requests in enumerate(requests):
        append_log_file(tmp_path / "changes", CHANGES, DELIVERED_EVENTS[batch_id::3])
        append_log_file(tmp_path / "requests", REQUESTS, batch_requests)
    streams = follow(spark, f"{tmp_path}/changes", CHANGES, 1), follow(
        spark, f"{tmp_path}/requests", REQUESTS, 1
    )
    store = run_with_restart(
        lambda: make_seeded_store(spark, tmp_path / "out"),
        union_with_requests(*streams),
    )
    assert_same_rows(found(store), expected(LOG, timestamp_at_minute(250.0005)))
    with pytest.raises(UnknownIndexError):
        store.collection("Note")


def test_changes_and_searches_continue_during_rebuild(spark, tmp_path, at_any_scale):
    store = make_seeded_store(
        spark, tmp_path, batch_ends=lambda ids: [20, 40, 59], fold_after=4
    )
    requested_at = timestamp_at_minute(200)
    # Events that advance the cutoff sequence arrive only after the rebuild, and the last load triggers compaction.
    events = sorted(DELIVERED_EVENTS, key=lambda event: 120 < event[0] < 200)
    for start, end in itertools.pairwise([0, 100, 200, 300, 440, 480]):
        requests_df = make_df(
            spark, REQUESTS, [] if start else [("note", requested_at)]
        )
        store.load(
            union_with_requests(make_df(spark, CHANGES, events[start:end]), requests_df)
        )
        assert store.indexes["note"].is_rebuilding() == (end in (100, 200, 480))
        assert_same_rows(
            found(store), expected(events[:end], requested_at if end >= 300 else None)
        )
    store.finish_rebuilds()
    assert_same_rows(found(store), expected(LOG, requested_at))
    assert not any("/events/" in path for path in found(store).inputFiles())


def test_reverted_soft_delete_preserves_values_only_up_to_cutoff(spark, tmp_path):
    flags = [(1, "7"), (1, "0"), (2, "7"), (2, "0"), (3, "0")]
    payloads = [
        *((row_id, json.dumps({"soft_delete": flag})) for row_id, flag in flags),
        (2, '{"n":"9"}'),
    ]
    events = [
        (n, "note", row_id, "update", payload, timestamp_at_minute(n))
        for n, (row_id, payload) in enumerate(payloads)
    ]
    store = make_seeded_store(spark, tmp_path, batch_ends=lambda ids: [])
    store.load(
        union_with_requests(
            make_df(spark, CHANGES, events),
            make_df(spark, REQUESTS, [("note", timestamp_at_minute(3))]),
        )
    )
    assert_same_rows(
        found(store).where("id BETWEEN 1 AND 3"),
        [(1, "old 1", 1, True), (2, None, 9, False)],
    )
