"""Compare a three-table joined index with a bulk build from replayed tables. Rows and events are synthetic."""

from __future__ import annotations

import json
import random

from siftwell import Field, FieldType, Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.logs import follow
from siftwell.streaming.live_join import ChildEntity, LiveJoinedIndex, ReferencedEntity
from tests.brute_force import replay_events
from tests.support import assert_same_rows, column, append_log_file, make_df
from tests.test_streaming import EVENT_SCHEMA, run_with_restart

NAME = Field("name", FieldType.TEXT)
BOOKS = Field("books", FieldType.INTEGER)
PAGES = Field("pages", FieldType.INTEGER)
WRITER = Index(
    "writer",
    "id",
    [NAME, Field("town_id", FieldType.REFERENCE), Field("gone", FieldType.INTEGER)],
)
TOWN = Index("town", "id", [Field("label", FieldType.TAG)])
BOOK = Index("book", "id", [Field("writer_id", FieldType.REFERENCE), PAGES])
JOINED = Index(
    "joined", "id", [NAME, *TOWN.fields, BOOKS, PAGES], "j:", soft_delete="gone"
)

SCHEMAS = {
    "writer": "id long, name string, town_id long, gone long",
    "town": "id long, label string",
    "book": "id long, writer_id long, pages long",
}
START = {
    "writer": {
        n: {"name": f"w{n}", "town_id": n % 5 or None, "gone": int(n == 3)}
        for n in range(20)
    },
    "town": {n: {"label": f"t{n}"} for n in range(4)},
    "book": {n: {"writer_id": n % 7, "pages": n or None} for n in range(20)},
}
NUMBERS = [*map(str, range(9)), "NULL", "12x"]
VALUES = {
    "name": ["a", "NULL"],
    "label": ["x", "y", ""],
    "gone": ["0", "0", "5", "NULL"],
}
VALUES |= dict.fromkeys(("town_id", "writer_id", "pages"), NUMBERS)
RNG = random.Random(21)


def random_event(seq: int) -> tuple:
    op = RNG.choices(["update", "insert", "delete"], [8, 1, 1])[0]
    payload = json.dumps(
        {
            name: RNG.choice(VALUES[name])
            for name in RNG.sample(list(VALUES), RNG.randint(0, 4))
        }
    )
    payload = (
        None if op == "delete" else payload[:-1] if RNG.random() < 0.05 else payload
    )
    return (
        seq,
        RNG.choice([*START, "visit"]),
        RNG.randrange(RNG.choice([9, 25])),
        op,
        payload,
    )


LOG = [random_event(seq) for seq in range(400)]
DELIVERED_EVENTS = RNG.sample(LOG + LOG[::4], 500)


def build_expected_rows(events) -> list[tuple]:
    writers, towns, books = (
        replay_events(rows, entity, events, ["name", "label"])
        for entity, rows in START.items()
    )
    expected = []
    for row_id, writer in writers.items():
        pages = [
            book["pages"] or 0 for book in books.values() if book["writer_id"] == row_id
        ]
        if not writer["gone"]:
            label = towns.get(writer["town_id"], {}).get("label")
            expected.append(
                (f"j:{row_id}", row_id, writer["name"], label, len(pages), sum(pages))
            )
    return expected


def make_seeded_index(spark, out_dir) -> LiveJoinedIndex:
    books = ChildEntity(BOOK, "writer_id", {"books": "1", "pages": "pages"})
    live = LiveJoinedIndex(
        spark,
        str(out_dir),
        JOINED,
        WRITER,
        [ReferencedEntity(TOWN, "town_id")],
        [books],
    )
    rows = {
        entity: [{"id": row_id, **row} for row_id, row in table.items()]
        for entity, table in START.items()
    }
    live.seed(
        {entity: make_df(spark, SCHEMAS[entity], rows[entity]) for entity in START}
    )
    return live


def test_index_matches_bulk_build_after_each_batch_and_restart(spark, tmp_path):
    batches = [
        DELIVERED_EVENTS[:200],
        DELIVERED_EVENTS[200:480],
        DELIVERED_EVENTS[480:],
    ]
    snapshots = {}
    for batch in batches:
        append_log_file(tmp_path / "log", EVENT_SCHEMA, batch)

    def make_instrumented_index():
        live = make_seeded_index(spark, tmp_path / "out")
        write_batch = live.write_batch

        def write_and_snapshot(batch, label):
            write_batch(batch, label)
            snapshots[label] = live.documents().collect()

        live.write_batch = write_and_snapshot
        return live

    run_with_restart(
        make_instrumented_index,
        follow(spark, f"{tmp_path}/log", EVENT_SCHEMA, files_per_batch=1),
    )
    for batch_id, end in enumerate((200, 480, 500)):
        assert_same_rows(
            snapshots[f"batch-{batch_id}"], build_expected_rows(DELIVERED_EVENTS[:end])
        )


def test_writes_only_affected_documents(spark, tmp_path, at_scale):
    events = [
        (1, "town", 2, "update", '{"label":"new"}'),
        (2, "book", 8, "update", '{"writer_id":"9"}'),
    ]
    live = make_seeded_index(spark, tmp_path)
    for path in tmp_path.glob("index/*/*/*.parquet"):
        path.write_bytes(b"spoiled by the test, so that reading the index would fail")
    live.load(make_df(spark, EVENT_SCHEMA, events), "load")
    written_df = KeyedTable(spark, f"{tmp_path}/index", ["id"]).written("load")
    assert column(written_df, "id") == [1, 2, 7, 9, 12, 17]
    assert set(map(tuple, written_df.collect())) < set(build_expected_rows(events))
