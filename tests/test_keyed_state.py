"""Test merges through Spark's state store: micro-batch reads and interaction with batch loads. Events are synthetic."""

from __future__ import annotations

import time

import pytest

from siftwell.sources import keyed_table, logs
from siftwell.sources.logs import follow
from siftwell.streaming.live_index import LiveIndex, LiveSearchIndex
from tests.support import assert_same_rows, append_log_file, make_df
from tests.test_streaming import DOCUMENT_SCHEMA, EVENT_SCHEMA, INDEX


def bytes_read(spark) -> int:
    """Return the total bytes read from files so far by the local session, including its tasks."""
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())


def measure_scattered_batch_bytes(spark, base_dir, size: int) -> int:
    live = LiveIndex(spark, f"{base_dir}/out", INDEX)
    live.seed(
        spark.range(size).selectExpr("id", "sha2(string(id), 256) AS title", "0L AS n")
    )
    query = live.start(
        follow(spark, append_log_file(base_dir / "log", EVENT_SCHEMA, []), EVENT_SCHEMA)
    )
    try:
        query.processAllAvailable()
        bytes_before = bytes_read(spark)
        append_log_file(
            base_dir / "log",
            EVENT_SCHEMA,
            [(n, "note", n * size // 1000, "update", '{"n":"1"}') for n in range(1000)],
        )
        query.processAllAvailable()
        batch_bytes = bytes_read(spark) - bytes_before
    finally:
        query.stop()
    assert (
        live.documents().where("n = 1 AND title = sha2(string(id), 256)").count()
        == 1000
    )
    return batch_bytes


def test_bytes_read_for_scattered_updates_do_not_scale_with_index_size(spark, tmp_path):
    small_bytes, large_bytes = (
        measure_scattered_batch_bytes(spark, tmp_path / str(size), size)
        for size in (10_000, 100_000)
    )
    assert 0 < large_bytes < 1.2 * small_bytes


@pytest.mark.parametrize("n_documents, n_events", [(20_000, 10), (10, 60_000)])
def test_state_partition_count_scales_with_table_or_log_size(
    spark, tmp_path, monkeypatch, n_documents, n_events
):
    monkeypatch.setattr(keyed_table, "SLICE_BYTES", 2**17)
    live = LiveIndex(spark, f"{tmp_path}/out", INDEX)
    live.seed(
        spark.range(n_documents).selectExpr(
            "id", "sha2(string(id), 256) AS title", "0L AS n"
        )
    )
    payload_expr = "to_json(map('n', '1', 'title', sha2(string(id), 256)))"
    events_df = spark.range(n_events).selectExpr(
        "id", "'note'", "id", "'insert'", payload_expr
    )
    make_df(spark, EVENT_SCHEMA, []).union(events_df).write.parquet(
        log_path := f"{tmp_path}/log"
    )
    live.expect(spark.read.parquet(log_path))
    live.catch_up(follow(spark, log_path, EVENT_SCHEMA))
    assert (
        len(list(tmp_path.glob("out/position/state/0/[0-9]*")))
        >= 2 * spark.sparkContext.defaultParallelism
    )
    assert live.documents().selectExpr("count(*)", "sum(n)").first() == (
        max(n_documents, n_events),
        n_events,
    )


def test_stream_splits_large_table_file_into_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SLICE_BYTES", 2**17)
    df = spark.range(0, 20_000, 1, 1).selectExpr("id", "sha2(string(id), 256) AS title")
    partition_sizes = []
    table = keyed_table.KeyedTable(spark, f"{tmp_path}/table", ["id"]).replace(df)

    def record_partition_sizes(batch_df, batch_id):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())

    writer = table.follow(df.schema).writeStream.option(
        "checkpointLocation", f"{tmp_path}/position"
    )
    writer.foreachBatch(record_partition_sizes).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_stream_splits_large_log_file_into_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "SLICE_BYTES", 2**17)
    events_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS seq", "sha2(string(id), 256) AS payload"
    )
    partition_sizes = []
    events_df.write.option("parquet.block.size", 2**16).parquet(f"{tmp_path}/log")

    def record_partition_sizes(batch_df, batch_id):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())

    log_stream = follow(spark, f"{tmp_path}/log", "seq bigint, payload string")
    writer = log_stream.writeStream.option("checkpointLocation", f"{tmp_path}/position")
    writer.foreachBatch(record_partition_sizes).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000
    assert log_stream.sparkSession is spark


def test_task_starts_writing_before_input_is_exhausted(spark, tmp_path):
    def yield_then_wait_for_output_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("*.parquet")):
            assert time.monotonic() < deadline, "the task holds back all its rows"
            time.sleep(0.05)

    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "concat('kind', id % 5, ':', id) AS key"
    )
    instrumented_df = df.mapInArrow(yield_then_wait_for_output_file, df.schema)
    original_conf = spark.conf.getAll
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["key"]).replace(
        instrumented_df
    )
    assert_same_rows(table.read(), df)
    assert spark.conf.getAll == original_conf


def test_no_rows_lost_when_prefixes_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "IF(id % 99 = 0, NULL, concat('kind', id % 50, ':', id % 200)) AS key"
    )
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["key"]).replace(df)
    assert_same_rows(table.read(), df)
    assert len(table.read().inputFiles()) == len(table.parts_of(df))


def test_batch_loads_and_stream_share_index_without_changing_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    live = LiveIndex(spark, f"{tmp_path}/out", INDEX, strict=True)
    live.seed(
        make_df(
            spark, "id int, title string, n int", [(1, "first", 0), (2, "second", 0)]
        )
    )
    log_stream = follow(
        spark,
        append_log_file(
            tmp_path / "log",
            EVENT_SCHEMA,
            [(1, "note", 1, "update", '{"n":"5000000000"}')],
        ),
        EVENT_SCHEMA,
    )
    live.catch_up(log_stream)
    live.load(
        make_df(
            spark,
            EVENT_SCHEMA,
            [
                (8, "note", 1, "update", '{"title":"loaded"}'),
                (9, "note", 2, "delete", None),
            ],
        )
    )
    append_log_file(
        tmp_path / "log",
        EVENT_SCHEMA,
        [(n, "note", n - 1, "update", '{"title":"late","n":"7"}') for n in (2, 3)],
    )
    live.catch_up(log_stream)
    assert_same_rows(live.documents(), [(1, "loaded", 7, 8)])
    assert (
        live.quarantine().columns == ["id", "seq", "op", "payload", "reason"]
        and live.quarantine().isEmpty()
    )
    assert spark.conf.getAll == original_conf


def test_search_index_rejects_available_now_trigger_and_load_after_streaming(
    spark, tmp_path
):
    live = LiveSearchIndex(spark, f"{tmp_path}/out", INDEX)
    live.seed(make_df(spark, DOCUMENT_SCHEMA, []))
    log_stream = follow(
        spark, append_log_file(tmp_path / "log", EVENT_SCHEMA, []), EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="its own writes"):
        live.start(log_stream, availableNow=True)
    live.catch_up(log_stream)
    with pytest.raises(ValueError, match="follows a stream"):
        live.load(make_df(spark, EVENT_SCHEMA, []))
    assert live.inverted.statistics.report().isEmpty()
