"""Test table writes, the shared scratch directory and streaming log replay."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from siftwell.sources import journal, keyed_table, scratch
from siftwell.sources.files import Folder
from siftwell.sources.journal import Journal
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.logs import replay
from siftwell.sources.scratch import materialize, get_shared_folder, workspace
from siftwell.sources.sizes import estimate_size_bytes
from siftwell.sources.table import Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    append_log_file,
    make_df,
    get_physical_plan,
)


def test_writes_are_atomic_and_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(2)).read()
    with pytest.raises(PySparkException):
        table.append(
            spark.range(5, 9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
            "load",
        )
    table.append(spark.range(5, 6), "load").append(spark.range(6, 7), "load")

    assert column(Table(spark, str(tmp_path)).read(), "id") == [0, 1, 5]
    assert column(table.written("load"), "id") == [5]
    assert column(table.replace(spark.range(9, 10)).read(), "id") == [9]
    assert column(snapshot_df, "id") == [0, 1]


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, compact_after, at_any_scale
):
    def make_kv_df(*pairs):
        return make_df(spark, "key long, value string", pairs)

    initial_df = make_kv_df((1, "a"), (1, "b"), (2, "c"), (3, "d"))
    table = KeyedTable(
        spark, str(tmp_path), ["key"], initial=initial_df, compact_after=compact_after
    )
    table.upsert(make_kv_df((1, "e")), "one", cleared=make_kv_df((1, ""), (2, "")))
    assert_same_rows(table.read(), [(1, "e"), (3, "d")])
    table.upsert(make_kv_df((2, "f"), (2, "g"), (4, "h")), "two").upsert(
        make_kv_df(), "three", cleared=make_kv_df((4, ""))
    )
    table.upsert(make_kv_df((1, "i")), "four").upsert(
        make_kv_df((1, "again")), "one"
    ).upsert(make_kv_df((5, "j")), "five")
    assert_same_rows(table.read(), [(1, "i"), (2, "f"), (2, "g"), (3, "d"), (5, "j")])


def get_scanned_folders(df) -> set[str]:
    """Return the ``<write>/<partition>`` directories scanned by the DataFrame's physical plan."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scanned_dirs = set()
    for scan in (scans.apply(i) for i in range(scans.size())):
        partitions = scan.inputRDD().filePartitions()
        for files in (partitions.apply(i).files() for i in range(partitions.size())):
            scanned_dirs |= {
                "/".join(file.urlEncodedPath().split("/")[-3:-1]) for file in files
            }
    return {directory for directory in scanned_dirs if "_part=" in directory}


def test_small_upsert_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "scan_tasks", lambda df: 40)
    path = f"{tmp_path}/it's here"
    initial_df = spark.range(0, 1_000_000, 1000).selectExpr("id", "0 AS value")
    changes_df = spark.range(21_000, 23_000, 500).selectExpr("id", "1 AS value")
    dirs_before = get_scanned_folders(
        KeyedTable(spark, path, ["id"]).replace(initial_df).read()
    )

    table = KeyedTable(spark, path, ["id"])
    assert (
        len(dirs_before) > 30
        and len(get_scanned_folders(table.versions_of(changes_df))) == 1
    )
    assert_same_rows(table.versions_of(changes_df), [(21_000, 0), (22_000, 0)])
    for value in (1, 2):
        table.upsert(changes_df.withColumn("value", lit(value))).compact()
        dirs_after = get_scanned_folders(table.read())
        assert len(dirs_after - dirs_before) == len(
            dirs_before - dirs_after
        ) == 1 and "Join" not in get_physical_plan(table.read())
        assert dict(table.read().collect()) == dict(initial_df.collect()) | {
            row.id: value for row in changes_df.collect()
        }
    assert (
        table.read().count() == 1002
        and table.compact(dropping=col("id") >= 0).read().isEmpty()
    )


def test_long_journal_is_read_in_bundles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "BUNDLE_RECORDS", 10)
    writer = Journal(spark, str(tmp_path))
    files_read = []
    original_read = Folder.read
    for number in range(32):
        writer.add(number=number)
    monkeypatch.setattr(
        Folder,
        "read",
        lambda folder, name: files_read.append(name) or original_read(folder, name),
    )
    assert (
        Journal(spark, str(tmp_path)).records()
        == [{"number": number} for number in range(32)]
        and len(files_read) < 8
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as write:
        temp_df = write(spark.range(9).repartition(2))
        materialized_df = materialize(temp_df)
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_dir.exists()
    assert not temp_dir.exists() and materialized_df.count() == 9


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    with ExitStack() as first_context:
        first_context.enter_context(scratch._shuffle_cleanup_enabled(spark))
        with scratch._shuffle_cleanup_enabled(spark):
            first_context.close()
            assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "false"


def test_size_estimate_of_text_scan_reflects_file_size(spark):
    columns = [
        "repeat(sha2(string(id), 512), 3) AS text",
        *(f"'' AS empty_{number}" for number in range(20)),
    ]
    assert (
        estimate_size_bytes(
            materialize(spark.range(2000).selectExpr(*columns)).select("text")
        )
        > 2000 * 128
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_fake_session("local[2]")) == get_shared_folder(
        make_fake_session("local")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def stream_new_batches(spark, tmp_path, log_name: str) -> list[list[int]]:
    """Resume the stream from its checkpoint and return the IDs in each new micro-batch."""
    batches = []
    writer = replay(
        spark, f"{tmp_path}/{log_name}", "id long", f"{tmp_path}/segments", batches=3
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(column(batch_df, "id"))
    )
    writer.option("checkpointLocation", f"{tmp_path}/position").trigger(
        availableNow=True
    ).start().awaitTermination()
    return batches


@pytest.mark.parametrize("files", [1, 2, 3, 6])
def test_replay_splits_log_into_batches_and_reads_appended_files(
    spark, tmp_path, files
):
    spark.range(0, 30, 1, files).write.parquet(f"{tmp_path}/log")
    batches = stream_new_batches(spark, tmp_path, "log")
    assert len(batches) > 1 and sorted(sum(batches, [])) == list(range(30))
    assert any(tmp_path.glob("segments/*/*.parquet")) == (files < 3)

    assert stream_new_batches(spark, tmp_path, "log") == []
    spark.range(30, 40, 1, 2).write.mode("append").parquet(f"{tmp_path}/log")
    assert sorted(sum(stream_new_batches(spark, tmp_path, "log"), [])) == list(
        range(30, 40)
    )


def test_overwritten_single_file_log_is_redelivered(spark, tmp_path):
    for row_count in (0, 5, 9):
        pq.write_table(
            make_arrow_table("id long", zip(range(row_count))), tmp_path / "log.parquet"
        )
        assert sorted(
            sum(stream_new_batches(spark, tmp_path, "log.parquet"), [])
        ) == list(range(row_count))


@pytest.mark.parametrize("files", [1, 2, 3, 4])
def test_overwritten_file_is_redelivered_regardless_of_file_count(
    spark, tmp_path, files
):
    for file_index in range(files):
        append_log_file(tmp_path / "a log", "id long", [(file_index,)])
    assert sorted(sum(stream_new_batches(spark, tmp_path, "a log"), [])) == list(
        range(files)
    )
    pq.write_table(
        make_arrow_table("id long", [(0,), (10,)]), tmp_path / "a log" / "0.parquet"
    )
    append_log_file(tmp_path / "a log", "id long", [(20,)])
    assert sorted(sum(stream_new_batches(spark, tmp_path, "a log"), [])) == [0, 10, 20]
    assert stream_new_batches(spark, tmp_path, "a log") == []
