"""Shared fixtures, including the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from siftwell.operators import pages, ranking
from siftwell.operators.saved import words
from siftwell.session import get_session
from siftwell.sources import keyed_table, sizes

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run hundreds of tiny queries that finish too quickly to benefit from the JVM's optimizing compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"
    # Hadoop spawns a process to set the permissions of each file.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", f"{jvm_options} -Djdk.lang.Process.launchMechanism=VFORK"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # On data this small, setting up memory pages, compressors and checksum files would dominate the run time.
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.compress": "false",
        "spark.shuffle.checksum.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Use a zone far from UTC and with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force the large-data code paths on small inputs: no broadcasts, partitioned tables, multi-level page merges."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(sizes, "MAX_RULE_BYTES", -1)
    monkeypatch.setattr(keyed_table, "RUN_DIGITS", 1)
    monkeypatch.setattr(keyed_table, "MIN_PARTS", 1)
    monkeypatch.setattr(keyed_table, "scan_tasks", lambda df: 3)
    monkeypatch.setattr(pages, "scan_tasks", lambda df: 9)
    monkeypatch.setattr(pages, "MAX_MERGED_ROWS", 3)
    monkeypatch.setattr(pages, "MAX_KEPT_PER_TASK", 60)
    monkeypatch.setattr(ranking, "PILOT_SHARE", 3)
    monkeypatch.setattr(words, "MAX_LISTED_WORDS", 1)
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def at_any_scale(request):
    """Run a test twice: once with the defaults and once with `at_scale`."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def side_by_side(request):
    """Call a check with the test's parameters. The first case runs all selected cases concurrently in a thread pool.

    Jobs on tiny tables spend most of their time in single-threaded query planning. Each case still reports its own result.
    """

    def run(check: Callable[..., None]) -> None:
        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(4) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_OUTCOME].result()

    return run
