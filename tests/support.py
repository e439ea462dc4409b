"""Test helpers for building small inputs and comparing results with each other or with DuckDB."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.jobs.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a small DataFrame, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every application table to `data_dir` as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_log_file(log_dir: Path, schema: str, rows: Iterable[tuple | dict]) -> str:
    """Atomically add a Parquet file to `log_dir`, with a later modification time than all previous files."""
    log_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    temp_path = log_dir / ".draft"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    os.utime(temp_path, (0, time.time() + file_index))
    temp_path.rename(log_dir / f"{file_index}.parquet")
    return str(log_dir)


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each application table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by `order_by` if given and by the column itself otherwise."""
    return [
        row[name]
        for row in sorted(
            df.collect(), key=lambda row: _sort_key(row[order_by or name])
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read from files after data skipping. The plan must not contain a shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scans = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_key,
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert _values_match(
            left_row, right_row
        ), f"found {left_row}, expected {right_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, allow_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual.columns == list(
        expected.columns
    ), f"{actual.columns} are not {expected.columns}"
    rows = expected.fetchall()
    assert (
        rows or allow_empty
    ), "the SQL gives no rows, so the comparison would prove nothing"
    assert_same_rows(actual, rows)


def _row_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding error cannot misalign rows."""
    return _sort_key(
        [None if isinstance(value, float) else value for value in row]
    ), _sort_key(row)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (True, [_sort_key(item) for item in value])
    return (False,) if value is None else (True, value)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
