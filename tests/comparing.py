"""Helpers for comparing DataFrames with expected rows and with DuckDB query results."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.runtime import session_settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = (str(data_type).lower() for data_type in result.types)
        assert df.dtypes == [
            (n, SPARK_TYPES.get(t, t)) for n, t in zip(result.columns, types)
        ]
        assert_rows_equal(df, result.fetchall(), ordered)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that ``df`` has the expected rows, comparing floats with a tolerance of 1e-9."""
    actual, expected = [tuple(row) for row in df.collect()], [
        tuple(row) for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its scan nodes, before any downstream filter."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if "Scan" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_no_cross_join(df: DataFrame) -> None:
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(df))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]
