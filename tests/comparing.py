"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollwatch.duckdb_sql import with_shared_ctes
from rollwatch.sources.datasets import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the rows match in any order, with a floating-point tolerance of 1e-9."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may use the library's shared CTEs, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def list_table_files(folder: Path | str) -> set[Path]:
    """Return the relative paths of the Parquet files under ``folder`` visible to readers."""
    files = (file.relative_to(folder) for file in Path(folder).rglob("part-*.parquet"))
    return {
        file for file in files if not any(part.startswith("_") for part in file.parts)
    }


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain`` output without capturing stdout, which is shared across threads."""
    return df._jdf.queryExecution().simpleString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each planned shuffle; a materialized cache needs no shuffle."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        children = node.children()
        nodes.extend(map(children.apply, range(children.size())))
    return shuffles


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match DuckDB's, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_columns = list(zip(result.columns, map(str, result.types)))
        expected_rows = result.fetchall()
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert_rows(df, expected_rows)
    return len(expected_rows)


def _equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
