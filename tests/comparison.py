"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import contextlib
import importlib.util
import io
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tracktill.sources.schemas import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each exported table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    connection = connect_duckdb(data_dir)
    return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""
    missing = list((Counter(expected) - Counter(actual)).elements())
    unexpected = list((Counter(actual) - Counter(expected)).elements())

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b

    missing.sort(key=non_float_sort_key)
    unexpected.sort(key=non_float_sort_key)
    assert len(missing) == len(
        unexpected
    ), f"missing {missing[:5]}, surplus {unexpected[:5]}"
    for expected_row, actual_row in zip(missing, unexpected):
        assert all(
            map(values_match, expected_row, actual_row)
        ), f"expected {expected_row}, found {actual_row}"


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> int:
    """Assert that ``df`` has the same schema and rows as the SQL result; return the row count."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes
    expected = connection.sql(sql).fetchall()
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def get_reference_sql(query_fn) -> str | None:
    """Return the SQL constant named after ``query_fn`` in its sibling ``_sql`` module, if any."""
    module_name = f"{query_fn.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), query_fn.__name__.upper(), None
    )


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as pipe-delimited strings for comparison with hand-computed results."""
    return [" | ".join(map(str, row)) for row in collect_rows(df, *columns)]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
