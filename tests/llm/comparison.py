"""Helper for comparing corpus query results with DuckDB reference queries over the same file."""

import duckdb
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, collect_rows


def assert_matches_sql(df: DataFrame, data_dir: str, table: str, sql: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_rows(df), expected.fetchall())
