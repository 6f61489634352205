"""Register Parquet directories as external tables in the Spark catalog."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYOUT_PROPERTY = "tracktill.layout"


class BucketSpec(NamedTuple):
    """Bucketing spec. Tables that share one join and group on ``column`` without a shuffle."""

    column: str
    count: int


def write_bucketed(df: DataFrame, location: str, bucket_spec: BucketSpec) -> None:
    """Write one sorted file per bucket. Bucketing requires a table, so a temporary one is used."""
    temp_table = f"bucketing_{uuid.uuid4().hex}"
    writer = df.repartition(bucket_spec.count, bucket_spec.column).write.format(
        "parquet"
    )
    writer.bucketBy(bucket_spec.count, bucket_spec.column).sortBy(bucket_spec.column)
    writer.saveAsTable(temp_table, path=location)
    df.sparkSession.sql(f"DROP TABLE {temp_table}")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(location)}"
    )


def create_or_update_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    bucket_spec: BucketSpec | None = None,
) -> None:
    """Create an external table at ``location``, or update its location and add missing columns."""
    layout = (
        "plain"
        if bucket_spec is None
        else f"{bucket_spec.count} buckets by {bucket_spec.column}"
    )
    if spark.catalog.tableExists(name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if LAYOUT_PROPERTY not in properties:
            raise ValueError(f"{name} exists and was not published by tracktill")
        if properties[LAYOUT_PROPERTY] != layout:
            # Bucketing cannot be altered. Dropping an external table leaves its data files intact.
            spark.sql(f"DROP TABLE {name}")

    bucket_clause = ""
    if bucket_spec:
        bucket_clause = (
            f"CLUSTERED BY ({bucket_spec.column}) INTO {bucket_spec.count} BUCKETS"
        )
    schema = schema.toNullable()
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {bucket_clause}
            LOCATION {_quote_sql_string(location)} TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{layout}')"""
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")
    existing_columns = spark.table(name).columns
    new_columns = StructType(
        [field for field in schema if field.name not in existing_columns]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
