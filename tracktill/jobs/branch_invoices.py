"""Ingest branch invoices from raw CSV text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tracktill.operators.joins import null_safe_join
from tracktill.scratch import Workspace, materialize, new_scratch_path
from tracktill.sources.invoice_csv import parse_invoices
from tracktill.sources.schemas import INVOICE_COLUMNS
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable

LINEAGE_COLUMNS = ["dump_line_id", "file_name"]


def validate_dump_lines(
    store: Store, workspace: Workspace, existing: DataFrame | None = None
) -> DataFrame:
    """Parse the dump's lines into typed columns and assign each a ``status``.

    For an invoice already in ``existing``, only its original source line is marked as loaded.
    """
    parsed = workspace.keep(parse_invoices(store.delivered("invoice_dump")))
    valid_lines = parsed.filter(isnull("problem"))
    first_lines = valid_lines.groupBy("invoice_id").agg(
        F.min("dump_line_id").alias("dump_line_id")
    )
    if existing is not None:
        replayed_lines = valid_lines.join(
            existing, ["invoice_id", *LINEAGE_COLUMNS], "left_semi"
        )
        new_lines = first_lines.join(existing, "invoice_id", "left_anti")
        first_lines = new_lines.unionByName(replayed_lines.select(*new_lines.columns))
    # Join on line id rather than invoice id so a heavily duplicated invoice cannot cause skew.
    loaded_flags = first_lines.select("dump_line_id", lit("loaded").alias("verdict"))
    status = coalesce("problem", "verdict", lit("repeat"))
    return parsed.join(loaded_flags, "dump_line_id", "left").withColumn(
        "status", status
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    rejected = lines.filter(~col("status").isin("loaded", "header"))
    return rejected.select(*LINEAGE_COLUMNS, "raw_line", "status")


def _append_missing(table: StoredTable, df: DataFrame, join_keys: list[str]) -> None:
    if table.exists:
        df = null_safe_join(df, table.read().select(*join_keys), join_keys, "left_anti")
    table.append(df)


def invoice_dump_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the first valid record for each invoice and return every line with its ``status``.

    Loaded records are appended to the ``invoice`` table with their lineage columns. Malformed
    lines, invalid values and later duplicates go to ``quarantine`` with their file name and raw
    text. A dump may be incremental or overlap earlier dumps: no record is lost or loaded twice.
    """
    output = output or new_scratch_path(spark, "branch-invoices")
    invoices, quarantine = (
        StoredTable(spark, f"{output}/{name}") for name in ("invoice", "quarantine")
    )
    with Workspace(spark) as workspace:
        existing = invoices.read() if invoices.exists else None
        lines = materialize(
            validate_dump_lines(Store.open(spark, source), workspace, existing)
        )
    loaded = lines.filter(col("status") == "loaded").select(
        *INVOICE_COLUMNS, *LINEAGE_COLUMNS
    )
    _append_missing(invoices, loaded, ["invoice_id"])
    _append_missing(quarantine, rejected_lines(lines), [*LINEAGE_COLUMNS, "raw_line"])
    return lines.select("dump_line_id", "status", *INVOICE_COLUMNS)
