"""Build each customer's billing address history as SCD Type 2 validity periods."""

from pyspark.sql import DataFrame, SparkSession

from tracktill.operators.changes import build_validity_periods
from tracktill.plans.geography import BILLING_PLACE
from tracktill.scratch import new_scratch_path
from tracktill.sources.store import Source, Store
from tracktill.sources.stored_table import StoredTable


def customer_address_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return ``address_history``, used to distinguish relocation from churn.

    Each customer's invoices are ordered by date, then id. A new period starts whenever the billing
    country, state or city changes. A period is valid until the next one starts, and the last is
    open-ended. Invoices with a null customer, date or country are excluded.
    """
    invoices = Store.open(spark, source).invoices(
        "customer_id", "invoice_date", *BILLING_PLACE
    )
    valid_invoices = invoices.dropna(
        subset=["customer_id", "invoice_date", "billing_country"]
    )
    periods = build_validity_periods(
        valid_invoices, "customer_id", "invoice_date", "invoice_id", BILLING_PLACE
    )
    history = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'addresses')}/address_history"
    )
    history.replace(periods.withColumnRenamed("rows", "invoices"))
    return history.read()
