"""Strict parser for the invoice CSV lines sent by branch shops.

Spark's CSV reader is permissive: it trims numbers, repairs stray quotes and rounds amounts. Such
lines must be quarantined instead, so each field is validated against an exact pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from tracktill.sources.schemas import BIGINT, INVOICE_COLUMNS, PRICE, TABLES, TIME

# Possessive quantifiers never backtrack, so a line of any length is matched in one pass.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
RECORD_PATTERN = (
    rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(INVOICE_COLUMNS) - 1}}}\z"
)

NULL_VALUES = ["", r"\N"]

TYPE_PATTERNS = {
    BIGINT: r"[0-9]{1,18}",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    PRICE: r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
}


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return when(~text.isin(NULL_VALUES), text)


def parse_invoices(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Add the seven typed invoice columns and a ``problem`` column, which is null for valid records.

    ``problem`` is ``malformed`` if the line does not have seven well-formed fields, ``header`` for
    a header row, and ``bad_value`` if the invoice ID is missing or a field is invalid. In those
    cases all invoice columns are null.
    """
    fields = regexp_extract_all(concat(column, lit(",")), lit(f"({FIELD_PATTERN}),"))
    split_df = lines.withColumn(
        "_fields", when(col(column).rlike(RECORD_PATTERN), fields)
    ).withColumns(
        {
            name: _unquote_field(get("_fields", index))
            for index, name in enumerate(INVOICE_COLUMNS)
        }
    )

    typed_columns = {}
    is_invalid = isnull("invoice_id")
    for name in INVOICE_COLUMNS:
        text = col(name)
        data_type = TABLES["invoice"][name].dataType
        if data_type in TYPE_PATTERNS:
            typed_columns[name] = when(
                text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
            )
            is_invalid |= text.isNotNull() & typed_columns[name].isNull()
    reject_reason = (
        when(isnull("_fields"), "malformed")
        .when(col("invoice_id") == "invoice_id", "header")
        .when(is_invalid, "bad_value")
    )
    return split_df.withColumns({"problem": reject_reason, **typed_columns}).select(
        *lines.columns,
        "problem",
        *[when(isnull("problem"), col(name)).alias(name) for name in INVOICE_COLUMNS],
    )
