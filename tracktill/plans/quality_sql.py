"""DuckDB SQL for the data quality checks."""

from tracktill.plans.stages_sql import INVOICES, LINES, money
from tracktill.sources.schemas import FOREIGN_KEYS, TABLES, get_primary_key

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {get_primary_key(table)} AS key_value, COUNT(*) AS n_rows
    FROM {table} GROUP BY ALL HAVING n_rows >= 2""" for table in TABLES)

ROWS_WITH_NULLS = "FROM track EXCEPT ALL FROM track WHERE COLUMNS(*) IS NOT NULL"

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS n_rows,
           COUNT(*) - COUNT({column}) AS n_nulls,
           COUNT(*) FILTER (WHERE REPLACE(CAST({column} AS VARCHAR), ' ', '') = '') AS n_blank
    FROM {table}""" for table, schema in TABLES.items() for column in schema.names)

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{get_primary_key(parent)}' AS child_column,
           {get_primary_key(parent)} AS missing_id, COUNT(*) AS n_rows
    FROM (SELECT DISTINCT * FROM {child}) ANTI JOIN {parent} USING ({get_primary_key(parent)})
    WHERE missing_id IS NOT NULL
    GROUP BY ALL""" for child, parent in FOREIGN_KEYS)

BILLING_COUNTRY_MISMATCHES = """
SELECT customer_id, country, billing_country
FROM invoice JOIN store_customer USING (customer_id)
WHERE billing_country != country
GROUP BY ALL"""

INVOICE_RECONCILIATION = f"""
WITH summed AS (
    SELECT invoice_id, COUNT(*) AS found, {money("SUM(revenue)")} AS line_total
    FROM {LINES} WHERE invoice_id IS NOT NULL GROUP BY ALL)
SELECT invoice_id,
       CASE WHEN booked_at IS NULL THEN 'no_header'
            WHEN found IS NULL THEN 'no_lines'
            WHEN total IS NULL OR line_total IS NULL THEN 'unknown_amount'
            WHEN total <> line_total THEN 'mismatch' END AS status,
       total, line_total, {money("total - line_total")} AS difference,
       COALESCE(found, 0) AS n_lines
FROM {INVOICES} FULL JOIN summed USING (invoice_id)
WHERE status IS NOT NULL"""

DUPLICATE_ACCOUNTS = """
WITH people AS (
    SELECT DISTINCT customer_id,
           [COALESCE(TRIM(LOWER(STRIP_ACCENTS(part)), ' '), '')
            FOR part IN [first_name, last_name, country, city]] AS person
    FROM store_customer)
SELECT customer_id, MIN(customer_id) OVER same AS main_customer_id,
       COUNT(*) OVER same AS group_size
FROM people
WHERE NOT LIST_CONTAINS(person, '')
WINDOW same AS (PARTITION BY person)
QUALIFY group_size >= 2"""
