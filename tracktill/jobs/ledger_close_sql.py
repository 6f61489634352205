"""DuckDB SQL for the per-country summary of the closed ledger."""

import re

from tracktill.jobs.branch_invoices_sql import INVOICE_DUMP_LOAD
from tracktill.plans.churn_sql import REGIONAL_CHURN
from tracktill.plans.stages_sql import money, sum_or_zero

_LEDGER_CHURN = re.sub(r"\bFROM invoice\b", "FROM ledger", REGIONAL_CHURN)
_CLOSED, _EXPORTED = (
    sum_or_zero("total", f"source {op} NULL") for op in ("IS NOT", "IS")
)

SALES_LEDGER_CLOSE = f"""
WITH own AS (SELECT DISTINCT * EXCLUDE (booked_at) FROM invoice),
winners AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoice_change
    WHERE change_kind IN ('upsert', 'delete') AND invoice_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY invoice_id, changed_at DESC, change_id DESC),
opening AS (
    SELECT *, 'store' AS source FROM own
    UNION ALL
    SELECT * EXCLUDE (dump_line_id, status), 'branch'
    FROM ({INVOICE_DUMP_LOAD}) ANTI JOIN own USING (invoice_id) WHERE status = 'loaded'),
ledger AS (
    FROM opening ANTI JOIN winners USING (invoice_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_kind, changed_at), 'correction'
    FROM winners WHERE change_kind = 'upsert'),
countries AS (
    SELECT billing_country, COUNT(*) FILTER (WHERE source = 'store') AS store_invoices,
           COUNT(*) FILTER (WHERE source = 'branch') AS branch_invoices,
           COUNT(*) FILTER (WHERE source = 'correction') AS corrected_invoices,
           {_CLOSED} AS total_revenue, {money(f"{_CLOSED} - {_EXPORTED}")} AS revenue_change
    FROM (FROM ledger UNION ALL SELECT *, NULL FROM own) GROUP BY ALL)
SELECT countries.*, churn_rate
FROM countries LEFT JOIN ({_LEDGER_CHURN}) rates
     ON countries.billing_country IS NOT DISTINCT FROM rates.billing_country"""
