"""DuckDB SQL for a full recompute of the corrected invoices and restated revenue."""

from tracktill.plans.stages_sql import sum_or_zero

_ORIGINAL = "(SELECT DISTINCT * EXCLUDE (booked_at) FROM invoice)"

INVOICE_CHANGE_MERGE = f"""
WITH winners AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoice_change
    WHERE change_kind IN ('upsert', 'delete') AND invoice_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY invoice_id, changed_at DESC, change_id DESC)
FROM {_ORIGINAL} ANTI JOIN winners USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, changed_at) FROM winners WHERE change_kind = 'upsert'"""

REVENUE_RESTATEMENT = f"""
SELECT CAST(DATE_TRUNC('month', invoice_date) AS DATE) AS invoice_month, billing_country,
       COUNT(*) FILTER (WHERE NOT merged) AS invoices_before,
       COUNT(*) FILTER (WHERE merged) AS invoices_after,
       {sum_or_zero("total", "NOT merged")} AS revenue_before,
       {sum_or_zero("total", "merged")} AS revenue_after
FROM (SELECT *, FALSE AS merged FROM {_ORIGINAL}
      UNION ALL SELECT *, TRUE FROM ({INVOICE_CHANGE_MERGE}))
GROUP BY ALL HAVING (invoices_before, revenue_before) != (invoices_after, revenue_after)"""
