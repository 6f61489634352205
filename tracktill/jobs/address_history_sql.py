"""DuckDB SQL for billing address validity periods, using standard window functions."""

from tracktill.plans.stages_sql import INVOICES

CUSTOMER_ADDRESS_HISTORY = f"""
WITH marked AS (
    SELECT *, [billing_country, billing_state, billing_city] IS DISTINCT FROM
              LAG([billing_country, billing_state, billing_city])
              OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS moved
    FROM {INVOICES}
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND billing_country IS NOT NULL),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE moved)
              OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS period_no
    FROM marked)
SELECT customer_id, period_no, billing_country, billing_state, billing_city,
       MIN(invoice_date) AS valid_from,
       LEAD(MIN(invoice_date)) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to,
       COUNT(*) AS invoices
FROM numbered GROUP BY 1, 2, 3, 4, 5"""
