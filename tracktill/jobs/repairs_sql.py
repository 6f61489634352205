"""DuckDB SQL for the repaired invoices."""

from tracktill.plans.quality_sql import DUPLICATE_ACCOUNTS
from tracktill.plans.stages_sql import CUSTOMERS, INVOICES, LINES, money

INVOICE_REPAIR = f"""
WITH filled AS (
    SELECT *, COALESCE(main_customer_id, customer_id) AS buyer,
           COALESCE(invoice_date, booked_at) AS sold,
           COALESCE(NULLIF(TRIM(billing_country, ' '), ''),
                    NULLIF(TRIM(country, ' '), '')) AS typed,
           {money("COALESCE(total, line_total)")} AS amount
    FROM {INVOICES}
         LEFT JOIN {CUSTOMERS} USING (customer_id)
         LEFT JOIN ({DUPLICATE_ACCOUNTS}) USING (customer_id)
         LEFT JOIN (SELECT invoice_id, SUM(revenue) AS line_total FROM {LINES}
                    GROUP BY ALL HAVING COUNT(revenue) = COUNT(*)) USING (invoice_id)),
spellings AS (
    SELECT typed,
           FIRST(typed) OVER (PARTITION BY LOWER(typed) ORDER BY COUNT(*) DESC, typed) AS usual
    FROM filled GROUP BY typed)
SELECT invoice_id, buyer AS customer_id, sold AS invoice_date, usual AS billing_country,
       amount AS total,
       (buyer IS DISTINCT FROM filled.customer_id)::BIGINT
       + (sold IS DISTINCT FROM filled.invoice_date)::BIGINT
       + (usual IS DISTINCT FROM filled.billing_country)::BIGINT
       + (amount IS DISTINCT FROM filled.total)::BIGINT AS repairs
FROM filled LEFT JOIN spellings USING (typed)"""
