"""Batch DuckDB SQL that computes the expected results of the invoice streaming jobs."""

from tracktill.plans.stages_sql import DAYS_SINCE_LAST, INVOICES, money, sum_or_zero

STREAM_INVOICE_INGEST = f"""
FROM {INVOICES} WHERE COLUMNS(['customer_id', 'invoice_date', 'total']) IS NOT NULL"""

STREAM_DAILY_REVENUE = f"""
SELECT CAST(invoice_date AS DATE) AS sale_day, billing_country,
       COUNT(*) FILTER (WHERE NOT late) AS on_time_invoices,
       {sum_or_zero("total", "NOT late")} AS on_time_revenue,
       COUNT(*) FILTER (WHERE late) AS late_invoices, {sum_or_zero("total", "late")} AS late_revenue
FROM (SELECT *, booked_at > invoice_date + INTERVAL 168 HOUR AS late FROM {INVOICES})
WHERE invoice_date IS NOT NULL
GROUP BY ALL"""

STREAM_CUSTOMER_ACTIVITY = f"""
SELECT customer_id, COUNT(*) AS total_purchases, {money("SUM(total)")} AS total_spent,
       MAX(invoice_date) AS last_purchase_date,
       IF({DAYS_SINCE_LAST} <= 180, 'Active', 'Inactive') AS activity_status
FROM {INVOICES} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_PURCHASE_SPELLS = f"""
WITH paused AS (
    SELECT customer_id, CAST(invoice_date AS DATE) AS bought, total,
           bought - LAG(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS pause
    FROM {INVOICES} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE pause > 180) OVER (PARTITION BY customer_id ORDER BY bought)
                  AS comebacks
    FROM paused)
SELECT customer_id, MIN(bought) AS first_day, MAX(bought) AS last_day, COUNT(*) AS invoices,
       {sum_or_zero("total")} AS revenue, comebacks > 0 AS came_back
FROM numbered GROUP BY customer_id, comebacks"""
