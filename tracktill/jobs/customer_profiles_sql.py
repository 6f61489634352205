"""DuckDB SQL for a full recompute of the customer purchase profiles."""

from tracktill.plans.customers_sql import CUSTOMER_BASKET_SIZE
from tracktill.plans.stages_sql import INVOICES, money

CUSTOMER_PROFILE_REFRESH = f"""
SELECT customer_id, COUNT(*) AS total_purchases, {money("SUM(total)")} AS total_spent,
       MIN(invoice_date) AS first_purchase_date, MAX(invoice_date) AS last_purchase_date,
       average_basket_size
FROM {INVOICES} LEFT JOIN ({CUSTOMER_BASKET_SIZE}) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL"""
