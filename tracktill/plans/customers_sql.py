"""DuckDB SQL for the customer purchasing behavior reports."""

from tracktill.plans.stages_sql import (
    CUSTOMERS,
    DAYS_SINCE_LAST,
    INVOICES,
    SALES,
    money,
    quotient,
)

CUSTOMER_BASKET_SIZE = f"""
SELECT customer_id, {quotient("COUNT(*)", "COUNT(DISTINCT invoice_id)")} AS average_basket_size
FROM {SALES} GROUP BY customer_id"""

PURCHASE_PATTERNS = f"""
SELECT customer_id, {money("SUM(total)")} AS total_spent,
       {quotient("SUM(total)", "COUNT(*)")} AS avg_order_value,
       MAX(invoice_date) AS last_purchase_date, {DAYS_SINCE_LAST} AS days_since_last_purchase,
       COUNT(*) AS total_purchases, average_basket_size
FROM {INVOICES} JOIN ({CUSTOMER_BASKET_SIZE}) USING (customer_id)
GROUP BY customer_id, average_basket_size"""

MULTI_GENRE_CUSTOMERS = f"""
SELECT customer_id, full_name AS name, COUNT(DISTINCT genre_id) AS number_of_genres
FROM {SALES} JOIN track USING (track_id) JOIN {CUSTOMERS} USING (customer_id)
GROUP BY ALL HAVING number_of_genres > 2"""

PURCHASE_GAPS = """
WITH days AS (
    SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS bought FROM invoice
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)
SELECT customer_id, COUNT(gap) AS n_gaps, AVG(gap) AS mean_gap_days,
       MEDIAN(gap) AS median_gap_days, MAX(gap) AS max_gap_days
FROM (SELECT *, LEAD(bought) OVER (PARTITION BY customer_id ORDER BY bought) - bought AS gap
      FROM days)
GROUP BY ALL HAVING n_gaps > 0"""

CUSTOMER_TENURE = f"""
SELECT customer_id, started AS first_purchase_date, ended AS recent_purchase_date,
       CAST(ended AS DATE) - CAST(started AS DATE) AS purchasing_period,
       invoices AS count_of_invoices, {money("spent")} AS total_amount_spent,
       CASE WHEN started > TIMESTAMP '2017-12-31' THEN 'new customer'
            WHEN started < TIMESTAMP '2017-12-31' AND purchasing_period > 730
            THEN 'long term customer' END AS customer_category
FROM (SELECT customer_id, MIN(invoice_date) AS started, MAX(invoice_date) AS ended,
             COUNT(DISTINCT invoice_id) AS invoices, SUM(revenue) AS spent
      FROM {SALES} SEMI JOIN store_customer USING (customer_id) GROUP BY ALL)"""

TENURE_COHORTS = f"""
WITH variety AS (
    SELECT customer_id, COUNT(track_id) AS tracks
    FROM (SELECT DISTINCT customer_id, invoice_id, track_id FROM {SALES}) GROUP BY ALL),
habits AS (
    SELECT customer_category, total_amount_spent AS spend,
           {quotient("tracks", "count_of_invoices", 6)} AS basket,
           {quotient("365 * count_of_invoices", "purchasing_period")} AS pace,
           {quotient("total_amount_spent", "count_of_invoices", 6)} AS ticket
    FROM ({CUSTOMER_TENURE}) JOIN variety USING (customer_id))
SELECT customer_category, COUNT(*) AS count_customers,
       {quotient("SUM(basket)", "COUNT(basket)")} AS avg_cat_basket_size,
       {quotient("SUM(pace)", "COUNT(pace)")} AS avg_cat_freq,
       {quotient("SUM(spend)", "COUNT(spend)")} AS avg_cat_total_spend,
       {quotient("SUM(ticket)", "COUNT(ticket)")} AS avg_order_value_cat
FROM habits GROUP BY customer_category"""
