"""DuckDB SQL for the geographic reports."""

from tracktill.plans.stages_sql import (
    CUSTOMERS,
    EARLIER_PERIOD_FILTER,
    INVOICES,
    LINES,
    RECENT_PERIOD_FILTER,
    SALES,
    money,
    quotient,
    sum_or_zero,
)

CUSTOMER_GEOGRAPHY = f"""
SELECT * REPLACE (IFNULL(state, 'Not Available') AS state)
FROM (SELECT country, state, city, COUNT(*) AS customer_count FROM {CUSTOMERS} GROUP BY ALL)"""

REVENUE_BY_LOCATION = f"""
SELECT billing_country, billing_state, billing_city,
       {money("SUM(total)")} AS total_revenue, COUNT(*) AS invoices_count
FROM {INVOICES} GROUP BY ALL"""

REVENUE_LOCATION_ROLLUP = f"""
SELECT grain,
       IF(depth >= 1, billing_country, NULL) AS billing_country,
       IF(depth >= 2, billing_state, NULL) AS billing_state,
       IF(depth >= 3, billing_city, NULL) AS billing_city,
       {sum_or_zero("total")} AS total_revenue, COUNT(*) AS invoices_count,
       COUNT(DISTINCT customer_id) AS buyers
FROM (SELECT *, UNNEST(['world', 'country', 'state', 'city']) AS grain, UNNEST(RANGE(4)) AS depth
      FROM {INVOICES})
GROUP BY 1, 2, 3, 4"""

REGIONAL_BEHAVIOR = f"""
SELECT billing_country, COUNT(DISTINCT invoice_id) AS total_transactions,
       COUNT(DISTINCT customer_id) AS customer_count,
       {quotient("SUM(revenue)", "customer_count")} AS avg_sales_per_customer,
       {quotient("COUNT(*)", "total_transactions")} AS avg_basket_size
FROM {SALES} GROUP BY billing_country"""

COUNTRY_CUSTOMER_SPEND = f"""
SELECT billing_country, {quotient("SUM(spent)", "COUNT(spent)")} AS avg_total_spent_per_customer,
       COUNT(customer_id) AS number_of_customers,
       {quotient("SUM(tracks)", "COUNT(*)")} AS avg_tracks_per_customer
FROM (SELECT billing_country, customer_id, SUM(revenue) AS spent, COUNT(track_id) AS tracks
      FROM {SALES} GROUP BY ALL)
GROUP BY billing_country"""

MONTHLY_REVENUE_TREND = f"""
WITH calendar AS (
    SELECT billing_country AS market,
           CAST(UNNEST(GENERATE_SERIES(MIN(invoice_month), MAX(invoice_month), INTERVAL 1 MONTH))
                AS DATE) AS first_day
    FROM {INVOICES} GROUP BY billing_country),
monthly AS (
    SELECT market, first_day, COUNT(invoice_id) AS invoices, {sum_or_zero("total")} AS revenue
    FROM calendar LEFT JOIN {INVOICES}
         ON market IS NOT DISTINCT FROM billing_country AND first_day = invoice_month
    GROUP BY market, first_day),
based AS (
    SELECT *, SUM(revenue) OVER history AS so_far, LAG(revenue) OVER history AS month_base,
           LAG(revenue, 12) OVER history AS year_base
    FROM monthly WINDOW history AS (PARTITION BY market ORDER BY first_day))
SELECT market AS billing_country, first_day AS invoice_month, invoices, revenue,
       {money("so_far")} AS running_revenue,
       IF(month_base > 0, {quotient("100 * (revenue - month_base)", "month_base")}, NULL)
           AS month_change_percent,
       IF(year_base > 0, {quotient("100 * (revenue - year_base)", "year_base")}, NULL)
           AS year_change_percent
FROM based"""

LOCAL_MARKET_ANALYSIS = f"""
WITH placed AS (
    SELECT *,
           [grain, billing_country, billing_state, IF(grain = 'city', billing_city, NULL)] AS place
    FROM (SELECT *, UNNEST(['state', 'city']) AS grain FROM {INVOICES})),
sold AS (
    SELECT place, COUNT(DISTINCT invoice_id) AS baskets, COUNT(DISTINCT customer_id) AS buyers,
           SUM(revenue) AS revenue, COUNT(*) AS n_lines
    FROM placed JOIN {LINES} USING (invoice_id) GROUP BY ALL),
earlier AS (
    SELECT place, COUNT(*) AS had, COUNT(*) - COUNT(stayed) AS lost
    FROM (SELECT DISTINCT place, customer_id FROM placed WHERE {EARLIER_PERIOD_FILTER})
         LEFT JOIN (SELECT DISTINCT place, customer_id, TRUE AS stayed FROM placed WHERE {RECENT_PERIOD_FILTER})
         USING (place, customer_id)
    GROUP BY ALL)
SELECT place[1] AS grain, place[2] AS billing_country, place[3] AS billing_state,
       place[4] AS billing_city, IFNULL(baskets, 0) AS total_transactions,
       IFNULL(buyers, 0) AS customer_count,
       {quotient("revenue", "buyers")} AS avg_sales_per_customer,
       {quotient("n_lines", "baskets")} AS avg_basket_size,
       IFNULL(had, 0) AS n_cust_in_earlier_period, IFNULL(lost, 0) AS n_customers_churned,
       {quotient("100 * lost", "had")} AS churn_rate
FROM (SELECT DISTINCT place FROM placed)
     LEFT JOIN sold USING (place) LEFT JOIN earlier USING (place)"""
