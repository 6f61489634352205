"""DuckDB SQL for the churn reports."""

from tracktill.plans.stages_sql import (
    CUSTOMERS,
    EARLIER_PERIOD_FILTER,
    RECENT_PERIOD_FILTER,
    quotient,
)

CHURN_RATE = f"""
SELECT {quotient("100 * (COUNT(*) - COUNT(stayed))", "COUNT(*)")} AS churn_rate_percent
FROM (SELECT DISTINCT customer_id FROM invoice WHERE {EARLIER_PERIOD_FILTER})
     LEFT JOIN (SELECT DISTINCT customer_id, TRUE AS stayed FROM invoice WHERE {RECENT_PERIOD_FILTER})
     USING (customer_id)"""

LAPSED_CUSTOMERS = f"""
SELECT customer_id, full_name AS Customer_name, MAX(invoice_date) AS last_purchase_date
FROM invoice JOIN {CUSTOMERS} USING (customer_id)
WHERE invoice_date <= TIMESTAMP '2020-12-30'
GROUP BY ALL HAVING last_purchase_date < TIMESTAMP '2020-09-30'"""

CHURNED_CUSTOMERS = f"""
SELECT DISTINCT billing_country, customer_id
FROM (FROM invoice WHERE {EARLIER_PERIOD_FILTER})
     ANTI JOIN (FROM invoice WHERE {RECENT_PERIOD_FILTER}) USING (billing_country, customer_id)"""

REGIONAL_CHURN = f"""
SELECT billing_country, IFNULL(lost, 0) AS n_customers_churned, had AS n_cust_in_earlier_period,
       {quotient("100 * n_customers_churned", "had")} AS churn_rate
FROM (SELECT billing_country, COUNT(DISTINCT [customer_id]) AS had
      FROM invoice WHERE {EARLIER_PERIOD_FILTER} GROUP BY ALL)
     LEFT JOIN (SELECT billing_country, COUNT(*) AS lost FROM ({CHURNED_CUSTOMERS}) GROUP BY ALL)
     USING (billing_country)"""

CHURN_RATE_HISTORY = f"""
WITH dates AS (
    SELECT moment, moment - INTERVAL 6 MONTH AS cut
    FROM GENERATE_SERIES(TIMESTAMP '2018-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH)
         AS series(moment)),
buyers AS (
    SELECT moment, customer_id IS NULL OR MAX(invoice_date) < cut AS gone
    FROM dates JOIN invoice ON invoice_date <= moment
    GROUP BY moment, cut, customer_id HAVING MIN(invoice_date) < cut)
SELECT CAST(moment AS DATE) AS as_of_date, COUNT(gone) AS earlier_buyers,
       COUNT(*) FILTER (WHERE gone) AS churned_buyers,
       {quotient("100 * churned_buyers", "earlier_buyers")} AS churn_rate_percent
FROM dates LEFT JOIN buyers USING (moment) GROUP BY moment"""
