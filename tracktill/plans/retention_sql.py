"""DuckDB SQL for the retention reports."""

from tracktill.plans.stages_sql import (
    EARLIER_PERIOD_FILTER,
    INVOICES,
    RECENT_PERIOD_FILTER,
    quotient,
    sum_or_zero,
)

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, MIN(invoice_month) AS cohort_month,
           COUNT(*) OVER (PARTITION BY MIN(invoice_month)) AS cohort_size
    FROM {INVOICES} WHERE customer_id IS NOT NULL GROUP BY customer_id),
activity AS (
    SELECT cohort_month, DATE_DIFF('month', cohort_month, invoice_month) AS months_since,
           cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
           {sum_or_zero("total")} AS revenue
    FROM {INVOICES} JOIN members USING (customer_id)
    WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_customers,
       {quotient("100 * active_customers", "cohort_size")} AS retention_percent, revenue,
       {quotient("SUM(revenue) OVER so_far", "cohort_size")} AS value_per_customer
FROM activity WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since)"""

CUSTOMER_SURVIVAL = """
WITH lives AS (
    SELECT MAX(invoice_date) < TIMESTAMP '2020-07-03' AS gone,
           DATE_DIFF('month', MIN(invoice_date),
                     IF(gone, MAX(invoice_date), TIMESTAMP '2020-07-03')) AS lived
    FROM invoice WHERE customer_id IS NOT NULL AND invoice_date <= TIMESTAMP '2020-12-30'
    GROUP BY customer_id HAVING MIN(invoice_date) < TIMESTAMP '2020-07-03'),
steps AS (
    SELECT months, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE gone AND lived = months) AS leavers
    FROM (SELECT DISTINCT lived AS months FROM lives) JOIN lives ON lived >= months GROUP BY ALL)
SELECT *, PRODUCT(1 - leavers / at_risk) OVER (ORDER BY months) AS survival FROM steps"""

SPEND_DECLINE = f"""
SELECT customer_id, previous_spend, recent_spend,
       {quotient("100 * (previous_spend - recent_spend)", "previous_spend")} AS decline_percent,
       still_buying
FROM (SELECT customer_id, {sum_or_zero("total", EARLIER_PERIOD_FILTER)} AS previous_spend,
             {sum_or_zero("total", RECENT_PERIOD_FILTER)} AS recent_spend, BOOL_OR({RECENT_PERIOD_FILTER}) AS still_buying
      FROM {INVOICES} WHERE invoice_date >= TIMESTAMP '2019-12-30' GROUP BY ALL)
WHERE customer_id IS NOT NULL AND previous_spend > GREATEST(recent_spend, 0)"""

REVENUE_BRIDGE = f"""
WITH buyers AS (
    SELECT billing_country, customer_id, LIST(DISTINCT years_ago ORDER BY years_ago) AS seen,
           {sum_or_zero("total", "years_ago = 1")} AS earlier,
           {sum_or_zero("total", "years_ago = 0")} AS later
    FROM (SELECT *, CASE WHEN invoice_date >= TIMESTAMP '2019-12-30' THEN 0
                         WHEN invoice_date >= TIMESTAMP '2018-12-30' THEN 1 ELSE 2 END AS years_ago
          FROM {INVOICES} WHERE invoice_date <= TIMESTAMP '2020-12-30')
    GROUP BY ALL)
SELECT billing_country,
       CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN seen[1] = 1 THEN 'lost'
            WHEN seen = [0] THEN 'new' WHEN seen = [0, 2] THEN 'won back'
            ELSE ['spent less', 'steady', 'spent more'][2 + SIGN(later - earlier)] END AS movement,
       COUNT(customer_id) AS customers, {sum_or_zero("earlier")} AS previous_revenue,
       {sum_or_zero("later")} AS recent_revenue, {sum_or_zero("later - earlier")} AS change
FROM buyers WHERE seen != [2] GROUP BY ALL"""
