"""Aggregate lookup queries (counts, sums and averages) in DuckDB SQL."""

from tracktill.plans.stages_sql import CUSTOMERS, INVOICES, LINES, money, quotient

STORE_SIZE = """
SELECT (SELECT COUNT(DISTINCT customer_id) FROM store_customer) AS customers,
       (SELECT COUNT(DISTINCT invoice_id) FROM invoice) AS invoices,
       (SELECT COUNT(*) FROM track) AS tracks"""

INVOICE_SUMMARY = f"""
SELECT COUNT(*) AS invoices, {money("SUM(total)")} AS revenue, MAX(total) AS highest
FROM {INVOICES}"""

INVOICES_AROUND_CUTOFF = f"""
SELECT COUNT(*) FILTER (WHERE invoice_date < '2017-12-31') AS before_cutoff,
       COUNT(*) FILTER (WHERE invoice_date = '2017-12-31') AS at_cutoff,
       COUNT(*) FILTER (WHERE invoice_date > '2017-12-31') AS after_cutoff
FROM {INVOICES}"""

COUNTRY_REVENUE_SHARES = f"""
SELECT *, {quotient("100 * revenue", "SUM(revenue) OVER ()")} AS percentage
FROM (SELECT billing_country, {money("SUM(total)")} AS revenue FROM {INVOICES} GROUP BY ALL)"""

ABOVE_AVERAGE_SPENDERS = f"""
SELECT *, {quotient("SUM(total_spent) OVER market", "COUNT(total_spent) OVER market")}
              AS country_mean
FROM (SELECT billing_country, customer_id, {money("SUM(total)")} AS total_spent FROM {INVOICES}
      WHERE customer_id IS NOT NULL AND billing_country IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY billing_country)
QUALIFY total_spent > country_mean"""

CATALOGUE_BY_GENRE_AND_FORMAT = """
SELECT genre_id, media_type_id, COUNT(*) AS tracks FROM track GROUP BY ALL"""

CUSTOMERS_PER_NAME = (
    f"SELECT full_name, COUNT(*) AS customers FROM {CUSTOMERS} GROUP BY ALL"
)

ALBUM_TRACK_COUNTS = """
SELECT album_id, title, COUNT(*) AS tracks FROM album JOIN track USING (album_id) GROUP BY ALL"""

COMPOSER_COVERAGE = """
SELECT genre_id, COUNT(*) AS tracks, COUNT(composer) AS with_composer FROM track GROUP BY ALL"""

MARKET_REACH = """
SELECT billing_country, COUNT(DISTINCT customer_id) AS buyers,
       COUNT(DISTINCT billing_city) AS cities
FROM invoice GROUP BY ALL"""

TRACK_TOTALS = f"""
SELECT track_id, CAST(SUM(quantity) AS BIGINT) AS units, {money("SUM(revenue)")} AS revenue
FROM {LINES} GROUP BY ALL"""

MEAN_INVOICE_BY_COUNTRY = f"""
SELECT billing_country, {quotient("SUM(total)", "COUNT(total)")} AS mean_total
FROM {INVOICES} GROUP BY billing_country"""

FIRST_AND_LAST_PURCHASES = """
SELECT customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
FROM invoice GROUP BY ALL"""

_INVOICE_COUNTS_BY_CUSTOMER = """(
    SELECT customer_id, COUNT(DISTINCT invoice_id) AS invoices FROM invoice
    WHERE customer_id IS NOT NULL GROUP BY ALL)"""

FREQUENT_BUYERS = f"FROM {_INVOICE_COUNTS_BY_CUSTOMER} WHERE invoices >= 12"

BUYERS_BY_INVOICE_COUNT = f"""
SELECT invoices, COUNT(*) AS customers FROM {_INVOICE_COUNTS_BY_CUSTOMER} GROUP BY ALL"""

BILLING_PLACES = (
    "SELECT DISTINCT billing_country, billing_state, billing_city FROM invoice"
)
