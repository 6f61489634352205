"""Lookup queries that filter rows and derive columns, in DuckDB SQL."""

from tracktill.plans.stages_sql import (
    CUSTOMERS,
    INVOICES,
    LINES,
    RECENT_PERIOD_FILTER,
    money,
    quotient,
)

ALL_INVOICES = "SELECT DISTINCT * FROM invoice"

LINE_AMOUNTS = f"""
SELECT invoice_line_id, invoice_id, quantity AS units, {money("revenue")} AS amount FROM {LINES}"""

LARGE_FOREIGN_INVOICES = """
SELECT DISTINCT invoice_id, invoice_date, billing_country, total FROM invoice
WHERE total >= 10 AND billing_country != 'USA' AND invoice_date < TIMESTAMP '2020-12-30'"""

UNPAID_LINES = """
SELECT DISTINCT * FROM invoice_line
WHERE (unit_price = 0 OR quantity <= 0) AND track_id IS NOT NULL"""

ANONYMOUS_INVOICES = """
SELECT DISTINCT invoice_id, invoice_date, total FROM invoice WHERE customer_id IS NULL"""

RECENT_INVOICES = f"""
SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice WHERE {RECENT_PERIOD_FILTER}"""

TRACK_LENGTH_CLASSES = """
SELECT track_id, milliseconds,
       CASE WHEN milliseconds >= 360000 THEN 'long' WHEN milliseconds >= 180000 THEN 'regular'
            WHEN milliseconds IS NOT NULL THEN 'short' ELSE 'unknown' END AS length_class
FROM track"""

TRACK_MINUTES = (
    f"SELECT track_id, {quotient('milliseconds', '60000')} AS minutes FROM track"
)

CUSTOMER_NAMES = f"SELECT customer_id, full_name FROM {CUSTOMERS}"

BILLING_ADDRESSES = f"""
SELECT invoice_id, IFNULL(billing_country, 'Not Available') AS billing_country,
       IFNULL(billing_state, 'Not Available') AS billing_state,
       IFNULL(billing_city, 'Not Available') AS billing_city
FROM {INVOICES}"""

LINE_DISCOUNTS = f"""
SELECT invoice_line_id, {money(money("unit_price") + " * quantity - revenue")} AS forgone,
       {quotient("100 * (unit_price - price_paid)", "unit_price")} AS discount_percent
FROM {LINES} JOIN track USING (track_id) WHERE price_paid < unit_price"""

BOOKING_DELAYS = f"""
SELECT invoice_id, CAST(booked_at AS DATE) - CAST(invoice_date AS DATE) AS days FROM {INVOICES}"""

LOOKBACK_STARTS = """
SELECT DISTINCT CAST(invoice_date AS DATE) AS sale_day,
       CAST(invoice_date - INTERVAL 6 MONTH AS DATE) AS lookback_start
FROM invoice WHERE invoice_date IS NOT NULL"""
