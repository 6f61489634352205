"""DuckDB SQL equivalents of the join lookups."""

from tracktill.plans.stages_sql import (
    CUSTOMERS,
    EARLIER_PERIOD_FILTER,
    INVOICES,
    RECENT_PERIOD_FILTER,
    SALES,
    basket_items_sql,
    money,
    partners,
)

INVOICES_WITH_CUSTOMERS = f"""
SELECT customer_id, invoice_id, total, full_name, country
FROM {INVOICES} JOIN {CUSTOMERS} USING (customer_id)"""

DESCRIBED_LINES = f"""
SELECT invoice_line_id, billing_country, track.name, title, artist.name AS artist_name,
       genre.name AS genre_name
FROM {SALES} JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
     JOIN genre USING (genre_id)"""

CUSTOMERS_WITH_SPEND = f"""
SELECT customer_id, {money("SUM(total)")} AS total_spent
FROM {CUSTOMERS} LEFT JOIN {INVOICES} USING (customer_id) GROUP BY ALL"""

CUSTOMERS_WITHOUT_INVOICES = f"""
SELECT customer_id, full_name FROM {CUSTOMERS} ANTI JOIN invoice USING (customer_id)"""

CUSTOMERS_WITHOUT_RECENT_INVOICES = f"""
SELECT customer_id, full_name
FROM {CUSTOMERS} ANTI JOIN (FROM invoice WHERE {RECENT_PERIOD_FILTER}) USING (customer_id)"""

NEW_MARKET_BUYERS = f"""
SELECT DISTINCT billing_country, customer_id
FROM (FROM invoice WHERE {RECENT_PERIOD_FILTER})
     ANTI JOIN (FROM invoice WHERE {EARLIER_PERIOD_FILTER}) USING (billing_country, customer_id)"""

RETAINED_CUSTOMERS = f"""
SELECT customer_id FROM invoice WHERE customer_id IS NOT NULL
GROUP BY ALL HAVING BOOL_OR({EARLIER_PERIOD_FILTER}) AND BOOL_OR({RECENT_PERIOD_FILTER})"""

MEDIA_TYPE_PAIRS = f"""
SELECT item AS media_type1_id, partner AS media_type2_id, together AS invoices
FROM {partners(basket_items_sql("track", "media_type_id"))} WHERE item < partner"""
