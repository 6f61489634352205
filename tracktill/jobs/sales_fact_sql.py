"""DuckDB SQL for the denormalized sales fact table, with one row per invoice line."""

from tracktill.plans.stages_sql import CUSTOMERS, INVOICES, LINES, money

SALES_FACT_BUILD = f"""
SELECT invoice_line_id, invoice_id, invoice_date, invoice_month, customer_id,
       country AS home_country, billing_country, track_id, album_id, artist_id,
       artist.name AS artist_name, genre_id, genre.name AS genre_name, quantity,
       {money("revenue")} AS revenue
FROM {LINES} LEFT JOIN {INVOICES} USING (invoice_id) LEFT JOIN {CUSTOMERS} USING (customer_id)
     LEFT JOIN track USING (track_id) LEFT JOIN album USING (album_id)
     LEFT JOIN artist USING (artist_id) LEFT JOIN genre USING (genre_id)"""
