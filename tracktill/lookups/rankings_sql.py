"""DuckDB SQL equivalents of the ranking and sorting lookups."""

from tracktill.lookups.totals_sql import (
    ALBUM_TRACK_COUNTS,
    CATALOGUE_BY_GENRE_AND_FORMAT,
)
from tracktill.plans.stages_sql import ARTIST_TRACKS, GENRE_TRACKS, INVOICES, money

BEST_MONTHS_PER_COUNTRY = f"""
SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY invoices DESC) AS rnk
FROM (SELECT billing_country, invoice_month, COUNT(*) AS invoices FROM {INVOICES}
      WHERE invoice_date IS NOT NULL GROUP BY ALL)"""

GENRE_ORDER_PER_ARTIST = f"""
SELECT *, ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY tracks DESC, genre_id) AS rnk
FROM (SELECT artist_id, genre_id, COUNT(*) AS tracks
      FROM {ARTIST_TRACKS} JOIN {GENRE_TRACKS} USING (track_id) GROUP BY ALL)"""

FORMAT_RANKS_PER_GENRE = f"""
SELECT *, DENSE_RANK() OVER (PARTITION BY genre_id ORDER BY tracks DESC) AS rnk
FROM ({CATALOGUE_BY_GENRE_AND_FORMAT})"""

CUSTOMER_LEADERBOARD = f"""
SELECT *, ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS rnk
FROM (SELECT customer_id, {money("SUM(total)")} AS total_spent FROM {INVOICES}
      WHERE customer_id IS NOT NULL GROUP BY ALL)"""

ALBUM_LENGTH_RANKS = f"""
SELECT *, DENSE_RANK() OVER (ORDER BY tracks DESC) AS rnk FROM ({ALBUM_TRACK_COUNTS})"""

INVOICE_SIZE_THIRDS = f"""
SELECT invoice_id, total,
       CAST(NTILE(3) OVER (ORDER BY total NULLS FIRST, invoice_id) AS INTEGER) AS third
FROM {INVOICES}"""

PRICE_LIST = """
SELECT track_id, name, unit_price FROM track
ORDER BY unit_price DESC NULLS LAST, album_id NULLS FIRST, track_id"""

LARGEST_INVOICES = f"""
SELECT invoice_id, customer_id, total FROM {INVOICES}
ORDER BY total DESC NULLS LAST, invoice_id LIMIT 10"""

LARGEST_INVOICES_PER_COUNTRY = f"""
SELECT invoice_id, billing_country, total,
       ROW_NUMBER() OVER (PARTITION BY billing_country ORDER BY total DESC NULLS LAST, invoice_id)
           AS rnk
FROM {INVOICES} QUALIFY rnk <= 3"""
