"""DuckDB SQL for the sales rankings."""

from tracktill.plans.stages_sql import (
    ARTIST_GENRE_SALES,
    CUSTOMERS,
    DOMESTIC_REVENUE,
    INVOICES,
    LINES,
    SALES,
    money,
    quotient,
    sum_or_zero,
)

TOP_TRACKS = f"""
SELECT track_id, track_name AS track, {money("SUM(revenue)")} AS total_rev,
       CAST(SUM(quantity) AS BIGINT) AS number_of_tracks, artist_name AS artist,
       genre_name AS genrename
FROM {ARTIST_GENRE_SALES} WHERE billing_country = 'USA' GROUP BY ALL"""

TOP_CUSTOMERS_PER_COUNTRY = f"""
SELECT country, customer_id, full_name, {money("spent")} AS total_rev,
       RANK() OVER (PARTITION BY country ORDER BY spent DESC NULLS LAST) AS rnk
FROM (SELECT customer_id, SUM(total) AS spent FROM {INVOICES} GROUP BY ALL)
     JOIN {CUSTOMERS} USING (customer_id)
QUALIFY rnk <= 5"""

TOP_TRACK_PER_CUSTOMER = f"""
SELECT DISTINCT ON (customer_id) customer_id, full_name, track_id, name,
       CAST(units AS BIGINT) AS total_units, CAST(1 AS BIGINT) AS rnk
FROM (SELECT customer_id, track_id, SUM(quantity) AS units FROM {SALES} GROUP BY ALL)
     JOIN {CUSTOMERS} USING (customer_id) JOIN track USING (track_id)
ORDER BY customer_id, units DESC NULLS LAST, track_id"""

ARTIST_SALES_SHARE = f"""
SELECT artist_id, artist_name, genre_id, genre_name, {money("earned")} AS total_rev,
       ROW_NUMBER() OVER (ORDER BY earned DESC NULLS LAST, artist_id, genre_id) AS rnk,
       {quotient("100 * earned", DOMESTIC_REVENUE)} AS percentage
FROM (SELECT artist_id, artist_name, genre_id, genre_name, SUM(revenue) AS earned
      FROM {ARTIST_GENRE_SALES} GROUP BY ALL)"""

TOP_ARTISTS_WITH_GENRE = f"""
SELECT artist_id, artist_name, {money("SUM(earned)")} AS total_rev,
       CAST(SUM(sold) AS BIGINT) AS units, RANK() OVER (ORDER BY SUM(earned) DESC) AS rnk,
       FIRST(genre_id ORDER BY earned DESC, genre_id) AS top_genre_id,
       FIRST(genre_name ORDER BY earned DESC, genre_id) AS top_genre_name
FROM (SELECT artist_id, artist_name, genre_id, genre_name, {sum_or_zero("revenue")} AS earned,
             COALESCE(SUM(quantity), 0) AS sold
      FROM {ARTIST_GENRE_SALES} WHERE billing_country = 'USA' GROUP BY ALL)
GROUP BY artist_id, artist_name"""

TRACK_REVENUE_CONCENTRATION = f"""
WITH earners AS (
    SELECT track_id, SUM(revenue) AS earned FROM {LINES} SEMI JOIN track USING (track_id)
    GROUP BY ALL HAVING earned > 0),
ordered AS (
    SELECT *, ROW_NUMBER() OVER best AS rnk, SUM(earned) OVER best AS so_far,
           SUM(earned) OVER () AS in_all
    FROM earners WINDOW best AS (ORDER BY earned DESC, track_id))
SELECT track_id, {money("earned")} AS revenue, rnk, {money("so_far")} AS running_revenue,
       {quotient("100 * so_far", "in_all")} AS running_percent
FROM ordered"""
