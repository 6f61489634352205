"""DuckDB SQL for the recommendation reports, scoring every candidate."""

from tracktill.plans.stages_sql import (
    ALBUM_TRACKS,
    CUSTOMERS,
    GENRE_SALES,
    SALES,
    partners,
    sum_or_zero,
)

UNSOLD_TRACKS = """
SELECT * EXCLUDE (composer, milliseconds, bytes)
FROM track ANTI JOIN invoice_line USING (track_id)"""

ALBUM_RECOMMENDATIONS_BY_COUNTRY = f"""
SELECT billing_country,
       ROW_NUMBER() OVER (PARTITION BY billing_country
                          ORDER BY SUM(unit_price * demand) DESC NULLS LAST, album_id) AS rnk,
       album_id, title AS album_title
FROM ({UNSOLD_TRACKS}) JOIN album USING (album_id)
     JOIN (SELECT billing_country, genre_id, SUM(revenue) AS demand FROM {GENRE_SALES} GROUP BY ALL)
     USING (genre_id)
WHERE billing_country IS NOT NULL
GROUP BY billing_country, album_id, title
QUALIFY rnk <= 3"""

ALBUM_RECOMMENDATIONS = f"""
SELECT album_id, album_title FROM ({ALBUM_RECOMMENDATIONS_BY_COUNTRY})
WHERE billing_country = 'USA'"""

_BOUGHT_ALBUMS = f"""(
    SELECT DISTINCT customer_id, invoice_id AS basket, album_id AS item
    FROM {SALES} JOIN {ALBUM_TRACKS} USING (track_id))"""

CUSTOMER_ALBUM_SUGGESTIONS = f"""
WITH owned AS (
    SELECT DISTINCT customer_id, item FROM {_BOUGHT_ALBUMS} WHERE customer_id IS NOT NULL),
closest AS (
    FROM {partners(_BOUGHT_ALBUMS)}
    QUALIFY ROW_NUMBER() OVER (PARTITION BY item ORDER BY together DESC, partner) <= 10),
votes AS (
    SELECT customer_id, partner AS item, CAST(SUM(together) AS BIGINT) AS score
    FROM owned JOIN closest USING (item) GROUP BY customer_id, partner)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rnk,
       item AS album_id, score
FROM votes ANTI JOIN owned USING (customer_id, item)
QUALIFY rnk <= 3"""

ALBUM_COMPLETION_OFFERS = f"""
SELECT customer_id, full_name, album_id, title AS album_title, COUNT(owned) AS owned_tracks,
       COUNT(*) AS album_tracks, {sum_or_zero("unit_price", "owned IS NULL")} AS remaining_price
FROM (SELECT DISTINCT customer_id, item AS album_id FROM {_BOUGHT_ALBUMS})
     JOIN {CUSTOMERS} USING (customer_id) JOIN album USING (album_id) JOIN track USING (album_id)
     LEFT JOIN (SELECT DISTINCT customer_id, track_id, TRUE AS owned FROM {SALES})
     USING (customer_id, track_id)
GROUP BY ALL HAVING owned_tracks < album_tracks AND 2 * owned_tracks >= album_tracks"""

_CUSTOMER_TRACKS = f"""(
    SELECT DISTINCT track_id AS basket, customer_id AS item FROM {SALES}
    WHERE track_id IS NOT NULL AND customer_id IS NOT NULL)"""

SIMILAR_CUSTOMERS = f"""
WITH sizes AS (
    SELECT item AS id, COUNT(*) AS tracks FROM {_CUSTOMER_TRACKS} GROUP BY ALL HAVING tracks >= 10)
SELECT item AS customer1_id, partner AS customer2_id, together AS shared_tracks,
       together / (one.tracks + other.tracks - together) AS similarity
FROM {partners(_CUSTOMER_TRACKS)} JOIN sizes one ON one.id = item JOIN sizes other ON other.id = partner
WHERE item < partner AND similarity >= 0.5"""
