"""DuckDB SQL for the market basket analysis reports, implemented with plain self-joins."""

from tracktill.plans.stages_sql import (
    ALBUM_TRACKS,
    BASKET_COUNT,
    ARTIST_BASKET_ITEMS,
    GENRE_BASKET_ITEMS,
    basket_items_sql,
    partners,
    quotient,
)


def _affinity_sql(
    basket_items: str, table: str, name_column: str, min_baskets: int
) -> str:
    return f"""
    SELECT item AS {table}1_id, one.{name_column} AS {table}1_name,
           partner AS {table}2_id, other.{name_column} AS {table}2_name,
           together AS together_occur_in_invoices,
           {quotient("100 * together", BASKET_COUNT)} AS percent_invoices_where_pair_occurs
    FROM {partners(basket_items)} JOIN {table} one ON one.{table}_id = item
         JOIN {table} other ON other.{table}_id = partner
    WHERE item < partner AND together >= {min_baskets}"""


GENRE_AFFINITY = _affinity_sql(GENRE_BASKET_ITEMS, "genre", "name", 1)
ALBUM_AFFINITY = _affinity_sql(
    basket_items_sql(ALBUM_TRACKS, "album_id"), "album", "title", 1
)
ARTIST_AFFINITY = _affinity_sql(ARTIST_BASKET_ITEMS, "artist", "name", 10)

ARTIST_CROSS_SELL_RULES = f"""
WITH popularity AS (SELECT item AS id, COUNT(*) AS baskets FROM {ARTIST_BASKET_ITEMS} GROUP BY ALL)
SELECT item AS artist_id, partner AS other_artist_id, together,
       together / one.baskets AS confidence,
       together / one.baskets / (other.baskets / {BASKET_COUNT}) AS lift
FROM {partners(ARTIST_BASKET_ITEMS)} JOIN popularity one ON one.id = item
     JOIN popularity other ON other.id = partner
WHERE together >= 10"""

TRACKS_BOUGHT_TOGETHER = f"""
SELECT item AS track_id,
       ROW_NUMBER() OVER (PARTITION BY item ORDER BY together DESC, partner) AS rnk,
       partner AS other_track_id, together
FROM {partners(basket_items_sql("track", "track_id"))}
QUALIFY rnk <= 5"""

FREQUENT_ARTIST_TRIOS = f"""
WITH held AS {ARTIST_BASKET_ITEMS}
SELECT low.item AS artist1_id, mid.item AS artist2_id, high.item AS artist3_id, COUNT(*) AS baskets
FROM held low JOIN held mid USING (basket) JOIN held high USING (basket)
WHERE low.item < mid.item AND mid.item < high.item
GROUP BY ALL HAVING baskets >= 10"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE held AS MATERIALIZED {GENRE_BASKET_ITEMS},
grown AS (
    SELECT basket, [item] AS members FROM held
    UNION ALL
    SELECT basket, LIST_APPEND(members, item)
    FROM grown JOIN held USING (basket)
    WHERE item > members[-1]
    QUALIFY 200 * COUNT(*) OVER (PARTITION BY members, item) >= {BASKET_COUNT})
SELECT ARRAY_TO_STRING(members, ',') AS genre_ids, LEN(members) AS set_size, COUNT(*) AS baskets
FROM grown WHERE LEN(members) >= 2 GROUP BY members"""
