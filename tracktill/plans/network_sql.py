"""DuckDB SQL for artist scenes: connected components computed by transitive closure."""

from tracktill.plans.stages_sql import ARTIST_BASKET_ITEMS, partners

ARTIST_SCENES = f"""
WITH RECURSIVE popularity AS (
    SELECT item AS id, COUNT(*) AS baskets FROM {ARTIST_BASKET_ITEMS} GROUP BY ALL),
strong AS MATERIALIZED (
    SELECT item, partner
    FROM {partners(ARTIST_BASKET_ITEMS)} JOIN popularity one ON one.id = item
         JOIN popularity other ON other.id = partner
    WHERE together >= 10 AND 6 * together >= GREATEST(one.baskets, other.baskets)),
reached AS (
    SELECT artist_id, artist_id AS item FROM artist
    UNION
    SELECT artist_id, partner FROM reached JOIN strong USING (item))
SELECT artist_id, MIN(item) AS scene_id, COUNT(*) AS scene_size FROM reached GROUP BY ALL"""
