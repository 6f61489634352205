"""Batch DuckDB SQL that computes the expected results of the invoice line streaming jobs."""

from tracktill.plans.stages_sql import (
    GENRE_BASKET_ITEMS,
    GENRE_SALES,
    GENRE_TRACKS,
    LINES,
    money,
    partners,
    sum_or_zero,
)

STREAM_GENRE_SALES = f"""
SELECT billing_country, genre_id, COUNT(*) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units,
       {money("SUM(revenue)")} AS genre_sales
FROM {GENRE_SALES} GROUP BY ALL"""

STREAM_TRACK_CHART = f"""
SELECT genre_id,
       ROW_NUMBER() OVER (PARTITION BY genre_id ORDER BY total_rev DESC, units DESC, track_id)
           AS rnk,
       track_id, total_rev, units
FROM (SELECT genre_id, track_id, {sum_or_zero("revenue")} AS total_rev,
             CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
      FROM {LINES} JOIN {GENRE_TRACKS} USING (track_id) GROUP BY ALL)
QUALIFY rnk <= 10"""

STREAM_GENRE_AFFINITY = f"""
SELECT item AS genre1_id, partner AS genre2_id, together AS together_occur_in_invoices
FROM {partners(GENRE_BASKET_ITEMS)} WHERE item < partner"""
