"""DuckDB SQL for the genre reports."""

from tracktill.plans.stages_sql import (
    ARTIST_GENRE_SALES,
    GENRE_SALES,
    DOMESTIC_REVENUE,
    money,
    quotient,
    sum_or_zero,
)

_PER_GENRE = (
    f"SELECT genre_id, genre_name AS name, {money('SUM(revenue)')} AS genre_sales"
)

GENRE_SALES_WITHIN = (
    f"{_PER_GENRE} FROM {GENRE_SALES} WHERE billing_country = 'USA' GROUP BY ALL"
)

GENRE_SALES_OUTSIDE = (
    f"{_PER_GENRE} FROM {GENRE_SALES} WHERE billing_country != 'USA' GROUP BY ALL"
)

GENRE_RANK = f"""
SELECT *, DENSE_RANK() OVER (ORDER BY genre_sales DESC NULLS LAST) AS rnk
FROM ({GENRE_SALES_WITHIN})"""

GENRE_SALES_SHARE = f"""
SELECT genre_id, name, genre_sales AS total_sales,
       {quotient("100 * genre_sales", DOMESTIC_REVENUE)} AS percentage
FROM ({_PER_GENRE} FROM {ARTIST_GENRE_SALES} WHERE billing_country = 'USA' GROUP BY ALL)"""

TOP_GENRES_PER_COUNTRY = f"""
SELECT billing_country, genre_name, {money("earned")} AS genre_sales_country,
       DENSE_RANK() OVER market AS rnk
FROM (SELECT billing_country, genre_name, SUM(revenue) AS earned FROM {GENRE_SALES} GROUP BY ALL)
WHERE billing_country != 'USA'
WINDOW market AS (PARTITION BY billing_country ORDER BY earned DESC NULLS LAST)
QUALIFY rnk <= 2"""

GENRE_LEADERSHIP = f"""
SELECT COUNT(*) FILTER (WHERE rnk = 1 AND genre_name = 'Rock') AS countries_with_rock_1,
       COUNT(DISTINCT billing_country) AS total_countries
FROM ({TOP_GENRES_PER_COUNTRY})"""

GENRE_MIX_BY_COUNTRY = f"""
WITH mix AS (
    SELECT billing_country AS market, genre_id AS genre, SUM(revenue) AS earned
    FROM {GENRE_SALES} GROUP BY ALL),
listed AS (
    SELECT DISTINCT abroad.market AS billing_country, mix.genre AS genre_id
    FROM mix abroad JOIN mix ON mix.market IN (abroad.market, 'USA')
    WHERE abroad.market != 'USA'),
summed AS (
    SELECT billing_country, genre_id,
           {sum_or_zero("earned", "market != 'USA' AND genre = genre_id")} AS genre_sales,
           {sum_or_zero("earned", "market != 'USA'")} AS all_here,
           {sum_or_zero("earned", "market = 'USA' AND genre = genre_id")} AS at_home,
           {sum_or_zero("earned", "market = 'USA'")} AS all_home
    FROM listed JOIN mix ON market IN (billing_country, 'USA') GROUP BY ALL)
SELECT billing_country, genre_id, genre_sales,
       IF(all_here > 0, {quotient("100 * genre_sales", "all_here")}, NULL) AS share_percent,
       IF(all_home > 0, {quotient("100 * at_home", "all_home")}, NULL) AS usa_share_percent,
       {money("share_percent - usa_share_percent")} AS share_gap
FROM summed"""
