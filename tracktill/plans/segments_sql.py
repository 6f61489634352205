"""DuckDB SQL for customer risk and value segmentation, using unpartitioned NTILE windows."""

from tracktill.plans.segments import BASKET_LABELS, FREQUENCY_LABELS, RISK_LABELS
from tracktill.plans.stages_sql import (
    CUSTOMERS,
    GENRE_SALES,
    INVOICES,
    SALES,
    money,
    quotient,
    sum_or_zero,
)


def _profiles_sql(as_of: str = "2020-12-30", invoice_filter: str = "TRUE") -> str:
    return f"""(
    SELECT customer_id, billing_country, {money("SUM(total)")} AS total_spent,
           {quotient("SUM(total)", "COUNT(*)")} AS avg_spend_per_transaction,
           MAX(invoice_date) AS last_purchase_date,
           DATE '{as_of}' - CAST(last_purchase_date AS DATE) AS days_since_last_purchase,
           COUNT(*) AS total_purchases, basket AS average_basket_size
    FROM {INVOICES}
         JOIN (SELECT customer_id, {quotient("COUNT(*)", "COUNT(DISTINCT invoice_id)")} AS basket
               FROM {SALES} WHERE {invoice_filter} GROUP BY customer_id) USING (customer_id)
         SEMI JOIN store_customer USING (customer_id)
    WHERE {invoice_filter}
    GROUP BY customer_id, billing_country, basket)"""


def _tertile_sql(measure: str) -> str:
    order_by = f"{measure} NULLS FIRST, customer_id, billing_country NULLS FIRST"
    return f"NTILE(3) OVER (ORDER BY {order_by})"


def _risk_labels_sql(profiles: str) -> str:
    return f"""
    SELECT * EXCLUDE (gone, rare, frugal),
           {list(RISK_LABELS)}[LIST_POSITION([gone AND rare, gone, rare, frugal, TRUE], TRUE)]
               AS Risk_profiling
    FROM (SELECT *, days_since_last_purchase > 180 AS gone,
                 {_tertile_sql("total_purchases")} = 1 AS rare, {_tertile_sql("total_spent")} = 1 AS frugal
          FROM {profiles})"""


def _risk_labels_as_of_sql(as_of: str) -> str:
    return _risk_labels_sql(
        _profiles_sql(as_of, f"invoice_date <= TIMESTAMP '{as_of}'")
    )


PROFILES = _profiles_sql()

CUSTOMER_RISK_LABELS = _risk_labels_sql(PROFILES)

RISK_PROFILES = f"""
FROM (SELECT Risk_profiling, AVG(COLUMNS(['total_spent', 'avg_spend_per_transaction',
             'days_since_last_purchase', 'total_purchases', 'average_basket_size']))
      FROM ({CUSTOMER_RISK_LABELS}) GROUP BY ALL)
     AS means(Risk_profiling, avg_total_spent_of_profile, avg_spent_per_transac_of_profile,
              avg_of_days_since_last_purchase, avg_num_of_total_purchases_of_profile,
              avg_bskt_size_of_profile)"""

RISK_MIGRATION = f"""
SELECT IFNULL(past.Risk_profiling, 'New') AS label_before, present.Risk_profiling AS label_after,
       COUNT(*) AS profiles
FROM ({_risk_labels_as_of_sql("2020-12-30")}) present LEFT JOIN ({_risk_labels_as_of_sql("2019-12-30")}) past
     ON past.customer_id = present.customer_id
        AND past.billing_country IS NOT DISTINCT FROM present.billing_country
GROUP BY ALL"""

CUSTOMER_VALUE_SEGMENTS = f"""
SELECT *,
       CASE {_tertile_sql("total_spent")} + {_tertile_sql("avg_spend_per_transaction")}
            WHEN 2 THEN 'Low Value' WHEN 6 THEN 'High Value' ELSE 'Medium Value'
       END AS Cust_segment,
       IF(days_since_last_purchase <= 180, 'Active', 'Inactive') AS activity_status,
       {list(BASKET_LABELS)}[{_tertile_sql("average_basket_size")}] AS Basket_size_classified,
       {list(FREQUENCY_LABELS)}[{_tertile_sql("total_purchases")}] AS purchasing_behavior
FROM {PROFILES}"""

INACTIVE_CUSTOMER_TRAITS = f"""
SELECT trait, trait_value, COUNT(*) AS profiles, COUNT(*) FILTER (WHERE gone) AS inactive_profiles,
       {quotient("100 * inactive_profiles", "profiles")} AS inactive_percent,
       {sum_or_zero("total_spent", "gone")} AS inactive_spend
FROM (SELECT *, activity_status = 'Inactive' AS gone FROM ({CUSTOMER_VALUE_SEGMENTS}))
     UNPIVOT INCLUDE NULLS (trait_value FOR trait IN (
         Cust_segment, Basket_size_classified, purchasing_behavior, billing_country))
GROUP BY trait, trait_value"""

RETENTION_TARGETS = f"""
WITH favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, genre_id, genre_name
    FROM {GENRE_SALES} GROUP BY customer_id, genre_id, genre_name
    ORDER BY customer_id, COUNT(*) DESC, genre_id)
SELECT customer_id, billing_country, full_name, total_spent, days_since_last_purchase,
       genre_id AS top_genre_id, genre_name AS top_genre_name,
       ROW_NUMBER() OVER (PARTITION BY billing_country
                          ORDER BY total_spent DESC NULLS LAST, customer_id) AS rnk
FROM ({CUSTOMER_VALUE_SEGMENTS}) JOIN {CUSTOMERS} USING (customer_id)
     LEFT JOIN favourites USING (customer_id)
WHERE Cust_segment = 'High Value' AND activity_status = 'Inactive'"""

RISK_BY_COUNTRY = f"""
WITH labelled AS ({CUSTOMER_RISK_LABELS}),
counted AS (
    SELECT billing_country, class, COUNT(*) FILTER (WHERE Risk_profiling = class) AS profiles,
           {sum_or_zero("total_spent", "Risk_profiling = class")} AS total_spent,
           COUNT(*) AS everyone
    FROM (SELECT *, UNNEST({list(RISK_LABELS)}) AS class FROM labelled) GROUP BY ALL),
world AS (
    SELECT class, {quotient("100 * SUM(profiles)", "SUM(everyone)")} AS world_share_percent
    FROM counted GROUP BY class)
SELECT billing_country, class AS Risk_profiling, profiles, total_spent,
       {quotient("100 * profiles", "everyone")} AS share_percent, world_share_percent,
       {money("share_percent - world_share_percent")} AS share_gap
FROM counted JOIN world USING (class)"""
