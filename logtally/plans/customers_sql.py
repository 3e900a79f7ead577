"""DuckDB reference queries for the customer plans."""

from logtally.plans.inputs_sql import (
    PURCHASES,
    TRANSACTIONS,
    USERS,
    VOTES,
    extract_field_sql,
)

CUSTOMER_OVERVIEW = f"""
WITH {USERS}, {VOTES}, {TRANSACTIONS}, {PURCHASES}
SELECT user_name, profile, color, coalesce(n_txns, 0) AS n_txns, coalesce(balance, 0) AS balance,
       last_time, coalesce(n_purchases, 0) AS n_purchases
FROM users
FULL JOIN favorites USING (user_name)
FULL JOIN (SELECT customer AS user_name, * FROM balances) USING (user_name)
FULL JOIN (SELECT user_name, count(*) AS n_purchases FROM purchases GROUP BY ALL) USING (user_name)
"""

BALANCES_BY_COLOR = f"""
WITH {VOTES}, {TRANSACTIONS}
SELECT coalesce(color, 'none') AS color, count(*) AS n_customers, sum(n_txns)::BIGINT AS n_txns,
       sum(balance)::BIGINT AS balance
FROM balances LEFT JOIN favorites ON user_name = customer GROUP BY 1
"""

HOURLY_TIER_TOTALS = f"""
WITH {USERS}, {TRANSACTIONS}
SELECT date_trunc('hour', txn_time) AS hour_start,
       coalesce({extract_field_sql("profile", "tier")}, 'unknown') AS tier,
       count(*) AS n_txns, sum(amount)::BIGINT AS total_amount
FROM txns LEFT JOIN users ON user_name = customer GROUP BY 1, 2
"""

GIFT_CIRCLES = f"""
WITH RECURSIVE {PURCHASES},
gifts AS (SELECT user_name AS giver, {extract_field_sql("purchase", "for")} AS recipient FROM purchases),
links AS (
    SELECT giver AS here, recipient AS there FROM gifts WHERE recipient <> ''
    UNION
    SELECT recipient, giver FROM gifts WHERE recipient <> ''
),
reached AS (
    SELECT here AS origin, here AS user_name FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = user_name
)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT user_name, min(origin) AS circle_id FROM reached GROUP BY user_name)
"""
