"""DuckDB reference queries for the purchase plans."""

from logtally.plans.inputs_sql import (
    PURCHASES,
    TRANSACTIONS,
    USERS,
    extract_field_sql,
    to_utc_sql,
)

_BUYER_COLUMNS = "partition_no, log_offset, user_name"
_ENRICHED_EXPR = (
    "'Purchase=' || purchase || ',UserInfo=' || coalesce(profile, 'null') AS enriched"
)
_DATE_EXPR = f"{to_utc_sql('msg_ts')}::DATE"
_PHASE_EXPR = f"CASE WHEN {_DATE_EXPR} < '2024-03-11' THEN 1 WHEN {_DATE_EXPR} < '2024-03-21' THEN 2 ELSE 3 END"


def _profile_as_of_sql(time_expr: str) -> str:
    return f"""
    versions AS (
        SELECT DISTINCT msg_key, {time_expr} AS since,
               arg_max_null(msg_value, (log_offset, partition_no))
                   OVER (PARTITION BY msg_key ORDER BY {time_expr}) AS profile
        FROM user_profiles
    ),
    matched AS (
        SELECT purchases.*, profile
        FROM purchases ASOF LEFT JOIN versions ON msg_key = user_name AND {time_expr} >= since
    )"""


INNER_ENRICHED = f"""
WITH {PURCHASES}, {USERS}
SELECT {_BUYER_COLUMNS}, {_ENRICHED_EXPR} FROM purchases JOIN users USING (user_name)
"""

LEFT_ENRICHED = f"""
WITH {PURCHASES}, {USERS}
SELECT {_BUYER_COLUMNS}, {_ENRICHED_EXPR}, profile IS NOT NULL AS has_profile
FROM purchases LEFT JOIN users USING (user_name)
"""

BOTH_ENRICHED_OUTPUTS = f"""
SELECT 'inner' AS output_name, * FROM ({INNER_ENRICHED})
UNION ALL
SELECT 'left', * EXCLUDE (has_profile) FROM ({LEFT_ENRICHED})
"""

ENRICHED_GIFTS = f"""
WITH {PURCHASES}, {USERS},
gifts AS (SELECT *, {extract_field_sql("purchase", "for")} AS recipient FROM purchases)
SELECT {_BUYER_COLUMNS}, recipient, {_ENRICHED_EXPR}
FROM gifts LEFT JOIN (SELECT user_name AS recipient, profile FROM users) USING (recipient)
WHERE recipient IS NOT NULL
"""

ENRICHED_AS_OF = f"""
WITH {PURCHASES}, {_profile_as_of_sql("msg_ts")}
SELECT {_BUYER_COLUMNS}, {_ENRICHED_EXPR}, profile IS NOT NULL AS has_profile FROM matched
"""

ENRICHED_BY_PHASE = f"""
WITH {PURCHASES}, {_profile_as_of_sql(_PHASE_EXPR)}
SELECT {_BUYER_COLUMNS}, {_PHASE_EXPR} AS phase_no, {_ENRICHED_EXPR} FROM matched
"""

BACKFILLED_PURCHASES = f"""
WITH {PURCHASES}, {USERS}, {_profile_as_of_sql("msg_ts")},
filled AS (
    SELECT {_BUYER_COLUMNS}, purchase, coalesce(matched.profile, users.profile) AS profile,
           CASE WHEN matched.profile IS NOT NULL THEN 'matched'
                WHEN users.profile IS NOT NULL THEN 'backfilled' ELSE 'missing' END AS fill_state
    FROM matched LEFT JOIN users USING (user_name)
)
SELECT {_BUYER_COLUMNS}, {_ENRICHED_EXPR}, fill_state FROM filled
"""

UNMATCHED_BUYERS = f"""
WITH {PURCHASES}, {USERS}
SELECT user_name,
       CASE WHEN user_name IN (SELECT msg_key FROM last_updates) THEN 'deleted'
            ELSE 'never_seen' END AS reason,
       count(*) AS n_purchases, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM purchases ANTI JOIN users USING (user_name) GROUP BY user_name
"""

TOP_PRODUCTS_BY_CITY = f"""
WITH {PURCHASES}, {USERS},
sales AS (
    SELECT user_name, {extract_field_sql("profile", "city")} AS city, {extract_field_sql("purchase", "product")} AS product,
           {extract_field_sql("purchase", "cents")} AS cents
    FROM purchases JOIN users USING (user_name)
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, product))::INT AS place,
       product, count(*) AS n_purchases, count(DISTINCT user_name) AS n_buyers,
       sum(CASE WHEN regexp_full_match(cents, '[0-9]{{1,9}}') THEN cents::BIGINT ELSE 0 END)::BIGINT
           AS total_cents
FROM sales WHERE city IS NOT NULL AND product IS NOT NULL
GROUP BY city, product QUALIFY place <= 3
"""

BALANCE_AT_PURCHASE = f"""
WITH {PURCHASES}, {TRANSACTIONS},
states AS (
    SELECT DISTINCT customer, txn_time, count(*) OVER so_far AS n, sum(amount) OVER so_far AS total
    FROM txns WINDOW so_far AS (PARTITION BY customer ORDER BY txn_time)
)
SELECT {_BUYER_COLUMNS}, coalesce(n, 0) AS n_txns, coalesce(total, 0)::BIGINT AS balance
FROM purchases ASOF LEFT JOIN states ON customer = user_name AND {to_utc_sql("msg_ts")} >= txn_time
"""
