"""DuckDB reference queries for the profile plans."""

from logtally.plans.inputs_sql import (
    ORDER_BY_LATEST,
    USERS,
    extract_field_sql,
    is_committed_sql,
)

_CHANGES_CTE = """
changes AS (
    SELECT partition_no, log_offset, msg_key AS user_name, msg_ts,
           lag(msg_value) OVER (PARTITION BY msg_key ORDER BY log_offset, partition_no)
               AS old_profile,
           msg_value AS new_profile
    FROM (SELECT DISTINCT * FROM user_profiles WHERE msg_key IS NOT NULL)
)"""

USER_TABLE = f"""
WITH {USERS}
SELECT msg_key AS user_name, msg_value AS profile, partition_no, log_offset
FROM last_updates WHERE msg_value IS NOT NULL
"""

USERS_WITH_UPDATE_TIME = f"""
WITH {USERS}
SELECT msg_key AS user_name, msg_value AS profile, msg_ts AS updated_at
FROM last_updates WHERE msg_value IS NOT NULL
"""

USER_LOOKUPS = f"""
WITH {USERS}
SELECT lookup_key, profile
FROM (SELECT unnest(['quorvane_pay', 'tavmireth', 'Oskelune', 'oskelune', 'hevlomar_old',
                     'guest', '']) AS lookup_key)
LEFT JOIN users ON user_name = lookup_key
"""

PROFILE_CHANGES = f"""
WITH {_CHANGES_CTE}
SELECT * EXCLUDE (msg_ts),
       CASE WHEN old_profile IS NOT DISTINCT FROM new_profile THEN 'none'
            WHEN old_profile IS NULL THEN 'insert'
            WHEN new_profile IS NULL THEN 'delete'
            ELSE 'update' END AS change_type
FROM changes
"""

PROFILE_VERSIONS = f"""
WITH {_CHANGES_CTE}
SELECT user_name, count(new_profile) OVER in_order AS version_no, new_profile AS profile,
       msg_ts AS valid_from, lead(msg_ts) OVER in_order AS valid_to,
       lead(CASE WHEN new_profile IS NULL THEN 'delete' ELSE 'update' END) OVER in_order AS ended_by
FROM changes WHERE old_profile IS DISTINCT FROM new_profile
WINDOW in_order AS (PARTITION BY user_name ORDER BY log_offset, partition_no)
QUALIFY new_profile IS NOT NULL
"""

COMPACTED_LOG = f"""
WITH {USERS}
SELECT * FROM last_updates
WHERE msg_value IS NOT NULL
   OR epoch_us(msg_ts) >= (SELECT max(epoch_us(msg_ts)) FROM user_profiles) - 86400000000
"""

CITY_COUNTS = f"""
WITH {USERS},
cities AS (
    SELECT DISTINCT {extract_field_sql("msg_value", "city")} AS city
    FROM user_profiles WHERE msg_key IS NOT NULL
)
SELECT city, count(user_name) AS n_users
FROM cities LEFT JOIN (SELECT user_name, {extract_field_sql("profile", "city")} AS city FROM users) USING (city)
WHERE city IS NOT NULL GROUP BY city
"""

BUYER_PROFILES_BEFORE_AND_AFTER = f"""
WITH {USERS},
earlier AS (
    SELECT msg_key AS lookup_key, msg_value AS profile_before FROM user_profiles
    WHERE {is_committed_sql("user_profiles", "audit_reader", "user_profiles")}
    QUALIFY row_number() OVER (PARTITION BY msg_key {ORDER_BY_LATEST}) = 1
)
SELECT lookup_key, profile_before, profile AS profile_after
FROM (SELECT DISTINCT msg_key AS lookup_key FROM user_purchases WHERE msg_key IS NOT NULL)
LEFT JOIN earlier USING (lookup_key) LEFT JOIN users ON user_name = lookup_key
"""
