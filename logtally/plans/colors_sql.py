"""DuckDB reference queries for the colour plans."""

from logtally.plans.inputs_sql import (
    ORDER_BY_LATEST,
    VOTES,
    is_committed_sql,
    to_utc_sql,
    valid_votes_sql,
)

_TRANSITIONS_CTE = """
moves AS (
    SELECT *, lag(color) OVER (PARTITION BY user_name ORDER BY log_offset, partition_no)
                  AS from_color
    FROM votes
)"""


def _color_counts_sql(votes_query: str) -> str:
    return f"""
    SELECT color, count(*) FILTER (age = 1) AS n_users
    FROM (SELECT color, row_number() OVER (PARTITION BY user_name {ORDER_BY_LATEST}) AS age
          FROM ({votes_query}))
    GROUP BY color"""


STATEMENTS = "SELECT * FROM color_votes WHERE contains(msg_value, ',')"

ALLOWED_STATEMENTS = f"""
SELECT partition_no, log_offset, msg_value, color FROM ({valid_votes_sql("color_votes")})
"""

VOTE_LOG = f"SELECT * EXCLUDE (msg_value) FROM ({valid_votes_sql('color_votes')})"

VOTE_REJECTS = f"""
WITH {VOTES}
SELECT DISTINCT partition_no, log_offset, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN NOT contains(msg_value, ',') THEN 'no_comma'
            WHEN replace(msg_value, ',', '') = '' THEN 'only_commas'
            ELSE 'bad_color' END AS reason
FROM color_votes ANTI JOIN votes USING (partition_no, log_offset)
"""

FAVORITES = f"WITH {VOTES} SELECT * FROM favorites"

COLOR_COUNTS = _color_counts_sql(valid_votes_sql("color_votes"))

COLOR_LOOKUPS = f"""
SELECT lookup_key, n_users
FROM (SELECT unnest(['red', 'green', 'blue', 'Blue', 'yellow', '']) AS lookup_key)
LEFT JOIN ({COLOR_COUNTS}) ON color = lookup_key
"""

_MORE_COLORS = "'red', 'green', 'blue', 'yellow', 'purple', 'mauve'"

COUNTS_WITH_MORE_COLORS = f"""
SELECT color, few.n_users AS users_before, more.n_users AS users_after
FROM ({_color_counts_sql(valid_votes_sql("color_votes", _MORE_COLORS))}) more
LEFT JOIN ({COLOR_COUNTS}) few USING (color)
"""

COLOR_COUNT_CHANGELOG = f"""
WITH {VOTES}, {_TRANSITIONS_CTE},
steps AS (
    SELECT partition_no, log_offset, 0 AS step_no, user_name, from_color AS color, -1 AS change
    FROM moves WHERE from_color IS NOT NULL
    UNION ALL
    SELECT partition_no, log_offset, 1, user_name, color, 1 FROM moves
)
SELECT * EXCLUDE (change),
       (sum(change) OVER (PARTITION BY color ORDER BY log_offset, partition_no, step_no))::BIGINT
           AS n_users
FROM steps
"""

MERGED_COLOR_COUNTS = f"""
WITH {VOTES},
old_favorites AS (
    SELECT user_name, color AS was FROM votes
    WHERE {is_committed_sql("votes", "color_counter", "color_votes")}
    QUALIFY row_number() OVER (PARTITION BY user_name {ORDER_BY_LATEST}) = 1
),
users AS (SELECT was, color AS now FROM favorites LEFT JOIN old_favorites USING (user_name))
SELECT color,
       (SELECT count(*) FROM users WHERE was = color) AS users_before,
       (SELECT count(*) FROM users WHERE now = color) AS users_after,
       (SELECT count(*) FROM users WHERE now = color AND was IS DISTINCT FROM now) AS gained,
       (SELECT count(*) FROM users WHERE was = color AND was <> now) AS lost
FROM (SELECT DISTINCT color FROM votes)
"""

DAILY_COLOR_COUNTS = f"""
WITH {VOTES},
dated AS (SELECT *, {to_utc_sql("msg_ts")}::DATE AS vote_date FROM votes),
days AS (SELECT DISTINCT vote_date AS log_date FROM dated),
held AS (
    SELECT log_date, color, user_name FROM days JOIN dated ON vote_date <= log_date
    QUALIFY row_number() OVER (PARTITION BY log_date, user_name {ORDER_BY_LATEST}) = 1
)
SELECT log_date, color, count(user_name) AS n_users
FROM (SELECT log_date, unnest((SELECT list(DISTINCT color) FROM votes)) AS color FROM days)
LEFT JOIN held USING (log_date, color)
GROUP BY log_date, color
"""

COLOR_TRANSITIONS = f"""
WITH {VOTES}, {_TRANSITIONS_CTE}
SELECT coalesce(from_color, 'none') AS from_color, color AS to_color,
       count(*) AS n_votes, count(DISTINCT user_name) AS n_users
FROM moves GROUP BY 1, 2
"""

PROJECTED_COLOR_SHARES = f"""
WITH RECURSIVE {VOTES}, {_TRANSITIONS_CTE},
colors AS (SELECT DISTINCT color FROM votes),
chances AS (
    SELECT from_color, color, count(*) / sum(count(*)) OVER (PARTITION BY from_color) AS chance
    FROM moves WHERE from_color IS NOT NULL GROUP BY from_color, color
    UNION ALL
    SELECT color, color, (NOT EXISTS (SELECT 1 FROM moves WHERE from_color = colors.color))::INT
    FROM colors
),
shares AS (
    SELECT 0 AS round_no, color,
           (SELECT avg((f.color = colors.color)::INT) FROM favorites f) AS user_share
    FROM colors
    UNION ALL
    SELECT round_no + 1, chances.color, sum(user_share * chance)
    FROM shares JOIN chances ON from_color = shares.color
    WHERE round_no < 20 GROUP BY round_no, chances.color
)
SELECT * FROM shares
"""
