"""DuckDB reference queries for the operations plans."""

from logtally.plans.inputs_sql import PURCHASES, TRANSACTIONS, USERS, VOTES, WORDS

_RECORDS_CTE = """
records AS (
    SELECT *, count(*) AS deliveries FROM (
        SELECT 'text_lines' AS log_name, * FROM text_lines
        UNION ALL SELECT 'color_votes', * FROM color_votes
        UNION ALL SELECT 'bank_transactions', * FROM bank_transactions
        UNION ALL SELECT 'user_purchases', * FROM user_purchases
        UNION ALL SELECT 'user_profiles', * FROM user_profiles
    ) GROUP BY ALL
)"""

PARTITION_HEALTH = f"""
WITH {_RECORDS_CTE},
compared AS (
    SELECT *, log_offset - lag(log_offset) OVER so_far AS step, max(msg_ts) OVER so_far AS latest
    FROM records WINDOW so_far AS (PARTITION BY log_name, partition_no ORDER BY log_offset)
)
SELECT log_name, partition_no, sum(deliveries)::BIGINT AS n_rows, count(*) AS n_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (step > 1) AS n_gaps, count(*) - count(msg_key) AS null_keys,
       count(*) - count(msg_value) AS null_values,
       count(*) FILTER (msg_ts < latest) AS n_out_of_order
FROM compared GROUP BY log_name, partition_no
"""

HOT_KEYS = f"""
WITH {_RECORDS_CTE},
counted AS (
    SELECT log_name, msg_key, count(*) AS n_records,
           count(*) / sum(count(*)) OVER (PARTITION BY log_name) AS key_share,
           count(DISTINCT partition_no) AS n_partitions
    FROM records WHERE log_name NOT IN ('text_lines', 'color_votes') GROUP BY log_name, msg_key
)
SELECT log_name,
       (row_number() OVER (PARTITION BY log_name ORDER BY n_records DESC, msg_key))::INT AS place,
       msg_key, n_records, key_share, n_partitions
FROM counted WHERE msg_key IS NOT NULL QUALIFY place <= 10
"""

PENDING_RECORDS = f"""
WITH {_RECORDS_CTE},
commits AS (
    SELECT * FROM committed_offsets
    WHERE topic IN ('text_lines', 'color_votes', 'bank_transactions', 'user_purchases',
                    'user_profiles')
),
readings AS (
    SELECT app_id, c.topic, r.partition_no FROM commits c JOIN records r ON r.log_name = c.topic
    UNION
    SELECT app_id, topic, partition_no FROM commits
),
positions AS (SELECT * FROM readings LEFT JOIN commits USING (app_id, topic, partition_no))
SELECT app_id, p.topic, p.partition_no, next_offset, count(log_offset) AS n_pending,
       min(msg_ts) AS oldest_pending_ts
FROM positions p LEFT JOIN records r
  ON r.log_name = p.topic AND r.partition_no = p.partition_no
 AND (next_offset IS NULL OR log_offset >= next_offset)
GROUP BY ALL
"""

JOB_ACCOUNTS = f"""
WITH {_RECORDS_CTE}, {WORDS}, {VOTES}, {TRANSACTIONS}, {PURCHASES}, {USERS},
jobs AS (
    SELECT 'word_count_job' AS job_name, 'text_lines' AS source,
           (SELECT count(*) FROM words WHERE word_pos = 0) AS records_used,
           count(DISTINCT word) AS result_rows
    FROM words
    UNION ALL
    SELECT 'fav_color_job', 'color_votes', count(*), count(DISTINCT color) FROM votes
    UNION ALL
    SELECT 'bank_balance_job', 'bank_transactions', count(*), count(DISTINCT customer) FROM txns
    UNION ALL
    SELECT 'enrich_purchases_job', 'user_purchases', count(*), count(*) + count(profile)
    FROM purchases LEFT JOIN users USING (user_name)
)
SELECT job_name, (SELECT count(*) FROM records WHERE log_name = source) AS records_read,
       records_used, result_rows
FROM jobs
"""
