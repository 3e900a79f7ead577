"""DuckDB reference queries for the plans in `chains`."""

from logtally.plans import bank_sql, colors_sql, purchases_sql, words_sql
from logtally.plans.inputs_sql import TRANSACTIONS, VOTES, is_committed_sql

USERS_OF_VOTE_TOPIC = f"""
WITH {VOTES}
SELECT user_name, color, n_votes, 1::BIGINT AS n_partitions,
       count(*) OVER (PARTITION BY color) AS color_users
FROM favorites
JOIN (SELECT user_name, count(*) AS n_votes FROM votes GROUP BY ALL) USING (user_name)
"""

BALANCES_BY_INSTANCE = f"""
WITH {TRANSACTIONS},
assigned AS (
    SELECT *, if({is_committed_sql("txns", "balance_keeper", "bank_transactions")}, 1, 2) AS own
    FROM txns
)
SELECT instance_no, customer, count(*) AS n_txns, sum(amount)::BIGINT AS balance,
       greatest(max(txn_time), TIMESTAMP '1970-01-01') AS last_time
FROM assigned JOIN (VALUES (1), (2)) instances(instance_no) ON own <= instance_no
GROUP BY instance_no, customer HAVING max(own) = instance_no
"""

# This query reads the five input logs, so the topics in `wire_records` must be loaded as those logs first.
COLLECTED_OUTPUTS = f"""
SELECT 'words' AS output_name, word AS msg_key, occurrences::VARCHAR AS msg_value
FROM ({words_sql.WORD_TOTALS})
UNION ALL SELECT 'colors', color, n_users::VARCHAR FROM ({colors_sql.COLOR_COUNTS})
UNION ALL SELECT 'balances', msg_key, msg_value FROM ({bank_sql.BALANCE_RECORDS})
UNION ALL SELECT output_name, user_name, enriched FROM ({purchases_sql.BOTH_ENRICHED_OUTPUTS})
"""
