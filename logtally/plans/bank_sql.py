"""DuckDB reference queries for the bank plans."""

from logtally.plans.inputs_sql import (
    TRANSACTIONS,
    iso_timestamp_sql,
    is_committed_sql,
    to_utc_sql,
)

_RUNNING_BALANCES_CTE = """
steps AS (
    SELECT *, count(*) OVER so_far AS n_txns, (sum(amount) OVER so_far)::BIGINT AS balance,
           max(txn_time) OVER so_far AS latest
    FROM txns WINDOW so_far AS (PARTITION BY customer ORDER BY log_offset, partition_no)
)"""

_STATE_JSON = f"""
json_object('count', n_txns, 'balance', balance, 'time', {iso_timestamp_sql("last_time")})::VARCHAR
"""

PARSED_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT partition_no, log_offset, customer, status,
       CASE WHEN status = 'ok' THEN amount END AS amount,
       CASE WHEN status = 'ok' THEN local_time END AS txn_time
FROM parsed
"""

BALANCES = f"WITH {TRANSACTIONS} SELECT * FROM balances"

BALANCE_RECORDS = (
    f"SELECT customer AS msg_key, {_STATE_JSON} AS msg_value FROM ({BALANCES})"
)

PUBLISHED_BALANCES = f"SELECT *, {_STATE_JSON} AS balance_json FROM ({BALANCES})"

BALANCE_LOOKUPS = f"""
SELECT lookup_key, n_txns, balance, last_time
FROM (SELECT unnest(['quorvane_pay', 'tavmireth', 'TAVMIRETH', 'never seen', '']) AS lookup_key)
LEFT JOIN ({BALANCES}) ON customer = lookup_key
"""

RUNNING_BALANCES = f"""
WITH {TRANSACTIONS}, {_RUNNING_BALANCES_CTE}
SELECT partition_no, log_offset, customer, n_txns, balance,
       greatest(latest, TIMESTAMP '1970-01-01') AS last_time
FROM steps
"""

BALANCE_ALERTS = f"""
WITH {TRANSACTIONS}, {_RUNNING_BALANCES_CTE}
SELECT partition_no, log_offset, customer,
       CASE WHEN balance < 0 THEN 'overdrawn' ELSE 'recovered' END AS alert, balance
FROM steps
QUALIFY (balance < 0) <> (lag(balance, 1, 0) OVER (PARTITION BY customer ORDER BY n_txns) < 0)
"""

MERGED_BALANCES = f"""
WITH {TRANSACTIONS},
earlier AS (
    SELECT customer, count(*) AS n_old, sum(amount)::BIGINT AS balance_before FROM txns
    WHERE {is_committed_sql("txns", "balance_keeper", "bank_transactions")} GROUP BY customer
)
SELECT customer, balance_before, n_txns, balance, last_time,
       CASE WHEN n_old IS NULL THEN 'inserted' WHEN n_old = n_txns THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM balances LEFT JOIN earlier USING (customer)
"""

REPAIRED_BALANCES = f"""
WITH {TRANSACTIONS},
zoned AS (
    SELECT *, CASE WHEN zone IN ('Z', '') THEN 0
                   WHEN zone[5:6] < '60' AND zone[2:6] <= '18:00'
                   THEN (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[5:6]::INT) END AS ahead
    FROM parsed WHERE status IN ('ok', 'bad_time') AND local_time IS NOT NULL
)
SELECT customer, count(*) FILTER (status = 'bad_time') AS n_repaired, count(*) AS n_txns,
       sum(amount)::BIGINT AS balance,
       greatest(max(local_time - to_minutes(ahead)), TIMESTAMP '1970-01-01') AS last_time
FROM zoned WHERE ahead IS NOT NULL GROUP BY customer
"""

BALANCES_WITHOUT_OVERDRAFT = f"""
WITH {TRANSACTIONS},
folded AS (
    SELECT customer, count(*) AS n, sum(amount) AS total,
           list_reduce(
               list([amount, 0] ORDER BY log_offset, partition_no),
               lambda s, t: CASE WHEN s[1] + t[1] < 0 THEN [s[1], s[2] + 1]
                                 ELSE [s[1] + t[1], s[2]] END,
               [0, 0]::BIGINT[]
           ) AS outcome
    FROM txns GROUP BY customer
)
SELECT customer, n - outcome[2] AS n_applied, outcome[2] AS n_refused, outcome[1] AS balance,
       (total - outcome[1])::BIGINT AS refused_amount
FROM folded
"""

DAILY_STATEMENTS = f"""
WITH {TRANSACTIONS},
daily AS (
    SELECT customer, txn_time::DATE AS txn_date, count(*) AS n_txns, sum(amount) AS net,
           coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS credits,
           coalesce(-sum(amount) FILTER (amount < 0), 0)::BIGINT AS debits
    FROM txns GROUP BY ALL
)
SELECT customer, txn_date, n_txns, (sum(net) OVER so_far - net)::BIGINT AS opening_balance,
       credits, debits, (sum(net) OVER so_far)::BIGINT AS closing_balance
FROM daily WINDOW so_far AS (PARTITION BY customer ORDER BY txn_date)
"""

OVERFLOWING_BALANCES = f"""
WITH {TRANSACTIONS}, {_RUNNING_BALANCES_CTE},
wrong AS (
    SELECT customer, arg_min(partition_no, n_txns) AS partition_no,
           arg_min(log_offset, n_txns) AS log_offset, count(*) AS n_wrong
    FROM steps WHERE balance NOT BETWEEN -2147483648 AND 2147483647 GROUP BY customer
)
SELECT wrong.*, balance,
       (balance % 4294967296 + 4294967296 + 2147483648) % 4294967296 - 2147483648 AS wrapped_balance
FROM wrong JOIN balances USING (customer)
"""

LATE_TRANSACTIONS = f"""
WITH {TRANSACTIONS}, {_RUNNING_BALANCES_CTE}
SELECT customer, count(*) AS n_txns, count(*) FILTER (delay > 0) AS n_late,
       count(*) FILTER (delay > 3600000) AS n_over_hour,
       max(delay) FILTER (delay > 0) AS max_delay_ms
FROM (SELECT customer, epoch_ms(latest) - epoch_ms(txn_time) AS delay FROM steps)
GROUP BY customer
"""

RESENT_TRANSACTIONS = f"""
WITH {TRANSACTIONS}
SELECT partition_no, log_offset, customer, amount,
       first_value(partition_no) OVER copies AS first_partition_no,
       first_value(log_offset) OVER copies AS first_offset
FROM txns WINDOW copies AS (PARTITION BY customer, msg_value ORDER BY log_offset, partition_no)
QUALIFY row_number() OVER copies > 1
"""

AMOUNT_OUTLIERS = f"""
WITH {TRANSACTIONS},
medians AS (
    SELECT customer, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM txns GROUP BY customer HAVING count(*) >= 10
),
judged AS (
    SELECT *, abs(amount::HUGEINT - median_amount) AS distance
    FROM txns JOIN medians USING (customer)
),
deviations AS (
    SELECT customer, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS deviation
    FROM judged GROUP BY customer
)
SELECT partition_no, log_offset, customer, amount, median_amount,
       deviation::BIGINT AS median_deviation
FROM judged JOIN deviations USING (customer) WHERE distance > 10 * greatest(deviation, 1)
"""

DAILY_AMOUNT_QUANTILES = f"""
WITH {TRANSACTIONS}
SELECT txn_date, n AS n_txns, amounts[(n * 50 + 99) // 100] AS p50,
       amounts[(n * 90 + 99) // 100] AS p90, amounts[(n * 99 + 99) // 100] AS p99
FROM (SELECT txn_time::DATE AS txn_date, count(*) AS n, list(amount ORDER BY amount) AS amounts
      FROM txns GROUP BY ALL)
"""

BALANCE_FORECASTS = f"""
WITH {TRANSACTIONS},
points AS (
    SELECT customer, day, max(day) OVER (PARTITION BY customer) + 7 AS forecast_date,
           sum(sum(amount)) OVER (PARTITION BY customer ORDER BY day) AS closing
    FROM (SELECT *, {to_utc_sql("msg_ts")}::DATE AS day FROM txns) GROUP BY customer, day
)
SELECT customer, count(*) AS n_days, regr_slope(closing, day - forecast_date) AS slope,
       forecast_date, regr_intercept(closing, day - forecast_date) AS forecast_balance
FROM points GROUP BY customer, forecast_date HAVING count(*) >= 3
"""
