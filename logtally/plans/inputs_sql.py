"""DuckDB common table expressions and SQL helpers shared by the ``*_sql`` modules."""

ORDER_BY_LATEST = "ORDER BY log_offset DESC, partition_no DESC"


def tokenize_sql(text: str) -> str:
    """Return an expression that splits text into a list of words."""
    return f"""CASE WHEN {text} = '' OR regexp_matches({text}, '[^ ]')
                    THEN string_split(regexp_replace({text}, ' +$', ''), ' ') END"""


def extract_field_sql(text: str, key: str) -> str:
    """Return an expression that extracts the value of the first matching ``key=value`` pair."""
    matching_pairs = (
        f"[p FOR p IN string_split({text}, ';') IF starts_with(p, '{key}=')]"
    )
    return f"substr({matching_pairs}[1], {len(key) + 2})"


def iso_timestamp_sql(timestamp: str) -> str:
    """Return an expression that formats a UTC timestamp as ISO 8601, with milliseconds if non-zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"


def to_utc_sql(timestamp: str) -> str:
    """Return an expression that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def words_of(relation: str) -> str:
    """Return a query that explodes the text in ``relation`` into one row per lower-case word."""
    return f"""
    SELECT partition_no, log_offset, msg_ts,
           (generate_subscripts(line, 1) - 1)::INT AS word_pos, unnest(line) AS word
    FROM (SELECT *, {tokenize_sql("lower(msg_value)")} AS line FROM {relation})"""


def valid_votes_sql(
    relation: str, allowed_colors: str = "'red', 'green', 'blue'"
) -> str:
    """Return a query that parses the records in ``relation`` and keeps the valid votes."""
    return f"""
    SELECT partition_no, log_offset, msg_ts, msg_value, parts[1] AS user_name,
           lower(parts[-1]) AS color
    FROM (SELECT *, string_split(regexp_replace(msg_value, ',+$', ''), ',') AS parts FROM {relation})
    WHERE contains(msg_value, ',') AND lower(parts[-1]) IN ({allowed_colors})"""


def is_committed_sql(relation: str, app_id: str, topic: str) -> str:
    """Return a predicate that is true for rows before an application's committed offset."""
    return f"""coalesce({relation}.log_offset < (
        SELECT next_offset FROM committed_offsets c
        WHERE c.app_id = '{app_id}' AND c.topic = '{topic}' AND c.partition_no = {relation}.partition_no
    ), false)"""


WORDS = f"words AS ({words_of('(SELECT DISTINCT * FROM text_lines)')})"

VOTES = f"""
votes AS ({valid_votes_sql("(SELECT DISTINCT * FROM color_votes)")}),
favorites AS (
    SELECT user_name, color, partition_no, log_offset FROM votes
    QUALIFY row_number() OVER (PARTITION BY user_name {ORDER_BY_LATEST}) = 1
)"""

USERS = f"""
last_updates AS (
    SELECT * FROM user_profiles WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key {ORDER_BY_LATEST}) = 1
),
users AS (
    SELECT msg_key AS user_name, msg_value AS profile FROM last_updates WHERE msg_value IS NOT NULL
)"""

PURCHASES = """
purchases AS (
    SELECT DISTINCT partition_no, log_offset, msg_ts, msg_key AS user_name, msg_value AS purchase
    FROM user_purchases WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
)"""

TRANSACTIONS = r"""
objects AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(msg_value)
                THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS body
    FROM bank_transactions
),
time_parts AS (
    SELECT *, json_type(body, '$.amount') AS amount_type, body ->> '$.amount' AS amount_text,
           regexp_extract(
               body ->> '$.time',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d|)$',
               ['clock', 'fraction', 'zone']
           ) AS written
    FROM objects
),
readings AS (
    SELECT *, written.zone AS zone,
           try_cast(written.clock AS TIMESTAMP)
               + to_milliseconds(rpad(written.fraction, 3, '0')::INT) AS local_time,
           CASE WHEN amount_type = 'BOOLEAN' AND amount_text = 'true' THEN 1
                WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN coalesce(try(trunc(amount_text::DECIMAL(38, 18))::BIGINT), 0)
                ELSE 0 END AS amount
    FROM time_parts
),
parsed AS (
    SELECT *, msg_key AS customer,
           CASE WHEN msg_key IS NULL OR msg_value IS NULL THEN 'skipped'
                WHEN body IS NULL THEN 'bad_json'
                WHEN amount_type IS NULL THEN 'no_amount'
                WHEN local_time IS NULL OR zone <> 'Z' THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM readings
),
txns AS (
    SELECT partition_no, log_offset, msg_ts, msg_value, customer, amount, local_time AS txn_time
    FROM parsed WHERE status = 'ok'
),
balances AS (
    SELECT customer, count(*) AS n_txns, sum(amount)::BIGINT AS balance,
           greatest(max(txn_time), TIMESTAMP '1970-01-01') AS last_time
    FROM txns GROUP BY customer
)"""
