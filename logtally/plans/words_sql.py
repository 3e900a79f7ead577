"""DuckDB reference queries for the word plans."""

from logtally.plans.inputs_sql import (
    WORDS,
    is_committed_sql,
    tokenize_sql,
    to_utc_sql,
    words_of,
)

LOWERCASE_LINES = "SELECT * REPLACE (lower(msg_value) AS msg_value) FROM text_lines"

RAW_WORDS = f"""
SELECT msg_key, partition_no, log_offset,
       (generate_subscripts(line, 1) - 1)::INT AS word_pos, unnest(line) AS word
FROM (SELECT *, {tokenize_sql("msg_value")} AS line FROM text_lines)
"""

WORD_LOG = words_of("text_lines")

WORD_TOTALS = (
    f"WITH {WORDS} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

PUBLISHED_WORD_TOTALS = (
    f"SELECT *, printf('%016x', occurrences) AS value_hex FROM ({WORD_TOTALS})"
)

WORD_LOOKUPS = f"""
SELECT lookup_key, occurrences
FROM (SELECT unnest(['va', 'lo', 'Va', 'never seen', '']) AS lookup_key)
LEFT JOIN ({WORD_TOTALS}) ON word = lookup_key
"""

RUNNING_WORD_COUNTS = f"""
WITH {WORDS}
SELECT partition_no, log_offset, word_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY log_offset, partition_no, word_pos)
           AS running_count
FROM words
"""

HOURLY_WORD_TOTALS = f"""
WITH {WORDS},
hourly AS (
    SELECT word, date_trunc('hour', {to_utc_sql("msg_ts")}) AS hour_start, count(*) AS added
    FROM words GROUP BY ALL
)
SELECT *, (sum(added) OVER (PARTITION BY word ORDER BY hour_start))::BIGINT AS running_count
FROM hourly
"""

MERGED_WORD_TOTALS = f"""
WITH {WORDS},
aged AS (SELECT word, {is_committed_sql("words", "word_counter", "text_lines")} AS is_old FROM words)
SELECT word, count(*) FILTER (is_old) AS count_before, count(*) AS occurrences,
       CASE WHEN bool_and(is_old) THEN 'unchanged' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM aged GROUP BY word
"""

DOCUMENT_WORD_TOTALS = f"""
SELECT lang, word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
FROM (SELECT doc_id, lang, unnest({tokenize_sql("lower(text)")}) AS word FROM documents)
GROUP BY lang, word
"""

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS place, word, occurrences,
       occurrences / sum(occurrences) OVER () AS word_share
FROM ({WORD_TOTALS}) WHERE word <> '' QUALIFY place <= 100
"""

DAILY_TRENDING_WORDS = f"""
WITH {WORDS},
daily AS (
    SELECT {to_utc_sql("msg_ts")}::DATE AS log_date, word, count(*) AS occurrences
    FROM words WHERE word <> '' GROUP BY ALL
),
gains AS (
    SELECT d.*, d.occurrences - coalesce(b.occurrences, 0) AS gain
    FROM daily d LEFT JOIN daily b ON b.word = d.word AND b.log_date = d.log_date - 1
)
SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY gain DESC, word))::INT AS place,
       word, occurrences, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""
