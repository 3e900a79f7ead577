"""DuckDB reference queries that tests use to verify full or partial results expressible in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (
    SELECT is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM starts
), windows AS (
    SELECT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), phrases AS (
    SELECT id, start, size, array_to_string(run[1:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS position
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

URL_RULE_MATCHES = r"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM located LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
