"""Quality filtering by length and repetition rules and a hashed n-gram likelihood ratio.

Trusted texts and the raw corpus each define a multinomial over hashed unigrams and bigrams, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's
score is the mean log ratio of the two over its n-grams. Words are split on ASCII whitespace and
keep their case and punctuation, because both help identify low-quality text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, ngram_hashes, values, word_hashes
from logtally.llm.corpus import text_bytes
from logtally.llm.hashed_counts import count_buckets

_BUCKET_BITS = 18
_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, score double"
)
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a document must meet.

    A raw corpus is mostly ordinary text, which therefore scores about 0. The default `min_score`
    rejects texts whose n-grams are, on average, about 14% less likely in the trusted corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.15


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, smoothing: float = 10.0
) -> np.ndarray:
    """Return each hash bucket's log probability ratio of all `trusted` texts to all `raw` texts.

    Raw counts are scaled to the trusted total, then `smoothing` is added to both counts per bucket.
    Buckets with few observations are thus near 0. All ratios are 0 if either input has no words.
    """
    n_buckets = 1 << _BUCKET_BITS
    counts = count_buckets(
        lambda text: [_ngram_buckets(word_hashes(text.split()))],
        n_buckets,
        trusted=trusted,
        raw=raw,
    ).toArrow()
    trusted_counts = counts["trusted"].to_numpy()
    raw_counts = counts["raw"].to_numpy()
    log_ratios = np.zeros(n_buckets)
    if trusted_counts.any() and raw_counts.any():
        expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
        ratio = (trusted_counts + smoothing) / (expected_counts + smoothing)
        log_ratios[counts["bucket"].to_numpy()] = np.log(ratio)
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the signals below, ``base_failed`` and ``kept`` per row, with no shuffle.

    - ``n_words``, ``word_chars``: number of words, and of code points in them.
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 8-grams that occur more than once in the text.
    - ``score``: mean log ratio; 0 for a text without words.
    """
    signals = F.col("signals")
    return docs.select("doc_id", _signals_column(log_ratios).alias("signals")).select(
        "doc_id",
        "signals.*",
        _fails_base_rules(signals, rules).alias("base_failed"),
        _passes_quality_rules(signals, rules).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``."""
    return docs.filter(_passes_quality_rules(_signals_column(log_ratios), rules))


def _fails_base_rules(signals: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * signals["n_repeat_words"] > rules.max_repeat_percent * signals["n_words"]
    )
    return (signals["n_words"] < rules.min_words) | is_repetitive


def _passes_quality_rules(signals: Column, rules: QualityRules) -> Column:
    return ~_fails_base_rules(signals, rules) & (signals["score"] >= rules.min_score)


def _signals_column(log_ratios: np.ndarray) -> Column:
    signals_type = arrow_type(_SIGNALS_SCHEMA)

    @F.arrow_udf(_SIGNALS_SCHEMA)
    def quality_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signals(text, log_ratios) for text in values(texts)], signals_type
        )

    return quality_signals(text_bytes())


def _compute_signals(text: bytes, log_ratios: np.ndarray) -> tuple:
    hashed_words = word_hashes(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(hashed_words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(hashed_words),
        (
            float(log_ratios[_ngram_buckets(hashed_words)].mean())
            if len(hashed_words)
            else 0.0
        ),
    )


def _ngram_buckets(hashed_words: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([*ngram_hashes(hashed_words, 2)]) >> (64 - _BUCKET_BITS)
    ).view(np.int64)


def _count_repeat_words(hashed_words: np.ndarray) -> int:
    *_, window_hashes = ngram_hashes(hashed_words, _REPEAT_WINDOW)
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, duplicate_hashes))
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())
