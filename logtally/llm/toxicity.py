"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). A feature is a hashed n-gram of 3 to 8
characters from within one lowercased word and its surrounding spaces. Its value is the square root
of its frequency in the text, times the log ratio of its frequencies in toxic and clean texts.
Logistic regression on those values then corrects naive Bayes for overcounting overlapping n-grams.
Using frequencies distinguishes a long abusive text from one with a few incidental n-gram matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, ngram_hashes, rows, values
from logtally.llm.corpus import broadcast_if_small, text_bytes
from logtally.llm.hashed_counts import count_buckets
from logtally.llm.logistic import fit_logistic, sigmoid
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

THRESHOLD = 0.5

_SHORTEST, _LONGEST = 3, 8
_BUCKET_BITS = 22
_CHUNK_CHARS = 1 << 17
_SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Frequencies are per kilobyte. Lengths are padded so one n-gram cannot dominate a very short text.
_USUAL_BYTES, _PADDING_BYTES = 1000, 200


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash buckets, their weights (log ratio times coefficient), and a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Empty or null texts use only the bias."""
        buckets = self.buckets
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = _build_feature_lookup(buckets)
            for texts in batches:
                features = (
                    _extract_features(text, feature_lookup) for text in values(texts)
                )
                dot_products = [
                    (weights[indices] * feature_values).sum()
                    for indices, feature_values in features
                ]
                yield pa.array(sigmoid(np.array(dot_products, np.float64) + bias))

        return toxicity(text_bytes())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 5_000,
    max_features: int = 20_000,
    min_log_ratio: float = 1.5,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in `labels` (``doc_id``, ``toxic``).

    Each class is downsampled by id hash to at most `max_per_class` whole documents, and the bias is
    corrected for the sampling. N-grams are counted in Spark. Of those above `min_log_ratio`, the
    `max_features` most significant are used in the regression; lower ratios mostly reflect the
    languages and topics of the examples.

    Labels with a null or without a matching document are ignored. An id with conflicting labels is
    treated as toxic, an id with several texts uses the lexicographically smallest, and duplicate
    texts count once. Unless both classes are present, all texts get the same score, which is below
    0.5 if there is no toxic example.
    """
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        labelled = materialize(_labelled_ids(docs, labels), f"{scratch_dir}/ids")
        n_toxic, n_clean = labelled.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not n_toxic or not n_clean:
            bias = math.log((n_toxic + 0.5) / (n_clean + 1))
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)
        examples = materialize(
            _sample_per_class(docs, labelled, max_per_class), f"{scratch_dir}/examples"
        )
        buckets, log_ratios = _log_count_ratios(
            examples, max_features, min_log_ratio, f"{scratch_dir}/counts"
        )
        training_data = (
            _build_feature_rows(examples, buckets)
            .toArrow()
            .sort_by("draw")
            .combine_chunks()
        )

    coefficients, bias = fit_logistic(
        training_data["features"].chunk(0),
        training_data["strengths"].chunk(0),
        log_ratios,
        training_data["toxic"].to_numpy().astype(float),
        penalty,
    )
    sampling_correction = max(n_toxic / max_per_class, 1) / max(
        n_clean / max_per_class, 1
    )
    return ToxicityModel(
        buckets, coefficients * log_ratios, bias + math.log(sampling_correction)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above the threshold, without a shuffle."""
    return docs.filter(model.score() < threshold)


def _labelled_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    unique_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(unique_labels), "doc_id")
        .distinct()
    )


def _sample_per_class(
    docs: DataFrame, labelled: DataFrame, max_per_class: int
) -> DataFrame:
    toxic_sample, clean_sample = (
        labelled.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    return (
        docs.select("doc_id", text_bytes())
        .join(F.broadcast(toxic_sample.unionByName(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )


def _log_count_ratios(
    examples: DataFrame, max_features: int, min_log_ratio: float, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in toxic texts, and their log-count ratios."""
    by_class = {
        "toxic": examples.filter("toxic"),
        "clean": examples.filter(~F.col("toxic")),
    }
    counts = materialize(
        count_buckets(_ngram_buckets, 1 << _BUCKET_BITS, **by_class), folder
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    total_toxic, total_clean = (
        n or 0 for n in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return count * F.log(
            F.greatest(count, F.lit(1)) / ((toxic + clean) * expected_share)
        )

    # One pseudo-count is split proportionally between classes, so an unseen n-gram has log ratio 0.
    log_ratio = F.log1p(toxic / toxic_share) - F.log1p(clean / (1 - toxic_share))
    selected_features = (
        counts.withColumn(
            "evidence",
            2 * (g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)),
        )
        .filter(
            (F.col("evidence") > _CHI_SQUARED_THRESHOLD) & (log_ratio > min_log_ratio)
        )
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
    )
    return selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()


def _build_feature_rows(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    schema = "draw bigint, toxic boolean, features array<int>, strengths array<float>"
    row_type = arrow_type(schema)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_lookup = _build_feature_lookup(buckets)
        for batch in batches:
            feature_rows = [
                (sort_key, toxic, *_extract_features(text, feature_lookup))
                for sort_key, toxic, text in rows([batch])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(feature_rows, row_type))

    with_sort_key = examples.select(
        F.xxhash64("text", "toxic").alias("draw"), "toxic", "text"
    )
    return with_sort_key.mapInArrow(featurize, schema)


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, including duplicates, one text chunk at a time."""
    normalized = (
        f" {text.translate(_SEPARATORS_TO_SPACE).decode(errors='replace').lower()} "
    )
    for start in range(0, len(normalized), _CHUNK_CHARS):
        chunk = normalized[start : start + _CHUNK_CHARS + _LONGEST - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        is_word_char = code_points != ord(" ")
        within_word = np.ones(len(code_points) - 1, bool)
        chunk_hashes = []
        for n, hashes in enumerate(ngram_hashes(code_points, _LONGEST), start=1):
            if n >= _SHORTEST:
                within_word = within_word[:-1] & is_word_char[n - 2 : -1]
                chunk_hashes.append(hashes[:_CHUNK_CHARS][within_word[:_CHUNK_CHARS]])
        yield (np.concatenate(chunk_hashes) >> (64 - _BUCKET_BITS)).astype(np.int32)


def _build_feature_lookup(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-bucket feature mask (small enough for the CPU cache) and feature indices."""
    feature_indices = np.full(1 << _BUCKET_BITS, -1, np.int32)
    feature_indices[buckets] = np.arange(len(buckets))
    return feature_indices >= 0, feature_indices


def _extract_features(
    text: bytes, feature_lookup: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and the square root of each feature's frequency."""
    is_feature, feature_indices = feature_lookup
    matched_buckets = [chunk[is_feature.take(chunk)] for chunk in _ngram_buckets(text)]
    buckets, counts = np.unique(np.concatenate(matched_buckets), return_counts=True)
    length_norm = (len(text) + _PADDING_BYTES) / (_USUAL_BYTES + _PADDING_BYTES)
    return feature_indices[buckets], np.sqrt(counts / length_norm)
