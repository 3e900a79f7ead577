"""Mixing sources to target weights by hash-based sampling, with DataFrame functions only.

Every document has a deterministic sampling hash, ``draw``. Each source is repeated in full as many
times as its target allows, and the remainder is filled with the documents whose hash is below a
threshold. The threshold comes from a histogram of word counts by hash prefix, in which only the
boundary bucket is refined. Documents are never sorted, and map-side aggregation handles skewed
sources. All budgets use the same hashes, so a smaller budget's mix is a subset of every larger one.

Null is treated as a separate source. Duplicate rows share a hash and are sampled together.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.corpus import WORD_PATTERN, broadcast_if_small, text_or_empty
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``source``, ``draw`` and ``size`` (whitespace-delimited words) per row."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(
        "doc_id", _source(), _sample_hash(seed), word_count.alias("size")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[int],
    max_repeats: int = 3,
) -> DataFrame:
    """Return ``source_size``, ``target``, ``passes``, ``threshold`` per ``budget`` and ``source``.

    `doc_stats` is the materialized output of `measure_documents`, and `weights` has ``source`` and
    ``weight``. Each word budget is allocated to sources in proportion to weight. Targets are capped
    at `max_repeats` times the source size, and the excess is redistributed until none exceeds its
    cap. Sources without a positive weight get a zero target; duplicate weight rows are summed. The
    sampled word count differs from the target by at most half the size of the boundary document,
    which is included on a tie.
    """
    with scratch_folder(doc_stats.sparkSession, "mixing") as scratch:
        sizes = doc_stats.groupBy(_source_join_key()).agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = sizes.join(source_weights, "group", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        sources = materialize(sources, f"{scratch}/sources")
        targets = reduce(
            DataFrame.unionByName,
            (
                _allocate_targets(sources, budget, max_repeats)
                for budget in sorted(set(budgets))
            ),
        )
        plan = targets.join(
            _find_thresholds(doc_stats, targets, scratch), ["budget", "group"], "left"
        )
        threshold = F.coalesce("threshold", F.lit(0)).alias("threshold")
        return materialize(
            plan.select(
                "budget", "group.source", "source_size", "target", "passes", threshold
            )
        )


def with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan and add ``copies``, the number of times each row is sampled per budget."""
    joined = lookup_join(
        doc_stats.select("*", _source_join_key()),
        plan.select("*", _source_join_key()).drop("source"),
        ["group"],
        "inner",
        identity=["draw"],
    )
    extra_copy = (F.col("draw") < F.col("threshold")).cast("long")
    return joined.drop("group").withColumn("copies", F.col("passes") + extra_copy)


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: int, seed: int = 0
) -> DataFrame:
    """Sample `docs` for one of the plan's budgets, returning one row per copy."""
    hashed_docs = docs.select(F.struct("*").alias("row"), _source(), _sample_hash(seed))
    docs_with_copies = with_copies(hashed_docs, plan.filter(F.col("budget") == budget))
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return docs_with_copies.select("row", explode_copies).select("row.*")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(_source()).alias("group")


def _sample_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty())
    return F.shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _allocate_targets(sources: DataFrame, budget: int, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_repeats
    scale = 0.0
    n_capped = None
    while True:
        is_capped = weight * scale >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            break
        scale = max(scale, (budget - stats.words) / stats.open_weight)
        n_capped = stats.n_full
    target = F.least(weight * scale, cap.cast("double"))
    passes = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        F.lit(budget).cast("long").alias("budget"),
        "group",
        size,
        target.alias("target"),
        passes.alias("passes"),
        F.round(target - passes * size).cast("long").alias("missing"),
    )


def _find_thresholds(
    doc_stats: DataFrame, targets: DataFrame, scratch: str
) -> DataFrame:
    """Refine each boundary bucket by `_BUCKET_BITS` bits at a time until one hash value remains."""
    candidates = doc_stats.filter("size > 0").select(_source_join_key(), "draw", "size")
    unresolved = targets.filter("missing > 0").select(
        "budget", "group", "missing", F.lit(0).cast("long").alias("prefix")
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(
            _find_boundary_buckets(candidates, unresolved, shift),
            f"{scratch}/bounds-{shift}",
        )
        has_single_hash = F.col("lowest") == F.col("highest")
        include_boundary = (2 * F.col("missing") >= F.col("words")).cast("long")
        threshold = (F.col("lowest") + include_boundary).alias("threshold")
        resolved.append(
            boundaries.filter(has_single_hash).select("budget", "group", threshold)
        )
        unresolved = boundaries.filter(~has_single_hash).select(
            "budget", "group", "missing", F.col("bucket").alias("prefix")
        )
        if unresolved.isEmpty():
            break
        boundary_rows = candidates.withColumn(
            "prefix", F.shiftright("draw", shift)
        ).join(broadcast_if_small(unresolved), ["group", "prefix"], "left_semi")
        candidates = materialize(
            boundary_rows.drop("prefix"), f"{scratch}/rows-{shift}"
        )
    return reduce(DataFrame.unionByName, resolved)


def _find_boundary_buckets(
    candidates: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Return the bucket where each target is reached, with the words ``missing`` at its start."""
    window = Window.partitionBy("group", "prefix").orderBy("bucket")
    histogram = (
        candidates.groupBy("group", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        .withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
        .withColumn("before", F.sum("words").over(window) - F.col("words"))
    )
    return (
        histogram.join(unresolved, ["group", "prefix"])
        .withColumn("missing", F.col("missing") - F.col("before"))
        .filter(F.col("missing").between(1, F.col("words")))
    )
