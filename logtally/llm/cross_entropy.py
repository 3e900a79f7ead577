"""Score documents by cross-entropy difference between two matched n-gram models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The target
and background models share the same order, the same interpolated absolute discounting, and a
vocabulary built from the target. Text is tokenized on ASCII whitespace.

Both models are stored in one table with a row per n-gram. Interpolation is rewritten so that a
text's loss is a plain sum over its n-grams: a word contributes its unigram loss, a higher-order
n-gram its gain over backoff, and a context its backoff penalty. Each term can therefore be looked
up independently. The most frequent n-grams, which would be hot join keys, are broadcast; the rest
go through a shuffle join. Losses are integer micro-bits, so sums do not depend on order.

Counting and the join each shuffle about one n-gram for every two words of the corpus, so both
pack them with `bundles` and process one bucket of keys at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, batch_by_size
from logtally.llm.bundles import bucket_count, bundle_schema, pack, unpack
from logtally.llm.corpus import broadcast_if_small, text_or_empty
from logtally.llm.vocabulary import (
    END,
    START,
    EncodedTexts,
    Vocabulary,
    build_vocabulary,
    encoder,
    is_most_frequent,
)
from logtally.operators.sizing import (
    broadcast_bytes,
    chunk_rows,
    is_cheap_to_read,
    materialize,
)
from logtally.sources.files import scratch_folder

# An n-gram key packs the lowest base-`_BASE` digit of each word id. These digits are 1-based, so
# n-grams of different lengths cannot collide. Each extra digit the ids need adds a key column.
_DIGIT_BITS = 21
_BASE = (1 << _DIGIT_BITS) - 1
_SIDES = ("target", "background")
_FIXED_POINT_SCALE = 1_000_000
_NGRAMS_PER_BATCH = 1 << 21
_NGRAMS_PER_LOOKUP = 1 << 18
# Each bucket is sized to count as many n-grams as there are words in this many bytes of text.
_BUCKET_TEXT_BYTES = 16 << 20
# Approximate per-row overhead in a broadcast join's hash table, excluding column data.
_ENTRY_OVERHEAD_BYTES = 64
# Large joins run in slices of buckets, so only one slice's shuffle files are on disk at a time.
_N_SLICES = 4
# A scored row is identified by the batch it was processed in and its position in that batch.
_ROW_KEYS = ("group_no", "place")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MatchedModels:
    """Shared vocabulary and a materialized table of n-gram keys, count ``n`` and both losses."""

    vocabulary: Vocabulary
    order: int
    losses: DataFrame


def train_models(
    target: DataFrame,
    background: DataFrame,
    *,
    order: int = 2,
    discount: float = 0.7,
    min_count: int = 2,
    folder: str | None = None,
) -> MatchedModels:
    """Train both models on the full n-gram counts of their corpora and write them to `folder`.

    The vocabulary holds every word that occurs at least `min_count` times in the target, with no
    size cap. All other words map to the unknown token. Higher-order n-grams below `min_count` are
    pruned and their probability mass goes to lower orders. An empty corpus gets a uniform model.
    """
    if not (1 <= order <= 3 and 0 < discount < 1 and min_count >= 1):
        raise ValueError(
            "need order 1 to 3, discount within (0, 1) and a positive min_count"
        )
    spark = target.sparkSession
    with scratch_folder(spark, "language-models") as scratch, _eager_shuffle_cleanup(
        spark
    ):
        vocabulary = build_vocabulary(target, min_count, folder and f"{folder}/words")
        keys = _ngram_key_columns(vocabulary)
        counts = _count_ngrams(
            (target, background), vocabulary, order, min_count, f"{scratch}/counts"
        )
        ngrams, terms = _unigram_probabilities(counts, vocabulary), []
        for length in range(2, order + 1):
            lower_order = materialize(ngrams, f"{scratch}/grams-{length - 1}")
            contexts = _context_backoffs(counts, keys, length, discount, min_count)
            contexts = materialize(contexts, f"{scratch}/contexts-{length}")
            terms.append(
                _loss_terms(lower_order, keys, "n", "gain")
                .unionByName(_loss_terms(contexts, keys, None, "backoff"))
                .groupBy(keys)
                .agg(*(F.sum(name).alias(name) for name in ("n", *_SIDES)))
            )
            ngrams = _interpolate(
                counts, lower_order, contexts, keys, length, discount, min_count
            )
        losses = reduce(
            DataFrame.unionByName, terms, _loss_terms(ngrams, keys, "n", "gain")
        )
        return MatchedModels(
            vocabulary, order, materialize(losses, folder and f"{folder}/grams")
        )


def score_documents(
    docs: DataFrame, models: MatchedModels, broadcast_grams: int = 1_000_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, cross-entropies in bits per token, and score.

    ``score`` is ``target_entropy`` minus ``background_entropy``: lower means closer to the target
    relative to the background. The end-of-text marker counts as a token, so empty texts are scored
    too. At most `broadcast_grams` n-grams are broadcast; this limit does not affect the scores.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "cross-entropy") as scratch, _eager_shuffle_cleanup(
        spark
    ):
        n_buckets = bucket_count(spark, 2 * models.losses.count() // chunk_rows(spark))
        partial_losses, requests = _partial_losses(
            docs, models, broadcast_grams, n_buckets, f"{scratch}/partial"
        )
        joined_losses = _joined_losses(requests, models, n_buckets, f"{scratch}/rest")
        target, background = (
            (F.col(side) + F.coalesce(f"{side}_rest", F.lit(0)))
            / _FIXED_POINT_SCALE
            / F.col("n_tokens")
            for side in _SIDES
        )
        return materialize(
            partial_losses.join(joined_losses, [*_ROW_KEYS], "left").select(
                "doc_id",
                "n_tokens",
                target.alias("target_entropy"),
                background.alias("background_entropy"),
                (target - background).alias("score"),
            )
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once it is materialized, without waiting for GC."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _sum_by_keys(table: pa.Table, keys: list[str], *names: str) -> pa.Table:
    """Group an Arrow table by `keys` and sum the named columns, locally within a task."""
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in names]
    )
    return sums.select([*keys, *(f"{name}_sum" for name in names)]).rename_columns(
        [*keys, *names]
    )


def _ngram_key_columns(vocabulary: Vocabulary) -> list[str]:
    """Return the n-gram key column names, one per digit of the highest word id."""
    width = 1
    while _BASE**width <= vocabulary.highest_id:
        width += 1
    return [f"gram_{digit_no}" for digit_no in range(width)]


def _is_narrow(keys: list[str]) -> Column:
    """Check whether all word ids in an n-gram fit in one digit, as those of frequent words do."""
    return reduce(lambda acc, key: acc & (F.col(key) == 0), keys[1:], F.lit(True))


def _encode_ngrams(word_ids: np.ndarray, order: int, width: int) -> np.ndarray:
    """Encode a text's n-grams as an array of keys with one row per key column."""
    ids = np.concatenate([[START], word_ids, [END]])
    digits = np.stack([ids // _BASE**digit_no % _BASE for digit_no in range(width)])
    digits[0] += 1
    by_length = [digits]
    for offset in range(1, order):
        by_length.append(by_length[-1][:, :-1] << _DIGIT_BITS | digits[:, offset:])
    return np.concatenate(by_length, axis=1)


def _count_ngrams(
    corpora: tuple[DataFrame, DataFrame],
    vocabulary: Vocabulary,
    order: int,
    min_count: int,
    folder: str,
) -> DataFrame:
    """Count n-grams per corpus, dropping higher-order n-grams below `min_count` in both."""
    keys = _ngram_key_columns(vocabulary)
    names = [*keys, "n"]
    total_bytes = sum(
        df.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0 for df in corpora
    )
    n_buckets = bucket_count(
        corpora[0].sparkSession, total_bytes * order // _BUCKET_TEXT_BYTES
    )

    def count_batch(batch: list[np.ndarray]) -> pa.RecordBatch:
        ngrams = np.concatenate(batch, axis=1)
        is_wide = ngrams[1:].any(axis=0)
        narrow, n = np.unique(ngrams[0][~is_wide], return_counts=True)
        columns = [narrow, *(np.zeros_like(n) for _ in keys[1:]), n]
        ngrams = ngrams.compress(is_wide, axis=1)
        if ngrams.size:
            wide = _sum_by_keys(
                pa.table([*ngrams, np.ones_like(ngrams[0])], names), keys, "n"
            )
            columns = [
                np.append(column, wide[name].to_numpy())
                for name, column in zip(names, columns)
            ]
        return pack(dict(zip(names, columns)), n_buckets)

    def count_partition(texts: EncodedTexts) -> Iterator[pa.RecordBatch]:
        doc_ngrams = (
            _encode_ngrams(word_ids, order, len(keys)) for _, word_ids in texts
        )
        return map(
            count_batch,
            batch_by_size(
                doc_ngrams, lambda ngrams: ngrams.size + 16, _NGRAMS_PER_BATCH
            ),
        )

    def merge_counts(bundles: pa.Table) -> pa.Table:
        rows = unpack(bundles, names, n_buckets)
        n, side_no = rows.pop("n"), rows.pop("side_no")
        rows |= {side: n * (side_no == i) for i, side in enumerate(_SIDES)}
        sums = _sum_by_keys(pa.table(rows), keys, *_SIDES)
        max_counts = np.maximum(*(sums[side].to_numpy() for side in _SIDES))
        return sums.filter(
            (max_counts >= min_count) | (sums["gram_0"].to_numpy() <= _BASE)
        )

    with encoder(vocabulary) as map_encoded:
        texts = (df.select("text", F.lit(0).alias("doc_id")) for df in corpora)
        target, background = (
            map_encoded(df, count_partition, bundle_schema(names)).withColumn(
                "side_no", F.lit(i)
            )
            for i, df in enumerate(texts)
        )
        schema = ", ".join(f"{name} bigint" for name in (*keys, *_SIDES))
        counts = (
            target.unionByName(background)
            .groupBy("bucket")
            .applyInArrow(merge_counts, schema)
        )
        return materialize(counts, folder)


def _filter_by_ngram_length(counts: DataFrame, length: int) -> DataFrame:
    min_key = 1 << _DIGIT_BITS * (length - 1)
    max_key = (1 << _DIGIT_BITS * length) - 1
    return counts.filter(F.col("gram_0").between(min_key, max_key))


def _unigram_probabilities(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute add-one smoothed probabilities for the words and the unknown and end tokens.

    The start token has probability 1.
    """
    keys = _ngram_key_columns(vocabulary)
    n_words = len(vocabulary)
    observed = _filter_by_ngram_length(counts, 1)
    is_start = (F.col(keys[0]) == START + 1) & _is_narrow(keys)
    totals = (
        observed.filter(~is_start)
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
        .first()
    )
    digits = (
        (F.expr(f"word_id div {_BASE**digit_no}") % _BASE + int(digit_no == 0)).alias(
            key
        )
        for digit_no, key in enumerate(keys)
    )
    unigrams = vocabulary.ids().select(*digits).join(observed, keys, "left").fillna(0)
    for side in _SIDES:
        smoothed = (F.col(side) + 1) / ((totals[side] or 0) + n_words + 2)
        probability = F.when(is_start, 1.0).otherwise(smoothed)
        unigrams = unigrams.withColumns(
            {f"{side}_p": probability, f"{side}_gain": probability}
        )
    return unigrams.withColumn("n", F.col("target") + F.col("background"))


def _pruned_count(side: str, min_count: int) -> Column:
    return F.when(F.col(side) >= min_count, F.col(side)).otherwise(0)


def _context_backoffs(
    counts: DataFrame, keys: list[str], length: int, discount: float, min_count: int
) -> DataFrame:
    """Compute each model's context totals and backoff weights for retained n-grams of `length`."""
    retained = {side: _pruned_count(side, min_count) for side in _SIDES}
    masses = (
        (F.sum(retained[side]) - discount * F.count_if(retained[side] > 0)).alias(
            f"{side}_mass"
        )
        for side in _SIDES
    )
    context_keys = {key: F.shiftright(key, _DIGIT_BITS) for key in keys}
    contexts = (
        _filter_by_ngram_length(counts, length)
        .withColumns(context_keys)
        .groupBy(keys)
        .agg(*masses)
    )
    # Every occurrence of a context is followed by a token, so its count includes pruned n-grams.
    totals = {side: F.greatest(side, F.lit(1)) for side in _SIDES}
    return contexts.join(_filter_by_ngram_length(counts, length - 1), keys).select(
        *keys,
        (F.col("target") + F.col("background")).alias("n"),
        *(totals[side].alias(f"{side}_total") for side in _SIDES),
        *(
            (1 - F.col(f"{side}_mass") / totals[side]).alias(f"{side}_backoff")
            for side in _SIDES
        ),
    )


def _interpolate(
    counts: DataFrame,
    lower_order: DataFrame,
    contexts: DataFrame,
    keys: list[str],
    length: int,
    discount: float,
    min_count: int,
) -> DataFrame:
    """Compute interpolated probability and gain over backoff for retained n-grams of `length`."""
    context_keys = {f"{key}_context": F.shiftright(key, _DIGIT_BITS) for key in keys}
    suffix_keys = {
        f"{key}_ending": F.col(key) % (1 << _DIGIT_BITS * (length - 1)) for key in keys
    }
    suffixes = lower_order.select(*keys, "n", *(f"{side}_p" for side in _SIDES))
    ngrams = _filter_by_ngram_length(counts, length)
    for join_keys, lookup in ((suffix_keys, suffixes), (context_keys, contexts)):
        renamed = lookup.withColumnsRenamed(dict(zip(keys, join_keys)))
        ngrams = _skew_join(ngrams.withColumns(join_keys), renamed, [*join_keys]).drop(
            *join_keys
        )
    columns = [(F.col("target") + F.col("background")).alias("n")]
    for side in _SIDES:
        discounted_p = F.greatest(
            _pruned_count(side, min_count) - discount, F.lit(0)
        ) / F.col(f"{side}_total")
        backoff_p = F.col(f"{side}_backoff") * F.col(f"{side}_p")
        columns.append((discounted_p + backoff_p).alias(f"{side}_p"))
        columns.append(((discounted_p + backoff_p) / backoff_p).alias(f"{side}_gain"))
    return ngrams.select(*keys, *columns)


def _skew_join(ngrams: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Inner join to `lookup`, broadcasting its hot keys (highest ``n``) and shuffling the rest."""
    row_bytes = F.lit(8 * len(lookup.columns) + _ENTRY_OVERHEAD_BYTES)
    is_hot = is_most_frequent(lookup, row_bytes, broadcast_bytes(lookup.sparkSession))
    hot = F.broadcast(lookup.filter(is_hot).drop("n"))
    cold = lookup.filter(~is_hot).drop("n")
    return ngrams.join(hot, on).unionByName(
        ngrams.join(hot, on, "left_anti").join(cold, on)
    )


def _loss_terms(
    ngrams: DataFrame, keys: list, count_col: str | None, factor: str
) -> DataFrame:
    bits = {side: -F.log2(f"{side}_{factor}") for side in _SIDES}
    return ngrams.select(
        *keys,
        (F.col(count_col) if count_col else F.lit(0)).alias("n"),
        *(
            F.rint(_FIXED_POINT_SCALE * bits[side]).cast("long").alias(side)
            for side in _SIDES
        ),
    )


def _collect_frequent_ngrams(
    models: MatchedModels, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and loss terms of up to `limit` frequent narrow n-grams.

    Index 0 is a sentinel with zero loss.
    """
    narrow = models.losses.filter(_is_narrow(_ngram_key_columns(models.vocabulary)))
    frequent = narrow.filter(is_most_frequent(narrow, F.lit(1), limit)).select(
        "gram_0", *_SIDES
    )
    table = frequent.toArrow().sort_by("gram_0")
    ngrams, *terms = (np.append(0, column.to_numpy()) for column in table.columns)
    return ngrams, np.stack(terms, axis=1)


def _partial_losses(
    docs: DataFrame, models: MatchedModels, limit: int, n_buckets: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row losses for the broadcast n-grams, and bundles of the n-grams left to join."""
    keys = _ngram_key_columns(models.vocabulary)
    order = models.order
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_ngrams(models, limit)
    )
    row_schema = (
        "place bigint, doc_id bigint, n_tokens bigint, target bigint, background bigint"
    )
    schema = f"rows array<struct<{row_schema}>>, bundles array<struct<{bundle_schema([*keys, 'place'])}>>"
    row_fields = list(arrow_type(row_schema))

    def look_up_losses(doc_ngrams: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        frequent, terms = broadcast_lookup.value
        sizes = np.array([array.shape[1] for array in doc_ngrams])
        ngrams = np.concatenate(doc_ngrams, axis=1)
        sort_order = np.argsort(ngrams[0])
        indices = np.empty_like(sort_order)
        indices[sort_order] = (
            np.searchsorted(frequent, ngrams[0][sort_order], side="right") - 1
        )
        is_rare = (frequent[indices] != ngrams[0]) | ngrams[1:].any(axis=0)
        indices[is_rare] = 0
        ngram_columns = (is_rare, *terms.take(indices, axis=0).T)
        sums = (
            np.add.reduceat(column, np.cumsum(sizes) - sizes, dtype=np.int64)
            for column in ngram_columns
        )
        return ngrams.compress(is_rare, axis=1), *sums

    def score_batch(batch: list[tuple]) -> pa.RecordBatch:
        doc_ids, n_tokens, doc_ngrams = zip(*batch)
        results = map(
            look_up_losses, batch_by_size(doc_ngrams, np.size, _NGRAMS_PER_LOOKUP)
        )
        ngrams, n_rare, *losses = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*results)
        )
        sort_order = np.argsort(ngrams[0])
        rare = dict(zip(keys, ngrams.take(sort_order, axis=1)))
        rare["place"] = np.repeat(np.arange(len(batch)), n_rare)[sort_order]
        columns = (np.arange(len(batch)), doc_ids, n_tokens, *losses)
        arrays = [pa.array(column, pa.int64()) for column in columns]
        structs = (
            pa.StructArray.from_arrays(arrays, fields=row_fields),
            pack(rare, n_buckets).to_struct_array(),
        )
        lists = [pa.ListArray.from_arrays([0, len(array)], array) for array in structs]
        return pa.record_batch(lists, ["rows", "bundles"])

    def score_partition(texts: EncodedTexts) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id, len(ids) + 1, _encode_ngrams(ids, order, len(keys)))
            for doc_id, ids in texts
        )
        return map(
            score_batch,
            batch_by_size(rows, lambda row: row[2].size + 64, _NGRAMS_PER_BATCH),
        )

    with encoder(models.vocabulary) as map_encoded:
        batches = map_encoded(docs, score_partition, schema)
        batches = batches.withColumn("group_no", F.monotonically_increasing_id())
        bundles = batches.select("group_no", "rows", F.posexplode_outer("bundles"))
        # Store each batch's rows only once, alongside its first bundle if it has any.
        rows_once = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("rows")).alias(
            "rows"
        )
        materialized = materialize(
            bundles.select("group_no", rows_once, "col.*"), folder
        )
    broadcast_lookup.destroy()
    return materialized.select("group_no", F.inline("rows")), materialized.drop(
        "rows"
    ).filter("size > 0")


def _joined_losses(
    requests: DataFrame, models: MatchedModels, n_buckets: int, folder: str
) -> DataFrame:
    """Inner join the bundled n-grams in `requests` to the models and sum the losses per row."""
    keys = _ngram_key_columns(models.vocabulary)
    result_cols = ["place", *_SIDES]

    def look_up_losses(bundles: pa.Table, model_losses: pa.Table) -> pa.Table:
        rows = unpack(bundles.drop_columns("salt"), [*keys, "place"], n_buckets)
        terms = model_losses.select([*keys, *_SIDES])
        matched = pa.table(rows).join(terms, keys, join_type="inner", use_threads=False)
        # Like the requests, the sums are shuffled as one Spark row per batch.
        by_batch = _sum_by_keys(matched, [*_ROW_KEYS], *_SIDES).group_by(
            "group_no", use_threads=False
        )
        return by_batch.aggregate([(name, "list") for name in result_cols])

    def merge_losses(results: pa.Table) -> pa.Table:
        flattened = pa.table(
            {name: pc.list_flatten(results[f"{name}_list"]) for name in result_cols}
        )
        sums = _sum_by_keys(flattened, ["place"], *_SIDES)
        return sums.add_column(
            0, "group_no", pa.repeat(results["group_no"][0], len(sums))
        )

    # Salt hot buckets to spread them across tasks, replicating their loss terms for each salt.
    n_salts = F.ceil(F.sum("size") / (5 * chunk_rows(requests.sparkSession))).alias(
        "n_salts"
    )
    salts = broadcast_if_small(
        materialize(requests.groupBy("bucket").agg(n_salts), f"{folder}/salts")
    )
    model_losses = models.losses.drop("n").withColumn(
        "bucket", F.col("gram_0") % n_buckets
    )
    salted = [
        df.join(salts, "bucket").withColumn("salt", salt).drop("n_salts")
        for df, salt in (
            (requests, F.pmod(F.xxhash64("group_no"), F.col("n_salts"))),
            (model_losses, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))),
        )
    ]
    list_fields = ", ".join(f"{name}_list array<bigint>" for name in result_cols)
    schema = ", ".join(f"{name} bigint" for name in (*_ROW_KEYS, *_SIDES))
    n_slices = 1 if is_cheap_to_read(requests) else _N_SLICES
    slices = []
    for slice_no in range(n_slices):
        in_slice = F.col("bucket") % n_slices == slice_no
        left, right = (df.filter(in_slice).groupBy("bucket", "salt") for df in salted)
        results = left.cogroup(right).applyInArrow(
            look_up_losses, f"group_no bigint, {list_fields}"
        )
        sums = results.groupBy("group_no").applyInArrow(merge_losses, schema)
        slices.append(materialize(sums, f"{folder}/{slice_no}"))
    totals = (F.sum(side).alias(f"{side}_rest") for side in _SIDES)
    return reduce(DataFrame.unionByName, slices).groupBy(*_ROW_KEYS).agg(*totals)
