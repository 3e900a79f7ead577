"""Predefined queries built on the corpus operators. Each takes ``(spark, sf_dir)``.

``sf_dir`` holds Parquet tables: ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` for
a subset of the documents (``doc_id``, and ``quality`` and ``toxic`` as 0 or 1), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm import cross_entropy, mixing, quality, toxicity
from logtally.llm.corpus import broadcast_if_small, read_table, text_or_empty
from logtally.llm.decontamination import measure_contamination
from logtally.llm.host_reputation import UrlRule, classify_urls
from logtally.llm.line_dedup import dedup_lines
from logtally.llm.simhash import near_duplicate_groups
from logtally.llm.wrappers import extract_main_text, induce_wrappers
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize, removes_its_stages
from logtally.sources.files import scratch_folder

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# The entities produced by HTML escaping.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    report = measure_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, using wrappers learned from the pages of its host."""
    pages = read_table(spark, sf_dir, "pages")
    articles = extract_main_text(pages, induce_wrappers(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_template_blocks")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    score = toxicity_model(spark, sf_dir).score()
    return (
        _read_documents(spark, sf_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the trusted and full-corpus models."""
    docs = _read_documents(spark, sf_dir)
    with scratch_folder(spark, "models") as scratch_dir:
        models = cross_entropy.train_models(
            _read_trusted_documents(spark, sf_dir), docs, folder=f"{scratch_dir}/losses"
        )
        return cross_entropy.score_documents(docs, models)


@removes_its_stages
def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every URL by `URL_RULES`, falling back to host reputation from labelled pages.

    A page inherits the labels of the documents whose text it displays, joined on the hash of the
    longest line. It is marked bad if most matching documents are toxic or of low quality.
    """
    pages = read_table(spark, sf_dir, "pages")
    is_bad = (
        F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
        .cast("int")
        .alias("is_bad")
    )
    labels = read_table(spark, sf_dir, "labels").select("doc_id", is_bad)
    labelled_lines = (
        _read_documents(spark, sf_dir)
        .select("doc_id", _longest_line_hash(text_or_empty()))
        .join(labels, "doc_id")
        .groupBy("line_hash")
        .agg((F.avg("is_bad") > 0.5).alias("bad"))
    )
    page_text = F.regexp_replace(text_or_empty("html"), "<[^<>]*>", "\n")
    for entity, character in _HTML_ENTITIES.items():
        page_text = F.replace(page_text, F.lit(entity), F.lit(character))
    page_lines = materialize(
        pages.select("page_id", "url", _longest_line_hash(page_text))
    )
    labelled_pages = lookup_join(
        page_lines,
        materialize(labelled_lines),
        ["line_hash"],
        "inner",
        identity=["page_id", "url"],
    )
    return classify_urls(pages, labelled_pages, URL_RULES)


@removes_its_stages
def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    doc_sizes = materialize(mixing.measure_documents(_read_documents(spark, sf_dir)))
    plan, _ = plan_rotating_mix(doc_sizes)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copies(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each document as kept or rejected, by base rules and similarity to trusted documents."""
    docs = _read_documents(spark, sf_dir)
    return quality.evaluate_quality(
        docs, quality.fit_log_ratios(_read_trusted_documents(spark, sf_dir), docs)
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate spans of three lines or fifty words, keeping the first occurrence."""
    return dedup_lines(_read_documents(spark, sf_dir))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_documents(spark, sf_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding a 20% holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(_read_documents(spark, sf_dir), labels)


def plan_rotating_mix(doc_sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return a mix plan and its budget (total words), weighting sorted sources 1, 2, 3, 1, ..."""
    # The unpartitioned window only processes one row per source.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = (
        doc_sizes.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)
    )
    budget = doc_sizes.agg(F.sum("size")).first()[0] or 0
    return mixing.plan_mix(doc_sizes, weights, [budget]), budget


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _read_trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    trusted_ids = (
        read_table(spark, sf_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    return _read_documents(spark, sf_dir).join(
        broadcast_if_small(trusted_ids), "doc_id", "left_semi"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _longest_line_hash(text: Column) -> Column:
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.struct(F.octet_length(line), line)
    )
    return F.xxhash64(F.array_max(lines)).alias("line_hash")
