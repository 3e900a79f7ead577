"""Helpers for reading corpus tables and joining per-document decisions back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.sizing import fits_broadcast

DOCUMENT_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"

# A word delimited by ASCII whitespace, matching how tasks tokenize with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes for tokenizing and hashing in tasks."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Build the ``document`` key, whose text hash disambiguates null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small enough.

    Larger tables use a shuffle join, where Spark splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table with one row per ``document``.

    The original columns are nested in the ``row`` struct to avoid name collisions.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key())
    return keyed_docs.join(broadcast_if_small(decisions), "document", how)
