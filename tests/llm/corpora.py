"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.sources.records import create_small_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row document text_hash runs remaining start end score signals kept fingerprint component_id "
    "first count n size draw group copies budget target threshold host path record_type"
).split()

# Null, empty and blank texts, a null ID, a duplicate row, an ID with two texts, and a long text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text that has no id"),
    (9004, "The same row twice"),
    (9004, "The same row twice"),
    (9005, "One id"),
    (9005, "with two TEXTS: İß\u00a0Éé 😀\x00"),
    (9006, "\n".join(f"long{n} text{n % 7} of many lines" for n in range(30_000))),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(table(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns named after the operators' internal ones, plus one with a dotted name."""
    return df.withColumns({name: F.lit(name) for name in (*CLASHING_COLUMNS, "a.b")})


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
