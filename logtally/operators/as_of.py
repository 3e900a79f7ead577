"""As-of joins without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.scan import Fold, scan
from logtally.sources.records import LOG_ORDER


def fold_as_of(
    facts: DataFrame, events: DataFrame, key: str, time_col: str, **folds: Fold
) -> DataFrame:
    """Add to each fact the `folds` over events with the same key, at or before its timestamp.

    Facts and events are unioned into one timeline and scanned once. This avoids generating
    fact-event pairs, and a key that is hot on both sides is split like any other hot key.
    Both inputs must have the log position columns. Folds also see the fact rows, where
    event-only columns are null.
    """
    timeline = (
        events.withColumn("_is_fact", F.lit(False))
        .unionByName(
            facts.withColumn("_is_fact", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("_micros", F.unix_micros(time_col))
    )
    scanned = scan(timeline, [key], ["_micros", "_is_fact", *LOG_ORDER], **folds)
    return scanned.filter("_is_fact").select(*facts.columns, *folds)
