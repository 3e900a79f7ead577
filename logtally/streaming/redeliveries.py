"""Deduplicate redelivered records in a stream.

A watermark would drop late records, and a per-partition high-water mark is correct only if records
arrive in order. Instead, Spark keeps every record's position in its on-disk state store. This is
exact for any arrival order, costs the same for dense and sparse offsets, and stays in the JVM.
"""

from pyspark.sql import DataFrame

from logtally.sources.records import POSITION_COLUMNS


def deduplicate_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream by topic, partition and offset, across batches and restarts.

    Only `columns` are returned. They are shuffled but not saved in the state store.
    """
    dedup_keys = ["topic", *POSITION_COLUMNS]
    projected_df = records_df.select(*dict.fromkeys([*dedup_keys, *columns]))
    return projected_df.dropDuplicates(dedup_keys).select(*columns)
