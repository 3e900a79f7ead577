"""The record schema shared by all logs, and readers for archived logs.

A *record* is identified by its partition and offset. A broker may deliver a record more than
once, so an archive can contain duplicate rows. *Log order* sorts by offset, then partition; it
preserves the order within each partition but is not timestamp order.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

POSITION_SCHEMA = "partition_no int, log_offset bigint"
_METADATA_SCHEMA = f"topic string, {POSITION_SCHEMA}, msg_ts timestamp"
RECORD_SCHEMA = f"msg_key string, msg_value string, {_METADATA_SCHEMA}"
WIRE_SCHEMA = f"msg_key binary, msg_value binary, {_METADATA_SCHEMA}"
COMMITS_SCHEMA = "app_id string, topic string, partition_no int, next_offset bigint, committed_at timestamp"

POSITION_COLUMNS = ("partition_no", "log_offset")
LOG_ORDER = ("log_offset", "partition_no")


def read_archive(
    spark: SparkSession, folder: str, name: str, schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Read the file or folder ``<folder>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Read each application's committed offsets per partition as of its last shutdown."""
    return read_archive(spark, folder, "committed_offsets", COMMITS_SCHEMA)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics known to the optimizer."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def log_order_struct(*columns: str | Column) -> Column:
    """Build a struct that sorts in log order, with `columns` as trailing fields."""
    return F.struct(*LOG_ORDER, *columns)


def select_keys(records: DataFrame, alias: str) -> DataFrame:
    """Select the non-null record keys as column `alias`, without parsing payloads."""
    return records.select(F.col("msg_key").alias(alias)).dropna()


def has_key_and_value() -> Column:
    """Check that key and value are non-null, as required for a keyed aggregation or join."""
    return F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
