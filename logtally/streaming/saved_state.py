"""Point lookups in the checkpointed state store of a streaming aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.sources.files import list_names_descending
from logtally.sources.records import create_small_df


def read_aggregate_state(
    spark: SparkSession,
    checkpoint: str,
    keys: Sequence[str],
    schema: str,
    *value_cols: Column | str,
) -> DataFrame:
    """Read the state for `keys` from an aggregation grouped by a single string column.

    `schema` lists the key column followed by `value_cols`, which select from the ``value`` struct.
    Only the state partitions containing `keys` are loaded. The result is empty until the query's
    first commit.
    """
    if not keys or not any(
        map(str.isdigit, list_names_descending(spark, f"{checkpoint}/commits"))
    ):
        return create_small_df(spark, [], schema)
    column_names = StructType.fromDDL(schema).names
    key_col = F.col("key")[column_names[0]]
    state_df = spark.read.load(checkpoint, "statestore").filter(
        key_col.isin(list(keys))
    )
    # The state reader has no filter pushdown, so run the job only on the keys' partitions.
    state_rdd = state_df.select(key_col, *value_cols).toDF(*column_names).rdd
    rows = spark.sparkContext.runJob(
        state_rdd, list, get_state_partitions(spark, checkpoint, keys)
    )
    return create_small_df(spark, [row.asDict() for row in rows], schema)


def get_state_partitions(
    spark: SparkSession, checkpoint: str, keys: Sequence[str]
) -> list[int]:
    """Return the state partition IDs that Spark's hash partitioning assigns to the string keys."""
    metadata_df = spark.read.load(checkpoint, "state-metadata")
    keys_df = metadata_df.select(
        "numPartitions", F.explode(F.lit(list(keys))).alias("key")
    )
    return sorted(
        {
            part_id
            for (part_id,) in keys_df.select(
                F.pmod(F.hash("key"), "numPartitions")
            ).collect()
        }
    )
