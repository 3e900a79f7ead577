"""Size checks for choosing between a simple plan and one that scales to any input size."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.files import scratch_folder, new_work_folder

MEBIBYTE = 1 << 20

# Spark session config keys.
CHUNK_ROWS = "spark.logtally.chunkRows"
BROADCAST_BYTES = "spark.logtally.broadcastBytes"
BATCH_BYTES = "spark.logtally.batchBytes"

_ROW_GROUP_BYTES = 128 * MEBIBYTE
_MIN_TASK_BYTES = MEBIBYTE // 2
_MAX_TASKS = 1 << 30

_NEW_STAGE: ContextVar[Callable[[SparkSession], str] | None] = ContextVar(
    "new_stage", default=None
)
_Arguments = ParamSpec("_Arguments")


def chunk_rows(spark: SparkSession) -> int:
    """Return roughly how many rows of one key a task can process without becoming a straggler."""
    return _get_int_conf(spark, CHUNK_ROWS, 200_000)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return _get_int_conf(spark, BROADCAST_BYTES, 32 * MEBIBYTE)


def batch_bytes(spark: SparkSession) -> int:
    """Return the target number of archive bytes per micro-batch."""
    return _get_int_conf(
        spark, BATCH_BYTES, 256 * MEBIBYTE * spark.sparkContext.defaultParallelism
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size without executing it. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_cheap_to_read(rows: DataFrame) -> bool:
    """Check whether rereading the input is cheaper than a job to avoid it. Ignores row count."""
    return estimate_input_bytes(rows) <= broadcast_bytes(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether both the on-disk and measured uncompressed sizes fit the broadcast limit."""
    max_bytes = broadcast_bytes(rows.sparkSession)
    if estimate_input_bytes(rows) > max_bytes:
        return False
    uncompressed_bytes = rows.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return (uncompressed_bytes or 0) <= max_bytes


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small Parquet input that has too few row groups to use the available cores.

    Each row group is read by one task. Inputs larger than a full row group are left unchanged.
    """
    input_bytes = estimate_input_bytes(rows)
    n_partitions = min(
        input_bytes // _MIN_TASK_BYTES,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if input_bytes > _ROW_GROUP_BYTES or n_partitions <= 2 * max(
        len(rows.inputFiles()), 1
    ):
        return rows
    if not is_cheap_to_read(rows) and n_partitions <= 2 * _count_nonempty_partitions(
        rows
    ):
        return rows
    # Unlike round-robin partitioning, this needs no sort to be deterministic across retries.
    return rows.repartition(n_partitions, "_metadata.row_index")


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Truncate lineage by writing a table to shared storage, where it survives executor loss.

    If `folder` is omitted, a new work folder is used. It is deleted when the enclosing `stages`
    block exits, if there is one.
    """
    spark = rows.sparkSession
    if folder is None:
        create_staging_folder = _NEW_STAGE.get()
        folder = (
            create_staging_folder(spark)
            if create_staging_folder
            else new_work_folder(spark, "result")
        )
    # Shuffle partitions are tuned for the largest tables; coalesce to avoid many small files.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // _MIN_TASK_BYTES,
    )
    rows.coalesce(min(n_partitions, _MAX_TASKS)).write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_if_expensive(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless it is cheap to recompute."""
    return rows if is_cheap_to_read(rows) else materialize(rows, folder)


@contextmanager
def stages() -> Iterator[list[str]]:
    """Track the staging folders that `materialize` allocates in a block and delete them on exit."""
    folders = []
    with ExitStack() as cleanup:

        def create_staging_folder(spark: SparkSession) -> str:
            folders.append(cleanup.enter_context(scratch_folder(spark, "stage")))
            return f"{folders[-1]}/rows"

        cleanup.callback(_NEW_STAGE.reset, _NEW_STAGE.set(create_staging_folder))
        yield folders


def removes_its_stages(
    compute: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and clean up if it creates staging folders."""

    @wraps(compute)
    def compute_and_clean_up(
        *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> DataFrame:
        caller_context = copy_context()
        with stages() as staging_folders:
            result_df = compute(*args, **kwargs)
            return (
                caller_context.run(materialize, result_df)
                if staging_folders
                else result_df
            )

    return compute_and_clean_up


def _count_nonempty_partitions(rows: DataFrame) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))
