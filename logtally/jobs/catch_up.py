"""Incremental batch processing: apply new log records and commit offsets with the tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.records import create_small_df
from logtally.sources.store import Commit, Store, Table

OFFSETS = Table("offsets", "partition_no int, next_offset bigint")

# Maps each partition that has been read to its next unprocessed offset.
Offsets = dict[int, int]

# Applies a batch of log records, which may include redeliveries, to a commit.
Step = Callable[[Commit, DataFrame], object]


def committed_offsets(commits: DataFrame, app_id: str, topic: str) -> Offsets:
    """Return an application's committed offsets for a topic."""
    app_commits = commits.filter(
        (F.col("app_id") == app_id) & (F.col("topic") == topic)
    )
    return _collect_offsets(app_commits)


def is_processed(offsets: Offsets) -> Column:
    """Return a predicate that is true for records before `offsets`, and false or null otherwise."""
    if not offsets:
        return F.lit(False)
    offset = F.col("log_offset")
    return (offset < max(offsets.values())) & (offset < _next_offset(offsets))


def filter_processed(log: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep the records before `offsets`."""
    return log.filter(is_processed(offsets))


def filter_pending(log: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep the records at or after `offsets`, and all records in partitions with no offset."""
    if not offsets:
        return log
    offset = F.col("log_offset")
    # Only the first filter can be pushed down to the scan, where it prunes processed row groups.
    pushdown_filter = (offset >= min(offsets.values())) | ~F.col("partition_no").isin(
        *offsets
    )
    return log.filter(pushdown_filter).filter(
        offset >= F.coalesce(_next_offset(offsets), offset)
    )


def catch_up(
    store: Store, log: DataFrame, apply: Step, until: Offsets | None = None
) -> bool:
    """Apply unprocessed records to `store`, up to `until` or the end of the log.

    Tables and offsets are committed atomically, so a failed run never loses a record or applies
    it twice. Returns False without committing if there is nothing to process.
    """
    saved_offsets = _collect_offsets(store.read(OFFSETS))
    records = filter_pending(log, saved_offsets)
    if until is None:
        end_offsets = records.groupBy("partition_no").agg(
            (F.max("log_offset") + 1).alias("next_offset")
        )
        until = _collect_offsets(end_offsets)
    new_offsets = saved_offsets | {
        p: max(offset, saved_offsets.get(p, offset)) for p, offset in until.items()
    }
    if new_offsets == saved_offsets:
        return False
    with store.commit() as commit:
        apply(commit, filter_processed(records, new_offsets))
        save_offsets(commit, new_offsets)
    return True


def run_until_caught_up(run: Callable[..., bool], *args: object) -> None:
    """Repeat an incremental job, such as `catch_up`, until there is nothing left to process."""
    while run(*args):
        pass


def merge_action(count_before: str, count_after: str) -> Column:
    """Classify a row as inserted, updated or unchanged by comparing counts before and after a run.

    The count must increase with every new record for the row's key.
    """
    before = F.col(count_before)
    after = F.col(count_after)
    action = F.when(before.isNull(), "inserted").when(before == after, "unchanged")
    return action.otherwise("updated").alias("merge_action")


def save_offsets(commit: Commit, offsets: Offsets) -> None:
    """Save `offsets` in a commit whose tables reflect exactly the records before them."""
    rows = [
        {"partition_no": partition, "next_offset": offset}
        for partition, offset in offsets.items()
    ]
    commit.replace(OFFSETS, create_small_df(commit.store.spark, rows, OFFSETS.schema))


def _collect_offsets(df: DataFrame) -> Offsets:
    """Collect offsets to the driver from a DataFrame with one row per topic partition."""
    return dict(df.select("partition_no", "next_offset").collect())


def _next_offset(offsets: Offsets) -> Column:
    offset_map = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))
    return F.try_element_at(offset_map, F.col("partition_no"))
