from pathlib import Path

import pytest

from logtally.operators.keyed import combine_by_sum
from logtally.operators.sizing import materialize, removes_its_stages
from logtally.sources import files
from logtally.sources import store as store_module
from logtally.sources.records import create_small_df
from logtally.sources.store import Store, Table, load_table, save_table
from tests.support import collect_sorted_rows

COUNTS_TABLE = Table("counts", "key string, n bigint", keys=("key",))
EVENTS_TABLE = Table("events", COUNTS_TABLE.schema)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def counts(spark):
    return lambda **key_counts: create_small_df(
        spark,
        [{"key": key, "n": key_counts[key]} for key in key_counts],
        COUNTS_TABLE.schema,
    )


def test_new_store_has_empty_tables(store):
    assert store.version == -1
    assert store.read(COUNTS_TABLE).columns == ["key", "n"]
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == []


def test_merge_upserts_only_affected_keys_and_returns_previous_values(store, counts):
    with store.commit() as commit:
        commit.merge(COUNTS_TABLE, counts(a=1, b=2), combine_by_sum("n"))
    with store.commit() as commit:
        changes_df = commit.merge(COUNTS_TABLE, counts(b=5, c=7), combine_by_sum("n"))
    assert collect_sorted_rows(changes_df) == [("b", 7, {"n": 2}), ("c", 7, None)]
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("a", 1),
        ("b", 7),
        ("c", 7),
    ]


def test_commit_is_atomic_across_tables(store, counts):
    with pytest.raises(OSError, match="lost"), store.commit() as commit:
        commit.append(EVENTS_TABLE, counts(failed=1))
        raise OSError("lost the cluster")
    with store.commit() as commit:
        commit.append(EVENTS_TABLE, counts(a=1))
        commit.replace(COUNTS_TABLE, counts(a=1))
        assert collect_sorted_rows(store.read(EVENTS_TABLE)) == []
    assert (
        collect_sorted_rows(store.read(EVENTS_TABLE))
        == collect_sorted_rows(store.read(COUNTS_TABLE))
        == [("a", 1)]
    )
    assert len(store.superseded()) == 1


def test_readers_have_snapshot_isolation(store, counts):
    with store.commit() as commit:
        commit.replace(COUNTS_TABLE, counts(old=1))
    original_df = store.read(COUNTS_TABLE)
    snapshot = store.snapshot()
    with store.commit() as commit:
        commit.replace(COUNTS_TABLE, counts(new=2))
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(snapshot.read(COUNTS_TABLE))
        == [("old", 1)]
    )
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("new", 2)]
    with pytest.raises(ValueError, match="snapshot"), snapshot.commit():
        pass


def test_commit_rejects_concurrent_writer_and_stale_version(store):
    with pytest.raises(
        RuntimeError, match="another writer"
    ), store.commit(), store.commit():
        pass
    with pytest.raises(ValueError, match="cannot commit 0"), store.commit(0):
        pass


def test_small_appends_do_not_rewrite_large_table(store, counts, monkeypatch):
    monkeypatch.setattr(store_module, "COMMITS_PER_COMPACTION", 1)
    for batch_df in (
        counts(**{f"key{i}": i for i in range(20_000)}),
        counts(a=1),
        counts(b=1),
    ):
        with store.commit() as commit:
            commit.append(COUNTS_TABLE, batch_df)
    assert len(store.folders(COUNTS_TABLE.name)) == 3


def test_compaction_preserves_keyed_table_rows(store, counts, monkeypatch):
    monkeypatch.setattr(store_module, "COMMITS_PER_COMPACTION", 1)
    for version in (98, 99, 100, 101, 350, 351):
        with store.commit(version) as commit:
            commit.merge(
                COUNTS_TABLE,
                counts(every=1, **{f"rest{version % 2}": 1}),
                combine_by_sum("n"),
            )
        assert len(store.folders(COUNTS_TABLE.name)) < 3
    assert store.version == 351
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("every", 6),
        ("rest0", 3),
        ("rest1", 3),
    ]
    assert collect_sorted_rows(store.snapshot(99).read(COUNTS_TABLE)) == [
        ("every", 2),
        ("rest0", 1),
        ("rest1", 1),
    ]
    assert set(store.superseded()).isdisjoint(store.folders(COUNTS_TABLE.name))


def test_save_table_replaces_previous_version_without_deleting_files(
    spark, counts, tmp_path
):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        load_table(spark, path)
    original_df = save_table(counts(a=1, b=2), path)
    save_table(counts(c=3), path)
    assert collect_sorted_rows(load_table(spark, path)) == [("c", 3)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 2)]


def test_work_folders_share_checkpoint_dir_and_only_scratch_is_removed(spark):
    work_dir = files.new_work_folder(spark, "kept")
    files.make_folder(spark, work_dir)
    with files.scratch_folder(spark, "scratch") as scratch_dir:
        files.create_marker(spark, f"{scratch_dir}/file")
    checkpoint_dir = (
        spark.conf.get(files.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(work_dir).parent == Path(checkpoint_dir)
    assert files.exists(spark, work_dir) and not files.exists(spark, scratch_dir)


def test_intermediate_files_are_removed_after_result_is_materialized(counts):
    staged_dfs = []

    @removes_its_stages
    def duplicate_rows(df):
        staged_dfs.append(materialize(df))
        return staged_dfs[-1].unionByName(staged_dfs[-1])

    result_df = removes_its_stages(
        lambda: duplicate_rows(duplicate_rows(counts(a=1)))
    )()
    assert collect_sorted_rows(result_df) == [("a", 1)] * 4
    staged_files = [file for staged_df in staged_dfs for file in staged_df.inputFiles()]
    assert staged_files and not any(
        files.exists(result_df.sparkSession, file) for file in staged_files
    )
