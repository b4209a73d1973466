"""Store commits are atomic across tables, and scratch space uses shared storage."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starhouse.schemas import BIGINT, columns
from starhouse.sources.filesystem import FileSystem
from starhouse.sources.scratch import materialize, new_scratch_path, temporary_folder
from starhouse.sources.store import ConcurrentCommitError, Store
from tests.support import values

TABLES = {"a": columns(id=BIGINT), "b": columns(id=BIGINT)}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "my store [1]"), TABLES)


def ids(store, table):
    return values(store.read(table), "id", "id")


def test_unwritten_table_is_empty(store):
    assert store.read("a").schema == TABLES["a"]
    assert (ids(store, "a"), store.row_count("a"), store.unused_folders()) == (
        [],
        0,
        [],
    )


def test_changes_become_visible_atomically_on_commit(spark, store):
    store.replace("a", spark.range(2))
    store.append("b", spark.range(1))
    assert (ids(store, "a"), ids(store.reopen(), "a")) == ([0, 1], [])
    store.commit()
    assert (ids(store.reopen(), "a"), ids(store.reopen(), "b")) == ([0, 1], [0])


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, store):
    store.replace("a", spark.range(2))
    snapshot_df = store.read("a")
    metrics = store.replace(
        "a", snapshot_df.selectExpr("id + 10 AS id"), top=F.max("id")
    )
    assert metrics == {"rows": 2, "top": 11}
    assert (values(snapshot_df, "id", "id"), ids(store, "a")) == ([0, 1], [10, 11])
    assert len(store.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("a", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            "a", spark.range(9).selectExpr("if(id = 5, raise_error('no'), id) AS id")
        )
    store.commit()
    assert ids(store.reopen(), "a") == [0, 1]


def test_stale_writer_cannot_commit(store):
    stale_writer = store.reopen()
    store.commit()
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit()


def test_concurrent_writer_cannot_overwrite_existing_commit(store):
    concurrent_writer = store.reopen()
    store.notes["writer"] = "first"
    store.commit()
    with patch.object(FileSystem, "exists", return_value=False):
        with pytest.raises(ConcurrentCommitError):
            concurrent_writer.commit()
    assert store.reopen().notes == {"writer": "first"}


def test_shallow_clone_does_not_modify_source_files(spark, store, tmp_path):
    source_dir = tmp_path / "original"
    spark.range(3).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    store.start_from("a", str(source_dir))
    store.append("a", spark.range(3, 4))
    assert (ids(store, "a"), store.row_count("a")) == ([0, 1, 2, 3], 4)
    store.replace("a", spark.range(0))
    store.commit()
    assert (ids(store, "a"), sorted(source_dir.iterdir())) == ([], source_files)


def test_write_split_populates_two_tables_in_one_write(spark, store):
    low_parts, high_parts = store.write_split("both", spark.range(5), F.col("id") < 2)
    store.set_parts("a", low_parts)
    store.set_parts("b", high_parts)
    assert (ids(store, "a"), ids(store, "b"), store.row_count("b")) == (
        [0, 1],
        [2, 3, 4],
        3,
    )
    assert store.unused_folders() == []


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    low_parts, high_parts = store.write_split("both", df, F.col("id") < 10)
    store.set_parts("a", low_parts + high_parts)
    assert (low_parts[0].rows, high_parts[0].rows) == (10, 99_990)
    assert store.read("a").count() == store.read("a").distinct().count() == 100_000


def test_appends_are_compacted_and_reopen_finds_latest_commit(spark, store):
    for i in range(9):
        store.append("a", spark.range(i, i + 1))
        store.compact(max_parts=3)
        store.commit()
        assert store.reopen().version == i + 1
    assert (ids(store.reopen(), "a"), len(store.parts("a"))) == (list(range(9)), 3)


def test_store_is_relocatable(spark, store, tmp_path):
    store.replace("a", spark.range(2))
    store.notes["progress"] = 7
    store.commit()
    moved_store = Store(
        spark, str((tmp_path / "my store [1]").rename(tmp_path / "moved")), TABLES
    )
    assert (ids(moved_store, "a"), moved_store.notes) == ([0, 1], {"progress": 7})


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    with temporary_folder(spark, "work") as temp_dir:
        assert Path(temp_dir).is_dir() and Path(temp_dir).parent == Path(checkpoint_dir)
    assert not Path(temp_dir).exists() and Path(checkpoint_dir).is_dir()


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "work")
