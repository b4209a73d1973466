"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.parquet import read_parquet, write_parquet

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss."""
    parent_dir = _scope.get() or _shared_root(spark).rstrip("/")
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Place this thread's new scratch paths under a temporary directory that is deleted on exit.

    Any DataFrame that reads from them must be written elsewhere before the ``with`` block ends.
    """
    with temporary_folder(spark, purpose) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block ends."""
    with temporary_folder(rows.sparkSession, purpose) as temp_dir:
        write_parquet(rows, f"{temp_dir}/rows")
        yield read_parquet(rows.sparkSession, [f"{temp_dir}/rows"], rows.schema)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in shared storage to truncate lineage and get size statistics."""
    scratch_dir = new_scratch_path(rows.sparkSession, purpose)
    write_parquet(rows, scratch_dir)
    return read_parquet(rows.sparkSession, [scratch_dir], rows.schema)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starhouse-"))
    return sc.getCheckpointDir()
