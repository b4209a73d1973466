"""Parquet reads with an explicit schema, and writes that collect observed metrics."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.operators.frames import alias_columns
from starhouse.sources.filesystem import escape_glob

_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"
_PARTITIONED_WRITE_CONF = {
    # Let a task write to several partitions at once instead of first sorting all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Without that sort, whole-stage codegen produces a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()
_applied_conf_keys: dict[SparkSession, list[str]] = {}


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read ``paths``. If there are none, return a DataFrame that the optimizer knows is empty."""
    if not paths:
        return (
            spark.range(0)
            .select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def write_parquet(
    rows: DataFrame, output_dir: str, partition_by: str | None = None, **metrics: Column
) -> dict[str, Any]:
    """Write to a new directory and return the observed ``metrics`` plus the row count as 'rows'."""
    observation = Observation()
    observed = rows.observe(observation, *alias_columns(rows=F.count("*"), **metrics))
    codec = rows.sparkSession.conf.get(_CODEC_CONF_KEY, None) or "zstd"
    with _partitioned_write_conf(rows.sparkSession) if partition_by else nullcontext():
        observed.write.parquet(output_dir, "errorifexists", partition_by, codec)
    return observation.get


@contextmanager
def _partitioned_write_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_PARTITIONED_WRITE_CONF``, which Spark only supports at session level.

    Values set by the user take precedence. The keys set here are unset when the session's last
    concurrent write finishes.
    """
    with _lock:
        if not _running_writes[spark]:
            _applied_conf_keys[spark] = [
                k for k in _PARTITIONED_WRITE_CONF if spark.conf.get(k, None) is None
            ]
            for key in _applied_conf_keys[spark]:
                spark.conf.set(key, _PARTITIONED_WRITE_CONF[key])
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                for key in _applied_conf_keys.pop(spark):
                    spark.conf.unset(key)
