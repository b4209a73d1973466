"""A directory of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses the old
rows. Every write therefore goes to a new directory under ``data/``, and a versioned JSON manifest
under ``commits/`` lists the directories that make up each table. Readers use the latest version.
Nothing is ever deleted, so a DataFrame remains a snapshot of the version it was read from.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.operators.frames import cast_to_schema
from starhouse.sources.filesystem import FileSystem
from starhouse.sources.parquet import read_parquet, write_parquet


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since this store was opened."""


class Part(NamedTuple):
    """A reference to some of a table's Parquet data; ``rows`` is None if the count is unknown.

    In a partitioned table, a part holds all rows for one partition ``key``, such as a month.
    """

    path: str
    rows: int | None = None
    key: str | None = None


class Store:
    """The last committed snapshot of the tables under ``path``, plus any uncommitted changes.

    A declared table that was never written reads as empty. ``notes`` holds small JSON metadata that
    is committed with the tables, such as a stream's progress. A store has one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.schemas = schemas
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self.version = self._last_version()
        self.notes: dict[str, Any] = {}
        self._parts: dict[str, list[Part]] = {table: [] for table in schemas}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_file(self.version))
            )
            self.notes = manifest["notes"]
            for table, parts in manifest["tables"].items():
                self._parts[table] = [Part(*part) for part in parts]

    def reopen(self) -> "Store":
        """Return a new store at the latest committed version, without uncommitted changes."""
        return Store(self.spark, self.path, self.schemas)

    def read(self, table: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read a whole table, or only the given parts."""
        paths = [
            self._locate(part)
            for part in (self._parts[table] if parts is None else parts)
        ]
        return read_parquet(self.spark, paths, self.schemas[table])

    def row_count(self, table: str) -> int:
        """Return the row count, avoiding a scan if every part was counted at write time."""
        counts = [part.rows for part in self._parts[table]]
        return self.read(table).count() if None in counts else sum(counts)

    def replace(self, table: str, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite the table with ``df``. Return the row count as 'rows', plus ``metrics``."""
        return self._write(table, df, [], metrics)

    def append(self, table: str, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``df`` to the table. Return the appended count as 'rows', plus ``metrics``."""
        return self._write(table, df, self._parts[table], metrics)

    def is_divided(self, table: str) -> bool:
        """Return whether every part has a partition key, allowing per-partition overwrites."""
        return all(part.key is not None for part in self._parts[table])

    def read_keys(self, table: str, keys: Collection[str]) -> DataFrame:
        """Read the partitions with the given keys, plus any unpartitioned parts."""
        return self.read(table, self._holding(table, keys))

    def replace_keys(
        self,
        table: str,
        keys: Collection[str],
        df: DataFrame,
        key_col: Column,
        gather: bool = True,
    ) -> None:
        """Replace the parts selected by :meth:`read_keys` with ``df``, partitioned by ``key_col``.

        Partition values must be valid in a directory name. Disabling ``gather`` skips the shuffle,
        so each task writes one file per key it holds, which suits many rows with few keys.
        """
        folder = self._new_folder(table)
        keyed_df = cast_to_schema(df, self.schemas[table]).withColumn("split", key_col)
        if gather:
            keyed_df = keyed_df.hint("rebalance", "split")
        write_parquet(keyed_df, f"{self.path}/{folder}", "split")
        names = sorted(
            entry.name for entry in self._files.entries(f"{self.path}/{folder}")
        )
        written = [
            Part(f"{folder}/{name}", key=name.removeprefix("split=")) for name in names
        ]
        replaced = set(self._holding(table, keys))
        self._parts[table] = [
            part for part in self._parts[table] if part not in replaced
        ] + written

    def start_from(self, table: str, path: str) -> None:
        """Make the table a shallow clone of existing Parquet data, which is never modified."""
        self._parts[table] = [Part(FileSystem(self.spark, path).qualified(path))]

    def write_split(
        self, prefix: str, df: DataFrame, condition: Column
    ) -> tuple[list[Part], list[Part]]:
        """Write ``df`` in a single pass, partitioned by whether each row matches ``condition``.

        Return the matching and non-matching parts, which belong to no table until they are passed
        to :meth:`set_parts`.
        """
        folder = self._new_folder(prefix)
        flagged_df = df.withColumn("split", F.when(condition, "yes").otherwise("no"))
        stats = write_parquet(
            flagged_df,
            f"{self.path}/{folder}",
            "split",
            yes=F.count_if(F.col("split") == "yes"),
        )
        matched_count = stats["yes"]
        unmatched_count = stats["rows"] - stats["yes"]
        return (
            [Part(f"{folder}/split=yes", matched_count)] if matched_count else [],
            [Part(f"{folder}/split=no", unmatched_count)] if unmatched_count else [],
        )

    def parts(self, table: str) -> list[Part]:
        """Return the table's parts, oldest first."""
        return list(self._parts[table])

    def set_parts(self, table: str, parts: Sequence[Part]) -> None:
        """Point the table at already written parts. An empty sequence truncates the table."""
        self._parts[table] = list(parts)

    def compact(self, max_parts: int = 64) -> None:
        """Merge the smaller half of a table's unpartitioned parts if they exceed ``max_parts``."""
        for table in self.schemas:
            parts = self._holding(table, ())
            if len(parts) > max_parts:
                smallest = sorted(parts, key=lambda part: part.rows or math.inf)[
                    : len(parts) // 2
                ]
                retained = [part for part in self._parts[table] if part not in smallest]
                self._write(table, self.read(table, smallest), retained, {})

    def commit(self) -> None:
        """Atomically publish all pending changes to readers."""
        manifest_json = json.dumps(
            {"tables": self._parts, "notes": self.notes}, indent=1
        )
        try:
            self._files.create_text(self._commit_file(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} was changed by another writer"
            ) from error
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or abandoned writes, for a retention job to expire."""
        data_dir = f"{self.path}/data"
        if not self._files.exists(data_dir):
            return []
        parts = (part for table_parts in self._parts.values() for part in table_parts)
        referenced_dirs = {self._locate(part).partition("/split=")[0] for part in parts}
        return sorted(
            {entry.path for entry in self._files.entries(data_dir)} - referenced_dirs
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained: Sequence[Part],
        metrics: Mapping[str, Column],
    ) -> dict[str, Any]:
        folder = self._new_folder(table)
        conformed_df = cast_to_schema(df, self.schemas[table])
        stats = write_parquet(conformed_df, f"{self.path}/{folder}", **metrics)
        self._parts[table] = (
            [*retained, Part(folder, stats["rows"])] if stats["rows"] else [*retained]
        )
        return stats

    def _holding(self, table: str, keys: Collection[str]) -> list[Part]:
        return [
            part for part in self._parts[table] if part.key is None or part.key in keys
        ]

    def _locate(self, part: Part) -> str:
        return (
            f"{self.path}/{part.path}" if part.path.startswith("data/") else part.path
        )

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    @staticmethod
    def _new_folder(prefix: str) -> str:
        return f"data/{prefix}-{uuid.uuid4().hex}"
