"""File-based partitioned tables for frequent jobs. Each batch accesses only the partitions it affects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from menagerie.functions.numbers import floor_div
from menagerie.functions.times import utc_date
from menagerie.operators.sets import join_lookup, semi_join, unseen
from menagerie.sources.folders import Folder
from menagerie.sources.formats import PARQUET, FileFormat
from menagerie.sources.tables import create_empty_df
from menagerie.sources.workspace import materialize

RUNS_PER_PARTITION = 1024
KEY_BUCKETS = 32

_PARTITION_COLUMN = "part"


class PartitionedTable:
    """A table with one ``part=<value>`` folder per value of ``partition_expr``, a date or an integer.

    Any reader of the folder sees each current row once. Files are sorted by ``sorted_by``, if given, to enable data
    skipping within a partition. Writes become visible file by file, so to recover from an interruption a job must
    either append only ``unseen`` rows or use ``replace_groups``; both are idempotent.
    """

    # Compact a partition when its file count exceeds MOST_SMALL_FILES and its mean file size is below SMALL_FILE_BYTES.
    MOST_SMALL_FILES = 48
    SMALL_FILE_BYTES = 8 << 20

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_expr: Column,
        sorted_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._partition = partition_expr.cast("string").alias(_PARTITION_COLUMN)
        self._sorted_by = sorted_by
        self._format = file_format

    @classmethod
    def by_day(
        cls, folder: Folder, schema: str, timestamp_col: str
    ) -> PartitionedTable:
        return cls(folder, schema, utc_date(timestamp_col), timestamp_col)

    @classmethod
    def by_run(
        cls, folder: Folder, schema: str, file_format: FileFormat = PARQUET
    ) -> PartitionedTable:
        """Partition by ``run_id`` range, which keeps the file count proportional to the data size."""
        return cls(
            folder,
            schema,
            floor_div(col("run_id"), RUNS_PER_PARTITION),
            "run_id",
            file_format,
        )

    @classmethod
    def by_key(cls, folder: Folder, schema: str, key: str) -> PartitionedTable:
        return cls(folder, schema, pmod(xxhash64(key), lit(KEY_BUCKETS)), key)

    def read(self) -> DataFrame:
        return self._read([self.folder.path] if self._partitions() else [])

    def near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions and sort column range covered by ``df``."""
        bounds_by_path = self._touched_by(df)
        pruned_df = self._read(list(bounds_by_path))
        if not bounds_by_path or not self._sorted_by:
            return pruned_df
        lower_bounds, upper_bounds = zip(*bounds_by_path.values())
        return pruned_df.filter(
            col(self._sorted_by).between(min(lower_bounds), max(upper_bounds))
        )

    def lines_near(self, df: DataFrame) -> DataFrame:
        """Read each raw ``line`` in the partitions covered by ``df``. Requires a text-based file format."""
        return self.folder.spark.read.schema("line string").text(
            list(self._touched_by(df)), lineSep="\n"
        )

    def matching(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``. The key must determine the partition."""
        return semi_join(self.near(keys_df), keys_df, key)

    def unseen(
        self, df: DataFrame, scratch: Folder, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows whose key (default: all columns) is not in the table, materialized in ``scratch`` for reuse."""
        df = materialize(df, scratch)
        return (
            materialize(unseen(df, self.near(df), key or self.columns), scratch)
            if self._partitions()
            else df
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, replacing=[])

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows of the groups in ``groups_df`` with ``df``.

        The group columns must determine the partition. Only partitions that already contain these groups are rewritten.
        """
        stale_partitions = []
        if self._partitions():
            partitions_df = (
                self.matching(groups_df, groups_df.columns)
                .select(self._partition)
                .distinct()
            )
            stale_partitions = [
                f"{_PARTITION_COLUMN}={value}" for (value,) in partitions_df.collect()
            ]
        if stale_partitions:
            existing_df = self._read(
                [(self.folder / name).path for name in stale_partitions]
            )
            df = df.select(*self.columns).union(
                join_lookup(existing_df, groups_df, groups_df.columns, "left_anti")
            )
        self._write(df, replacing=stale_partitions)

    def _partitions(self) -> set[str]:
        self.folder.undo_broken_swaps()
        return set(self.folder.names())

    def _touched_by(self, df: DataFrame) -> dict[str, tuple]:
        """Map the path of each existing partition covered by ``df`` to the min and max sort value of ``df`` in it."""
        existing = self._partitions()
        if not existing:
            return {}
        sort_col = self._sorted_by or lit(0)
        # Arrow preserves timestamp time zones, so the bounds do not depend on the driver's local time zone.
        stats = (
            df.groupBy(self._partition)
            .agg(F.min(sort_col), F.max(sort_col))
            .toArrow()
            .to_pydict()
            .values()
        )
        bounds_by_partition = {
            f"{_PARTITION_COLUMN}={value}": (low, high)
            for value, low, high in zip(*stats)
        }
        return {
            (self.folder / name).path: bounds
            for name, bounds in bounds_by_partition.items()
            if name in existing
        }

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self._format.read(
            self.folder.spark, paths, self.schema, recursiveFileLookup="true"
        )

    def _write(self, df: DataFrame, replacing: Sequence[str]) -> None:
        """Append rows to their partitions, overwriting the partitions listed in ``replacing``."""
        df = df.select(*self.columns, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        existing = self._partitions()
        with self.folder.draft() as temp_folder:
            self._format.write(
                df.sortWithinPartitions(
                    _PARTITION_COLUMN, self._sorted_by or _PARTITION_COLUMN
                ),
                temp_folder.path,
                _PARTITION_COLUMN,
            )
            for name in replacing:
                temp_folder.part(name).create()
            written = temp_folder.names()
            for name in written:
                if name not in existing:
                    temp_folder.part(name).publish(name)
                elif name in replacing:
                    temp_folder.part(name).swap_in(name)
                else:
                    temp_folder.part(name).add_to(name)
        if fragmented := [
            name
            for name in written
            if name in existing - set(replacing) and self._is_fragmented(name)
        ]:
            self._write(
                self._read([(self.folder / name).path for name in fragmented]),
                replacing=fragmented,
            )

    def _is_fragmented(self, name: str) -> bool:
        partition = self.folder / name
        num_files = len(partition.names())
        return (
            num_files > self.MOST_SMALL_FILES
            and partition.size() < num_files * self.SMALL_FILE_BYTES
        )
