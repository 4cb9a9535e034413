"""Crash-safe tables backed by plain files.

Every write goes to a hidden temporary folder, which a single rename publishes as a numbered folder. Writes are
therefore atomic, and a micro-batch replayed after a crash is a no-op if its folder already exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import StructType

from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import semi_join
from menagerie.sources.folders import TempFolder, Folder
from menagerie.sources.formats import PARQUET, FileFormat


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = (
        lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).filter(lit(False))


class AppendTable:
    """An append-only table with one ``batch_id=N`` folder per non-empty batch."""

    def __init__(self, folder: Folder, schema: str, file_format: FileFormat = PARQUET):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._format = file_format

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the batch IDs strictly between the bounds, in ascending order."""
        return [
            batch_id
            for batch_id in self.folder.numbers("batch_id")
            if (after is None or batch_id > after)
            and (before is None or batch_id < before)
        ]

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return self.folder.next_number("batch_id")

    def has_batch(self, batch_id: int) -> bool:
        return self._batch_folder(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is empty or has already been written."""
        if self.has_batch(batch_id):
            return
        with self.folder.draft() as temp_folder:
            self._format.write(df.select(*self.columns), temp_folder.path)
            # Spark writes a single file for an empty result, so only single-file output needs an emptiness check.
            if len(temp_folder.names()) > 1 or not self._read(temp_folder).isEmpty():
                temp_folder.publish(f"batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self.read_with_batch_id(before=before).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by one batch."""
        folder = self._batch_folder(batch_id)
        return (
            self._read(folder)
            if folder.exists()
            else create_empty_df(folder.spark, self.schema)
        )

    def read_with_batch_id(
        self, after: int | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the batches strictly between the bounds, including the ``batch_id`` column."""
        schema = f"{self.schema}, batch_id bigint"
        batch_ids = self.batches(after, before)
        if not batch_ids:
            return create_empty_df(self.folder.spark, schema)
        # Pass explicit paths for the few recent batches to avoid listing the files of all older ones.
        paths = (
            self.folder.path
            if after is None
            else [self._batch_folder(batch_id).path for batch_id in batch_ids]
        )
        df = self._format.read(
            self.folder.spark, paths, schema, basePath=self.folder.path
        )
        return df.filter(col("batch_id").between(batch_ids[0], batch_ids[-1]))

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"

    def _read(self, folder: Folder) -> DataFrame:
        return self._format.read(folder.spark, folder.path, self.schema)


class OutputTable:
    """An output table for downstream systems. Its ``current`` subfolder contains only the latest write."""

    def __init__(self, folder: Folder, schema: str, file_format: FileFormat = PARQUET):
        self.folder = folder
        self.schema = schema
        self.path = (folder / "current").path
        self._format = file_format

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, swapping in the new data only after it is fully written."""
        with self.folder.draft() as temp_folder:
            self._format.write(
                df.select(*StructType.fromDDL(self.schema).names), temp_folder.path
            )
            temp_folder.swap_in("current")

    def read(self) -> DataFrame:
        return self._format.read(self.folder.spark, self.path, self.schema)


class SnapshotTable:
    """A job-internal table stored as full snapshots. The highest ``version=N`` folder is the current one.

    A writer retains its most recent versions for in-flight readers and deletes the older ones it wrote. It never
    deletes versions written by earlier runs.
    """

    KEPT_VERSIONS = 3

    def __init__(self, folder: Folder, schema: str, file_format: FileFormat = PARQUET):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._format = file_format
        self._written: list[TempFolder] = []

    def version(self, before: int | None = None) -> int:
        """Return the latest version (earlier than ``before``, if given), or -1 if there is none."""
        versions = self.folder.numbers("version")
        return max(
            (version for version in versions if before is None or version < before),
            default=-1,
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a new snapshot. Streams pass their batch ID as ``version`` to make replays idempotent."""
        version = self.version() + 1 if version is None else version
        if self._version_folder(version).exists():
            return
        with self.folder.draft() as temp_folder:
            self._format.write(df.select(*self.columns), temp_folder.path)
            temp_folder.publish(f"version={version}")
        self._written.append(temp_folder)
        while len(self._written) > self.KEPT_VERSIONS:
            self._written.pop(0).remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one earlier than version ``before``."""
        version = self.version(before)
        if version < 0:
            return create_empty_df(self.folder.spark, self.schema)
        return self._format.read(
            self.folder.spark, self._version_folder(version).path, self.schema
        )

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads merge the changes into the latest snapshot. For each key, the row with the highest ``newest_by`` values is
    kept, with ties broken by the latest batch. After ``compact_after`` batches, the result is compacted into a new
    snapshot, so read cost scales with table size rather than history. Changes are stored under the version of the
    snapshot they follow, so changes to earlier snapshots are never listed.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_after: int = 24,
    ):
        self._snapshot = SnapshotTable(folder / "snapshot", schema)
        self._changes = folder / "changes"
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._compact_after = compact_after

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete the keys in ``replacing`` that are not in ``df``."""
        changes_df = df.withColumn("is_deleted", lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(
                *self._key, *self._newest_by, lit(True).alias("is_deleted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        change_log = self._changes_after(self._snapshot.version(batch_id))
        change_log.append(changes_df, batch_id)
        if len(change_log.batches()) >= self._compact_after:
            self._snapshot.replace(self.read(before=batch_id + 1), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        return self._merged(before, lambda df: df)

    def matching(
        self, keys_df: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but semi-joined to ``keys_df`` on ``join_keys``, which must be immutable for each table key.

        Unmatched rows are dropped during the scan, before the shuffle that merges the changes.
        """
        return self._merged(before, lambda df: semi_join(df, keys_df, join_keys))

    def groups_touched_by(self, batch_id: int, group_cols: Sequence[str]) -> DataFrame:
        """Return all rows of the groups modified by a batch, as of the end of that batch."""
        version = self._snapshot.version(batch_id)
        change_log = self._changes_after(version)
        if version < 0 and not change_log.batches(before=batch_id):
            return self.read(before=batch_id + 1)
        return self.matching(
            change_log.read_batch(batch_id), group_cols, before=batch_id + 1
        )

    def _changes_after(self, version: int) -> AppendTable:
        return AppendTable(
            self._changes / f"after={version}",
            f"{self._snapshot.schema}, is_deleted boolean",
        )

    def _merged(
        self, before: int | None, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        version = self._snapshot.version(before)
        change_log = self._changes_after(version)
        pending_batches = change_log.batches(before=before)
        if not pending_batches:
            return prefilter(self._snapshot.read(before))
        df = change_log.read_with_batch_id(version, before)
        if version >= 0:
            change_metadata = {"is_deleted": lit(False), "batch_id": lit(version)}
            df = df.unionByName(
                self._snapshot.read(before).withColumns(change_metadata)
            )
        df = prefilter(df)
        if version >= 0 or len(pending_batches) > 1:
            order = [*map(desc, self._newest_by), desc("batch_id"), asc("is_deleted")]
            df = first_per_group(df, self._key, order)
        return df.filter(~col("is_deleted")).select(*self._snapshot.columns)
