"""Incremental ingestion from a drop folder where upstream systems overwrite the same file names on every load."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_micros,
    url_decode,
    when,
    xxhash64,
)

from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.plans.landing.cleanup import is_due_for_cleanup
from menagerie.sources.files import list_files, move_files, read_lines, remove_files
from menagerie.sources.folders import TempFolder, Folder
from menagerie.sources.formats import PARQUET
from menagerie.sources.landing import ARRIVAL_SCHEMA, is_dataset_file
from menagerie.sources.lines import CODECS, add_line_numbers, scan_files
from menagerie.sources.tables import AppendTable, UpsertTable
from menagerie.sources.workspace import materialize
from menagerie.streaming.ingest import Loader

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = f"{ARRIVAL_SCHEMA}, location string, visit bigint, overwrote boolean"
_LINES_SCHEMA = "file_id bigint, line_number bigint, line string, dataset string"
_CODEC_EXTENSION = rf"(?:{'|'.join(map(re.escape, CODECS))})\z"

# Files above this size are split across tasks. Smaller files are read whole, with roughly this many bytes per task.
LARGE_FILE_BYTES = 32 * 2**20


class DropFolder:
    """Loads each version of each ``<root>/<catalog>/<path>`` file once, identified by modification time and size.

    Spark's streaming file source never rereads a path, so each poll (a *visit*) lists the folder on the executors and
    compares it with the last seen versions. The lines it reads are checkpointed, so an interrupted visit can resume
    even if its files have since been overwritten. A compressed file's logical path excludes the codec extension.

    File listings grow with the folder, so they stay on the executors and use shuffle joins, never broadcast joins.

    The ``then`` callback receives the visit ID once the visit's rows are staged, and is called again if interrupted.
    """

    def __init__(
        self,
        root: Folder,
        loader: Loader,
        then: Callable[[int], None] = lambda visit_id: None,
    ):
        self.root = Folder(root.spark, root.qualified())
        self.loader = loader
        self._versions = AppendTable(loader.work / "file_versions", _VERSIONS_SCHEMA)
        self._last_seen = UpsertTable(
            loader.work / "last_seen", _VERSIONS_SCHEMA, key=["location"]
        )
        self._visits = loader.work / "visits"
        self._then = then

    def completed_visits(self) -> int:
        return self._versions.next_batch()

    def visit(self) -> None:
        """Poll the folder and load new or overwritten files. No visit is recorded if there are none."""
        visit_id = self._visits.next_number("visit")
        if self.completed_visits() < visit_id:
            self._load(visit_id - 1)
        with self._visits.draft() as checkpoint, self._visits.draft() as scratch_dir:
            new_files = materialize(self._new_versions(visit_id), scratch_dir)
            if new_files.isEmpty():
                return
            PARQUET.write(
                self._read_lines(new_files, scratch_dir),
                (checkpoint / "lines").path,
                partition_by="dataset",
            )
            # Defer files that changed during the read to the next visit.
            stable_files = new_files.join(
                self._listing().hint("merge"), "file_id", "left_semi"
            )
            PARQUET.write(
                stable_files.select(*self._versions.columns),
                (checkpoint / "files").path,
            )
            checkpoint.publish(f"visit={visit_id}")
        self._load(visit_id)

    def history(self) -> DataFrame:
        """Return every discovered file version with its location, visit ID, ``overwrote`` flag and load outcome."""
        outcomes = self.loader.history.read_with_batch_id().withColumnRenamed(
            "batch_id", "visit"
        )
        return self._versions.read().join(
            outcomes.drop("catalog", "path").hint("merge"), ["file_id", "visit"]
        )

    def archive(self) -> None:
        """Move the processed top-level CSV files in each catalog's folder to ``<root>/_archive/<visit>``."""
        to_archive = self._due().withColumn(
            "archived", format_string("_archive/%d/%s", "visit", "location")
        )
        self._log_cleared(move_files(self.root, to_archive, "location", "archived"))

    def delete(self, temp_root: TempFolder) -> None:
        """Delete the processed top-level CSV files. Only supported for a drop folder created by this run."""
        self._log_cleared(remove_files(temp_root, self._due()))

    def _listing(self) -> DataFrame:
        files = list_files(self.root).withColumn(
            "catalog", substring_index("location", "/", 1)
        )
        return files.select(
            xxhash64("location", "modified_nanos", "size_bytes").alias("file_id"),
            "catalog",
            _path_within_catalog(col("location")).alias("path"),
            timestamp_micros(call_function("div", "modified_nanos", lit(1000))).alias(
                "landed_at"
            ),
            "location",
            "size_bytes",
        )

    def _new_versions(self, visit_id: int) -> DataFrame:
        last_seen = self._last_seen.read().select(
            "location", col("file_id").alias("last_id")
        )
        files = self._listing().join(last_seen.hint("merge"), "location", "left")
        new_files = files.filter(~col("file_id").eqNullSafe(col("last_id")))
        return new_files.withColumns(
            {"visit": lit(visit_id).cast("bigint"), "overwrote": isnotnull("last_id")}
        )

    def _read_lines(self, new_files: DataFrame, scratch_dir: Folder) -> DataFrame:
        """Read the lines of the new file versions without opening any other files."""
        size = col("size_bytes")
        data_files = new_files.filter(
            is_dataset_file("path", self.loader.datasets) & (size > 0)
        )
        is_large = size > LARGE_FILE_BYTES
        large_count, small_bytes = data_files.agg(
            count_if(is_large), F.sum(when(~is_large, size))
        ).first()

        num_partitions = max(
            self.root.spark.sparkContext.defaultParallelism,
            (small_bytes or 0) // LARGE_FILE_BYTES,
        )
        dataset = substring_index("path", ".", 1).alias("dataset")
        small_files = (
            data_files.filter(~is_large)
            .select("file_id", "location", dataset)
            .repartition(num_partitions, "file_id")
        )
        lines = read_lines(self.root, small_files)
        return (
            union_by_name(
                [lines, self._scan_lines(data_files.filter(is_large), scratch_dir)]
            )
            if large_count
            else lines
        )

    def _scan_lines(self, files: DataFrame, scratch_dir: Folder) -> DataFrame:
        """Read large files with Spark's text source, which can split them but needs their paths on the driver."""
        text = scan_files(
            self.root, (file.location for file in files.select("location").collect())
        )
        depth = len([segment for segment in self.root.path.split("/") if segment])
        decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        location = split(decoded_path, "/+", depth + 1)[depth]
        dataset = substring_index("_metadata.file_name", ".", 1).alias("dataset")
        lines = add_line_numbers(text, xxhash64(location), dataset, scratch=scratch_dir)
        file_id_lookup = files.select(xxhash64("location").alias("place"), "file_id")
        return join_lookup(
            lines.withColumnRenamed("file_id", "place"), file_id_lookup, ["place"]
        ).drop("place")

    def _load(self, visit_id: int) -> None:
        spark = self.root.spark
        checkpoint = self._visits / f"visit={visit_id}"
        files = PARQUET.read(spark, (checkpoint / "files").path, _VERSIONS_SCHEMA)
        lines = join_lookup(
            PARQUET.read(spark, (checkpoint / "lines").path, _LINES_SCHEMA),
            files.hint("shuffle_hash"),
            ["file_id"],
        )
        self.loader.load(files, lines, visit_id)
        self._then(visit_id)
        self._last_seen.upsert(files, visit_id)
        self._versions.append(files, visit_id)
        total, overwritten = files.agg(count("*"), count_if("overwrote")).first()
        log.info(
            "visit %d found %d new files, %d of them at overwritten paths",
            visit_id,
            total,
            overwritten,
        )

    def _due(self) -> DataFrame:
        files = self._listing().filter(is_due_for_cleanup("path"))
        return materialize(
            files.join(
                self._last_seen.read().select("file_id", "visit").hint("merge"),
                "file_id",
            )
        )

    def _log_cleared(self, files: DataFrame) -> None:
        cleanup_log = AppendTable(
            self.loader.work / "cleared_files", "file_id bigint, location string"
        )
        cleanup_log.append(files, cleanup_log.next_batch())


def _path_within_catalog(location: Column) -> Column:
    return regexp_replace(split(location, "/", 2)[1], _CODEC_EXTENSION, "")
