"""Cleanup of CSV files in the landing folders."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    right,
    substring_index,
    when,
)

from menagerie.operators.ranking import first_per_group
from menagerie.sources.files import check_files_exist, remove_files, write_files
from menagerie.sources.folders import TempFolder
from menagerie.sources.inputs import read_table
from menagerie.sources.tables import SnapshotTable
from menagerie.sources.workspace import materialize, resolve_workspace

log = logging.getLogger(__name__)


def landing_cleanup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete the top-level CSV files in each catalog's folder and report every file as deleted or retained.

    The job builds and cleans its own copy of the landing area, containing the latest upload for each path. The source
    uploads are never modified. The remaining files are published as ``landing=N``.
    """
    workspace = resolve_workspace(spark, "landing_cleanup", work_dir)
    report = SnapshotTable(
        workspace / "cleanup_report",
        "catalog string, path string, file_id bigint, size_bytes bigint, deleted boolean, location string",
    )
    with workspace.draft() as temp_dir:
        files = materialize(
            _write_latest_uploads(
                temp_dir, read_table(spark, data_dir, "landing_files")
            )
        )
        removed = remove_files(
            temp_dir, files.filter(is_due_for_cleanup("path"))
        ).withColumnRenamed("is_gone", "deleted")
        retained = check_files_exist(
            temp_dir, files.filter(~is_due_for_cleanup("path")), "location", "is_there"
        )
        report.replace(
            removed.unionByName(
                retained.withColumn("deleted", ~col("is_there")).drop("is_there")
            )
        )
        _verify_cleanup(report.read())
        temp_dir.publish(f"landing={workspace.next_number('landing')}")
    return report.read().drop("location")


def is_due_for_cleanup(path_column: str) -> Column:
    """Check whether a path is a top-level ``.csv`` file, regardless of whether it has been loaded."""
    return ~col(path_column).contains("/") & col(path_column).endswith(".csv")


def _write_latest_uploads(temp_dir: TempFolder, uploads: DataFrame) -> DataFrame:
    """Write the latest upload for each path to its catalog's folder, using a filesystem-safe name."""
    temp_dir.create()
    latest = first_per_group(
        uploads, ["catalog", "path"], [desc("landed_at"), desc("file_id")]
    )
    subfolder = when(
        col("path").contains("/"), _sanitize_name(substring_index("path", "/", 1))
    )
    name = format_string(
        "%d-%s", "file_id", _sanitize_name(substring_index("path", "/", -1))
    )
    files = latest.select(
        "catalog",
        "path",
        "file_id",
        coalesce(octet_length("content"), lit(0)).cast("bigint").alias("size_bytes"),
        concat_ws(
            "/",
            _to_folder_name(_sanitize_name(col("catalog"))),
            _to_folder_name(subfolder),
            name,
        ).alias("location"),
        "content",
    )
    return write_files(temp_dir, files)


def _sanitize_name(text: Column) -> Column:
    return right(regexp_replace(text, "[^A-Za-z0-9._-]", "_"), lit(100))


def _to_folder_name(name: Column) -> Column:
    """Prefix a folder name so that it cannot be ``..`` or collide with a file name."""
    return concat(lit("in-"), name)


def _verify_cleanup(report: DataFrame) -> None:
    is_mismatch = col("deleted") != is_due_for_cleanup("path")
    deleted_count, failed_count = report.agg(
        count_if("deleted"), count_if(is_mismatch)
    ).first()
    if failed_count:
        raise OSError(
            f"cleanup failed for {failed_count} files; the cleanup report lists them"
        )
    log.info("cleanup succeeded and deleted %d files", deleted_count)
