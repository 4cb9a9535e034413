"""Archive loaded files from the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, raise_error, when

from menagerie.datasets import CREATURES_STATS
from menagerie.sources.files import move_files, check_files_exist
from menagerie.sources.inputs import stream_table
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.ingest import Loader
from menagerie.streaming.runner import run_available_now


def stream_landing_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming stat files and archive each once its rows are staged. Other files stay in the landing area."""
    loader = Loader(resolve_workspace(spark, "retention", work_dir), [CREATURES_STATS])

    def load_then_archive(uploads: DataFrame, batch_id: int) -> None:
        loader.land_and_load(uploads, batch_id)
        archive_loaded_files(loader, batch_id)

    run_available_now(
        stream_table(spark, data_dir, "landing_files"),
        load_then_archive,
        loader.work,
        "ingest",
    )
    return get_file_locations(loader)


def archive_loaded_files(loader: Loader, batch_id: int) -> None:
    """Move a batch's loaded files from ``landing`` to the same relative path under ``archive``.

    The load history is written after the staged rows, and only files it marks as loaded are moved, so no file is
    archived before its rows are persisted.
    """
    loaded = loader.history.read_batch(batch_id).filter(col("state") == "loaded")
    files = _with_landing_and_archive_paths(
        loader.landing.index.read_batch(batch_id)
    ).join(loaded, "file_id", "left_semi")
    archive_log = AppendTable(
        loader.work / "archive_log", "file_id bigint, archive string"
    )
    archive_log.append(move_files(loader.work, files, "landing", "archive"), batch_id)


def get_file_locations(loader: Loader) -> DataFrame:
    """Return each file's actual location and staged row count. Fails if a file is missing or in both locations."""
    files = check_files_exist(
        loader.work,
        _with_landing_and_archive_paths(loader.landing.index.read()),
        "landing",
        "is_landed",
    )
    files = check_files_exist(loader.work, files, "archive", "is_archived")
    location_error = raise_error(
        format_string("file %d is not in exactly one place", "file_id")
    )
    location = (
        when(col("is_landed") == col("is_archived"), location_error)
        .when(col("is_archived"), "archive")
        .otherwise("landing")
    )
    return files.join(loader.history.read(), "file_id").select(
        "file_id", location.alias("location"), "staged_rows"
    )


def _with_landing_and_archive_paths(file_index: DataFrame) -> DataFrame:
    path_columns = (
        concat(lit(f"{area}/"), "location").alias(area)
        for area in ("landing", "archive")
    )
    return file_index.select("file_id", *path_columns)
