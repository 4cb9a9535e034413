"""Incrementally ingest incoming files into staging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    lit,
    when,
)

from menagerie import datasets
from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.functions.numbers import whole_number
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.plans.warehouse.layers import staging_table, with_lineage
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import stream_table
from menagerie.sources.landing import (
    ARRIVAL_SCHEMA,
    LandingArea,
    parse_positional_fields,
    dataset_name_from_path,
    has_invalid_numeric_field,
    is_dataset_file,
)
from menagerie.sources.lines import is_data_line
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import materialize, resolve_workspace
from menagerie.streaming.runner import run_available_now


class Loader:
    """Loads files for the given datasets into their staging tables and records every file in a load history.

    A file with a non-numeric id is rejected entirely and its lines are quarantined. A row's ``modify_date`` is its
    file's landing time rather than the processing time. This keeps two uploads of the same path distinct and ordered,
    even when they are loaded in the same batch.
    """

    def __init__(
        self, workspace: Folder, target_datasets: Sequence[Dataset] = ALL_DATASETS
    ):
        self.work = workspace
        self.datasets = target_datasets
        self.landing = LandingArea(workspace / "landing", target_datasets)
        self.history = AppendTable(
            workspace / "load_history",
            "file_id bigint, catalog string, path string, dataset string, state string, staged_rows bigint, "
            "loaded_at timestamp",
        )

    def staged(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's staged rows with their lineage columns."""
        return staging_table(self.work, dataset).read().drop("file_id")

    def quarantine(self, dataset: Dataset) -> AppendTable:
        """Return the quarantine table holding the numbered lines of the dataset's rejected files."""
        schema = f"{ARRIVAL_SCHEMA}, line_number bigint, line string"
        return AppendTable(self.work / "rejected_files" / dataset.name, schema)

    def land_and_load(self, uploads: DataFrame, batch_id: int) -> None:
        """Write a batch of uploads to the landing folder, then load the files into staging."""
        if not self.history.has_batch(batch_id):
            landed_files = self.landing.receive(uploads, batch_id)
            with self.work.draft() as temp_dir:
                self.load(
                    landed_files, self.landing.lines(batch_id, temp_dir), batch_id
                )

    def load(
        self, landed_files: DataFrame, lines: DataFrame | None, batch_id: int
    ) -> None:
        """Stage a batch of files and record each file's load status.

        ``lines``, if provided, holds the numbered lines along with their file's metadata columns.
        """
        if lines is not None:
            staging_tasks = (
                partial(self._stage, dataset, lines, batch_id)
                for dataset in self.datasets
            )
            run_concurrently(self.work.spark, staging_tasks)
        self.history.append(
            self._outcomes(landed_files.select("file_id", "catalog", "path"), batch_id),
            batch_id,
        )

    def _stage(self, dataset: Dataset, lines: DataFrame, batch_id: int) -> None:
        lines = lines.filter(col("dataset") == dataset.name)
        with self.work.draft() as temp_dir:
            recovered_dfs, write_tasks = [], []
            if dataset.cast_on_load:
                invalid_lines = lines.filter(
                    has_invalid_numeric_field("line", dataset, dataset.cast_on_load)
                    & is_data_line()
                )
                rejected_files = materialize(
                    invalid_lines.select("file_id").distinct(), temp_dir
                )
                rejected_lines, lines = (
                    join_lookup(lines, rejected_files, ["file_id"], how)
                    for how in ("left_semi", "left_anti")
                )
                rejected_lines, recovered_dfs = self._salvage(
                    dataset, rejected_lines, batch_id
                )
                write_tasks.append(
                    partial(self.quarantine(dataset).append, rejected_lines, batch_id)
                )
            rows = union_by_name(
                [
                    parse_positional_fields(lines.filter(is_data_line()), dataset),
                    *recovered_dfs,
                ]
            )
            rows = rows.withColumns(
                {name: whole_number(name) for name in dataset.cast_on_load}
            )
            staged_rows = with_lineage(
                rows, concat_ws("/", "catalog", "path"), col("landed_at")
            )
            write_tasks.append(
                partial(staging_table(self.work, dataset).append, staged_rows, batch_id)
            )
            run_concurrently(self.work.spark, write_tasks)

    def _salvage(
        self, dataset: Dataset, lines: DataFrame, batch_id: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split rejected files into lines to quarantine and recovered rows to stage. Recovers nothing by default."""
        return lines, []

    def _outcomes(self, landed_files: DataFrame, batch_id: int) -> DataFrame:
        """Derive each file's load status from the rows the batch actually wrote."""
        staging_tables = [
            staging_table(self.work, dataset) for dataset in self.datasets
        ]
        quarantine_tables = [
            self.quarantine(dataset)
            for dataset in self.datasets
            if dataset.cast_on_load
        ]
        written_rows = union_by_name(
            table.read_batch(batch_id).select(
                "file_id", lit(table in staging_tables).alias("is_staged")
            )
            for table in staging_tables + quarantine_tables
        )
        file_stats = written_rows.groupBy("file_id").agg(
            count_if("is_staged").alias("staged_rows"),
            bool_or(~col("is_staged")).alias("is_rejected"),
        )
        dataset_name = dataset_name_from_path("path", self.datasets)
        state = (
            when(dataset_name.isNull(), "ignored")
            .when(col("is_rejected"), "rejected")
            .otherwise("loaded")
        )
        statuses = landed_files.join(file_stats, "file_id", "left")
        statuses = statuses.withColumns(
            {"dataset": dataset_name, "state": state, "loaded_at": current_timestamp()}
        )
        return statuses.fillna({"staged_rows": 0})


def landing_auto_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route each incoming file to its staging table, and report it as loaded, rejected or ignored."""
    loader = Loader(resolve_workspace(spark, "ingest", work_dir))
    run_available_now(
        stream_table(spark, data_dir, "landing_files"),
        loader.land_and_load,
        loader.work,
        "ingest",
    )
    return loader.history.read().select("file_id", "dataset", "state", "staged_rows")


def load_resource_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming lists of creatures, types, moves and generations into their four staging tables."""
    loader = _load_datasets(spark, data_dir, datasets.ENTITY_DATASETS, work_dir)
    return union_by_name(
        loader.staged(ds).select(lit(ds.name).alias("dataset"), "*")
        for ds in loader.datasets
    )


def load_creatures_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming stat files into staging. ``power`` remains a string until it is promoted to core."""
    return _load_dataset(spark, data_dir, datasets.CREATURES_STATS, work_dir)


def load_creatures_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming creature-type files into staging."""
    return _load_dataset(spark, data_dir, datasets.CREATURES_TYPES, work_dir)


def load_creatures_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming creature-move files into staging."""
    return _load_dataset(spark, data_dir, datasets.CREATURES_MOVES, work_dir)


def load_generations_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming generation-species files into staging, rejecting files with a non-numeric species id."""
    return _load_dataset(spark, data_dir, datasets.GENERATIONS_SPECIES, work_dir)


def load_creatures_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the arriving creature-species files into staging, rejecting any with a species id that is no number."""
    return _load_dataset(spark, data_dir, datasets.CREATURES_SPECIES, work_dir)


def _load_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, work_dir: str | None
) -> DataFrame:
    return _load_datasets(spark, data_dir, [dataset], work_dir).staged(dataset)


def _load_datasets(
    spark: SparkSession,
    data_dir: str,
    target_datasets: Sequence[Dataset],
    work_dir: str | None,
) -> Loader:
    loader = Loader(resolve_workspace(spark, "ingest", work_dir), target_datasets)
    uploads = stream_table(spark, data_dir, "landing_files").filter(
        is_dataset_file("path", target_datasets)
    )
    run_available_now(uploads, loader.land_and_load, loader.work, "ingest")
    return loader
