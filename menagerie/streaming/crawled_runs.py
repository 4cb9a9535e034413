"""Incrementally load crawl runs from API responses into core, reprocessing a run when new responses arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    input_file_name,
    lit,
    substring_index,
    when,
)

from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.functions.numbers import whole_number
from menagerie.operators.sets import join_lookup, semi_join, union_by_name
from menagerie.plans.extraction.chains import FAILURE_SCHEMA, Extraction
from menagerie.plans.extraction.documents import read_attempts
from menagerie.plans.extraction.extractors import extracted_file_schema
from menagerie.plans.extraction.full_load import LandedRuns
from menagerie.plans.marts.definitions import CoreReader
from menagerie.plans.warehouse.core import build_core_rows, rejected_rows
from menagerie.plans.warehouse.deployment import Warehouse
from menagerie.plans.warehouse.layers import core_table, staging_table, with_lineage
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.formats import HEADED_CSV
from menagerie.sources.inputs import read_table, stream_table
from menagerie.sources.landing import parse_positional_fields, has_invalid_numeric_field
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.workspace import materialize, resolve_workspace
from menagerie.streaming.runner import run_available_now

RUN_KEY = ["run_id"]

# An id extracted from a URL must contain only digits.
_URL_ID_PATTERN = r"\A[0-9]{1,15}\z"


def data_load_to_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land each run's datasets as CSV, load them into the warehouse, and return row counts per layer.

    The marts are exposed as views in ``data_marts``. Pass the ``work_dir`` of ``warehouse_deploy`` to load into that
    warehouse; otherwise one is deployed. A run's dataset is ``not_landed``, ``rejected`` (invalid id), or ``loaded``.
    """
    warehouse = Warehouse.attach(resolve_workspace(spark, "warehouse", work_dir))
    landed_runs = LandedRuns(warehouse.folder / "landed")
    loaders = [RunLayers(warehouse.folder, dataset) for dataset in ALL_DATASETS]

    def load_extraction(extraction: Extraction, temp_dir: Folder) -> None:
        landed_runs.publish(extraction, temp_dir)
        tasks = (
            partial(
                loader.load_lines, extraction.run_ids, landed_runs.files(loader.dataset)
            )
            for loader in loaders
        )
        run_concurrently(spark, tasks)

    process_updated_runs(data_dir, ALL_DATASETS, warehouse.folder, load_extraction)
    warehouse.refresh()
    counts = union_by_name(
        run_concurrently(spark, (loader.traces for loader in loaders))
    ).groupBy("run_id", "dataset")
    counts = counts.agg(
        *(count_if(col("layer") == layer).alias(layer) for layer in RunLayers.TRACED)
    )
    state = (
        when(col("state") != "landed", "not_landed")
        .when(col("bad_ids") > 0, "rejected")
        .otherwise("loaded")
    )
    report = (
        landed_runs.report.read()
        .join(counts, ["run_id", "dataset"], "left")
        .withColumn("state", state)
    )
    return report.select(
        "run_id", "dataset", "state", "staged_rows", "core_rows"
    ).fillna(0)


def load_runs_to_core(
    data_dir: str, datasets: Sequence[Dataset], workspace: Folder
) -> CoreReader:
    """Update the core tables of the given datasets. A failed request or invalid id drops only the affected rows."""
    failed_urls = PartitionedTable.by_run(workspace / "failed_urls", FAILURE_SCHEMA)
    loaders = {dataset: RunLayers(workspace, dataset) for dataset in datasets}

    def land_and_load(dataset: Dataset, extraction: Extraction) -> None:
        files = PartitionedTable.by_run(
            workspace / "landing" / dataset.name,
            extracted_file_schema(dataset),
            HEADED_CSV,
        )
        files.replace_groups(extraction.run_ids, extraction.rows(dataset))
        loaders[dataset].load_records(extraction.run_ids, files)

    def load_extraction(extraction: Extraction, temp_dir: Folder) -> None:
        write_failures = partial(
            failed_urls.replace_groups, extraction.run_ids, extraction.failures()
        )
        run_concurrently(
            workspace.spark,
            [
                write_failures,
                *(partial(land_and_load, ds, extraction) for ds in datasets),
            ],
        )

    process_updated_runs(data_dir, datasets, workspace, load_extraction)
    return lambda dataset: loaders[dataset].core.read()


def process_updated_runs(
    data_dir: str,
    datasets: Sequence[Dataset],
    workspace: Folder,
    load_extraction: Callable[[Extraction, Folder], None],
) -> None:
    """Extract runs that are new or have new responses, and pass them to ``load_extraction`` with a temporary folder.

    A late-arriving response may belong to an earlier attempt, so it can change a document rather than add one. Each
    affected run is therefore re-extracted in full, and ``load_extraction`` must overwrite that run's existing data.
    """
    spark = workspace.spark

    def process_batch(updated_run_ids: DataFrame, batch_id: int) -> None:
        with workspace.draft() as temp_dir:
            runs = materialize(
                semi_join(
                    read_table(spark, data_dir, "crawl_runs"), updated_run_ids, RUN_KEY
                ),
                temp_dir,
            )
            if not runs.isEmpty():
                load_extraction(
                    Extraction(
                        runs, read_attempts(spark, data_dir, runs), datasets, temp_dir
                    ),
                    temp_dir,
                )

    updates = union_by_name(
        stream_table(spark, data_dir, table).select(*RUN_KEY)
        for table in ("crawl_runs", "api_responses")
    )
    run_available_now(updates, process_batch, workspace, "runs")


class RunLayers:
    """Loads crawl runs into one dataset's staging and core tables, deduplicating within each run.

    Rows are stored with their ``run_id`` in a subfolder of each table, so that a single run can be overwritten.
    """

    TRACED = ("bad_ids", "staged_rows", "core_rows")

    def __init__(self, workspace: Folder, dataset: Dataset):
        self.dataset = dataset
        staging_schema = f"run_id bigint, {dataset.staging_schema}"
        core_schema = f"run_id bigint, {dataset.core_schema}"
        self.staging = PartitionedTable.by_run(
            staging_table(workspace, dataset).folder / "runs", staging_schema
        )
        self.core = PartitionedTable.by_run(
            core_table(workspace, dataset).folder / "runs", core_schema
        )
        self.bad_ids = PartitionedTable.by_run(
            workspace / "rejected_ids" / dataset.name, extracted_file_schema(dataset)
        )
        self.bad_numbers = PartitionedTable.by_run(
            workspace / "rejected_rows" / f"{dataset.name}_of_runs", staging_schema
        )

    def load_records(self, runs: DataFrame, files: PartitionedTable) -> None:
        """Load the runs' files as CSV, preserving commas and quotes. Rows without a valid species id are rejected."""
        records = semi_join(
            files.near(runs).withColumn("file", input_file_name()), runs, RUN_KEY
        )
        if self.dataset.cast_on_load:
            has_valid_id = col("specie_id").isNotNull() & col("specie_id").rlike(
                _URL_ID_PATTERN
            )
            self.bad_ids.replace_groups(runs, records.filter(~has_valid_id))
            records = records.filter(has_valid_id)
        self._stage_and_promote(runs, records)

    def load_lines(self, runs: DataFrame, files: PartitionedTable) -> None:
        """Load the runs' files in the warehouse load format. Any invalid species id rejects the run's whole dataset."""
        # The run id is always the last field, even if embedded commas shift the others. Header lines match no run.
        run_id = substring_index("line", ",", -1).try_cast("bigint")
        lines = semi_join(
            files.lines_near(runs).withColumns(
                {"run_id": run_id, "file": input_file_name()}
            ),
            runs,
            RUN_KEY,
        )
        if self.dataset.cast_on_load:
            invalid_lines = lines.filter(
                has_invalid_numeric_field(
                    "line", self.dataset, self.dataset.cast_on_load
                )
            )
            self.bad_ids.replace_groups(
                runs,
                parse_positional_fields(
                    semi_join(lines, invalid_lines, RUN_KEY), self.dataset
                ),
            )
            lines = join_lookup(
                lines,
                self.bad_ids.near(runs).select(*RUN_KEY).distinct(),
                RUN_KEY,
                "left_anti",
            )
        self._stage_and_promote(runs, parse_positional_fields(lines, self.dataset))

    def traces(self) -> DataFrame:
        """Return the ``run_id``, ``dataset`` and ``layer`` of each stored row."""
        return union_by_name(
            table.read().select(
                *RUN_KEY,
                lit(self.dataset.name).alias("dataset"),
                lit(layer).alias("layer"),
            )
            for layer, table in zip(
                self.TRACED, (self.bad_ids, self.staging, self.core)
            )
        )

    def _stage_and_promote(self, runs: DataFrame, records: DataFrame) -> None:
        typed_rows = records.withColumns(
            {name: whole_number(name) for name in self.dataset.cast_on_load}
        )
        self.staging.replace_groups(
            runs, with_lineage(typed_rows, col("file"), current_timestamp())
        )
        staged_rows = self.staging.matching(runs, RUN_KEY)
        if self.dataset.cast_on_promotion:
            self.bad_numbers.replace_groups(
                runs, rejected_rows(staged_rows, self.dataset)
            )
        self.core.replace_groups(
            runs, build_core_rows(staged_rows, self.dataset, unit="run_id")
        )
