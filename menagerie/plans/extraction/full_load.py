"""End-to-end extraction job. Each dataset of a run is landed in full or not at all."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.plans.extraction.chains import (
    FAILURE_SCHEMA,
    Extraction,
    get_dependency_chain,
)
from menagerie.plans.extraction.extractors import extract, extracted_file_schema
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.formats import HEADED_CSV
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.workspace import materialize, resolve_workspace

log = logging.getLogger(__name__)

REPORT_SCHEMA = "run_id bigint, dataset string, state string, row_count bigint, run_succeeded boolean"


def data_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each run's nine datasets as CSV and report each one as landed, failed or skipped.

    Files are written under ``<work_dir>/landed/<dataset>``.
    """
    landed_runs = LandedRuns(resolve_workspace(spark, "data_load", work_dir) / "landed")
    report = landed_runs.publish(extract(spark, data_dir, ALL_DATASETS))
    runs = report.filter(col("dataset") == ALL_DATASETS[0].name)
    total, failed = runs.agg(count("*"), count_if(~col("run_succeeded"))).first()
    log.log(
        logging.WARNING if failed else logging.INFO,
        "%d of %d runs landed all datasets",
        total - failed,
        total,
    )
    return report


def get_dataset_states(extraction: Extraction) -> DataFrame:
    """Return the state of each run's nine datasets.

    A dataset is marked failed if any of its requests failed, and skipped if an upstream dataset failed.
    """
    dataset_stats = extraction.requests.groupBy("run_id", "dataset").agg(
        F.sum("row_count").alias("row_count"),
        (count("missing_field") > 0).alias("has_failed"),
    )
    # At most nine rows are collected per run. A dataset is absent if its parent has no rows.
    runs = dataset_stats.groupBy("run_id").agg(
        collect_list(when(col("has_failed"), col("dataset"))).alias("failed"),
        map_from_entries(collect_list(struct("dataset", "row_count"))).alias(
            "row_counts"
        ),
    )
    chains = lit(
        [
            [step.name for step in get_dependency_chain(dataset)]
            for dataset in ALL_DATASETS
        ]
    )
    dataset = element_at("chain", -1)
    has_landed = ~arrays_overlap("chain", "failed")
    is_skipped = arrays_overlap(array_remove("chain", dataset), "failed")
    return runs.withColumn("chain", explode(chains)).select(
        "run_id",
        dataset.alias("dataset"),
        when(has_landed, "landed")
        .when(is_skipped, "skipped")
        .otherwise("failed")
        .alias("state"),
        when(has_landed, coalesce(try_element_at("row_counts", dataset), lit(0))).alias(
            "row_count"
        ),
        (array_size("failed") == 0).alias("run_succeeded"),
    )


class LandedRuns:
    """Stores each run's datasets as CSV with headers under ``<folder>/<dataset>``, plus its report and failed URLs.

    A rerun overwrites that run's output, even if the new output is empty, and leaves other runs unchanged. Reading a
    dataset's folder directly therefore returns each current row exactly once.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.report = PartitionedTable.by_run(folder / "report", REPORT_SCHEMA)
        self.failed_urls = PartitionedTable.by_run(
            folder / "failed_urls", FAILURE_SCHEMA
        )

    def files(self, dataset: Dataset) -> PartitionedTable:
        return PartitionedTable.by_run(
            self.folder / dataset.name, extracted_file_schema(dataset), HEADED_CSV
        )

    def publish(
        self, extraction: Extraction, scratch_dir: Folder | None = None
    ) -> DataFrame:
        """Write the fully extracted datasets and return the status report."""
        report = materialize(get_dataset_states(extraction), scratch_dir)

        def write_dataset(dataset: Dataset) -> None:
            landed_runs = report.filter(
                (col("dataset") == dataset.name) & (col("state") == "landed")
            )
            rows = extraction.rows(dataset).join(landed_runs, "run_id", "left_semi")
            self.files(dataset).replace_groups(extraction.run_ids, rows)

        write_failures = partial(
            self.failed_urls.replace_groups, extraction.run_ids, extraction.failures()
        )
        run_concurrently(
            self.folder.spark,
            [
                write_failures,
                *(partial(write_dataset, dataset) for dataset in ALL_DATASETS),
            ],
        )
        self.report.replace_groups(extraction.run_ids, report)
        return report
