"""Jobs that extract individual datasets across all runs. A failed request drops only its own rows.

Each job overwrites ``<work_dir>/<dataset>/current`` (CSV with a header) and writes failed requests to ``failed_urls``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from menagerie import datasets
from menagerie.datasets import Dataset
from menagerie.operators.sets import union_by_name
from menagerie.plans.extraction.chains import FAILURE_SCHEMA, Extraction
from menagerie.plans.extraction.documents import read_attempts
from menagerie.session import run_concurrently
from menagerie.sources.formats import HEADED_CSV
from menagerie.sources.inputs import read_table
from menagerie.sources.tables import OutputTable
from menagerie.sources.workspace import resolve_workspace


def extract_resource_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract each run's creatures, types, moves and generations from the full listings."""
    extraction = _extract_to_csv(spark, data_dir, datasets.ENTITY_DATASETS, work_dir)
    return union_by_name(
        extraction.rows(dataset).select(
            "run_id", lit(dataset.name).alias("dataset"), "name", "url"
        )
        for dataset in datasets.ENTITY_DATASETS
    )


def extract_creatures_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per listed creature and stat. ``power`` remains a string, exactly as the API returned it."""
    return _extract_dataset(spark, data_dir, datasets.CREATURES_STATS, work_dir)


def extract_creatures_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per listed type and creature of that type."""
    return _extract_dataset(spark, data_dir, datasets.CREATURES_TYPES, work_dir)


def extract_creatures_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per listed move and creature that learns it."""
    return _extract_dataset(spark, data_dir, datasets.CREATURES_MOVES, work_dir)


def extract_generations_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per listed generation and species, with the species id parsed from its URL."""
    return _extract_dataset(spark, data_dir, datasets.GENERATIONS_SPECIES, work_dir)


def extract_creatures_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract one row per species and variety. Species listed in multiple generations are deduplicated."""
    return _extract_dataset(spark, data_dir, datasets.CREATURES_SPECIES, work_dir)


def extract(
    spark: SparkSession, data_dir: str, targets: Sequence[Dataset]
) -> Extraction:
    """Resolve the request chains of the target datasets for all runs in ``data_dir``."""
    return Extraction(
        read_table(spark, data_dir, "crawl_runs"),
        read_attempts(spark, data_dir),
        targets,
    )


def extracted_file_schema(dataset: Dataset) -> str:
    """Return the output schema: the staging columns followed by ``run_id``, which a positional load ignores.

    Storing ``run_id`` as a column instead of partitioning by it keeps the file count proportional to data size.
    """
    return f"{dataset.file_schema}, run_id bigint"


def _extract_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, work_dir: str | None
) -> DataFrame:
    return _extract_to_csv(spark, data_dir, [dataset], work_dir).rows(dataset)


def _extract_to_csv(
    spark: SparkSession, data_dir: str, targets: Sequence[Dataset], work_dir: str | None
) -> Extraction:
    workspace = resolve_workspace(spark, "extract", work_dir)
    extraction = extract(spark, data_dir, targets)
    write_tasks = [
        partial(
            OutputTable(workspace / "failed_urls", FAILURE_SCHEMA).replace,
            extraction.failures(),
        )
    ]
    for dataset in targets:
        output = OutputTable(
            workspace / dataset.name, extracted_file_schema(dataset), HEADED_CSV
        )
        write_tasks.append(partial(output.replace, extraction.rows(dataset)))
    run_concurrently(spark, write_tasks)
    return extraction
