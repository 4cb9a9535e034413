"""Readers for the Parquet input tables in the data directory: crawl logs, uploads and staging change feeds."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from menagerie.datasets import CREATURES, ENTITY_DATASETS, LINK_DATASETS, Dataset
from menagerie.operators.sets import union_by_name
from menagerie.sources.folders import Folder
from menagerie.sources.formats import UNLIMITED_FILE_AGE_OPTIONS

CHANGE_SCHEMA = "change_action string, changed_at timestamp"

SCHEMAS = {
    "crawl_runs": "run_id bigint, catalog string, base_url string, started_at timestamp",
    "api_responses": (
        "response_id bigint, run_id bigint, url string, attempt int, worker int, "
        "requested_at timestamp, elapsed_ms int, status int, body string"
    ),
    "count_checks": "check_id bigint, catalog string, checked_at timestamp, body string",
    "landing_files": "file_id bigint, catalog string, path string, landed_at timestamp, content string",
    "stg_resources": f"dataset string, {CREATURES.staging_schema}, {CHANGE_SCHEMA}",
    **{
        dataset.feed: f"{dataset.staging_schema}, {CHANGE_SCHEMA}"
        for dataset in LINK_DATASETS
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{_escape_glob(data_dir)}/{name}.parquet"
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return (Folder(spark, data_dir) / f"{name}.parquet").exists()


def get_table_size_bytes(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Return the combined on-disk size of the tables in bytes. Missing tables count as empty."""
    tables = (Folder(spark, data_dir) / f"{name}.parquet" for name in names)
    return sum(table.size() for table in tables if table.exists())


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream.

    By default, the backlog is processed in one batch, which is fastest. Set ``spark.menagerie.maxBatchBytes`` to
    split it into smaller batches so that a failure loses less work.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_batch_bytes := spark.conf.get("spark.menagerie.maxBatchBytes", None):
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # A file stream rejects a plain path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{_escape_glob(data_dir)}/{{{name}.parquet}}")


def read_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lineage and change columns of all staging feeds, tagging each row with its ``dataset``."""
    link_dfs = (
        read_table(spark, data_dir, ds.feed).withColumn("dataset", lit(ds.name))
        for ds in LINK_DATASETS
    )
    changes_df = union_by_name([read_table(spark, data_dir, CREATURES.feed), *link_dfs])
    return changes_df.select(
        "dataset", "filename", "editor", "modify_date", "change_action", "changed_at"
    )


def read_inserts(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the rows inserted into a dataset's staging table, including duplicates."""
    return filter_dataset_inserts(read_table(spark, data_dir, dataset.feed), dataset)


def stream_inserts(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Stream the rows inserted into a dataset's staging table."""
    return filter_dataset_inserts(stream_table(spark, data_dir, dataset.feed), dataset)


def read_links(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the core columns of a dataset's inserts across all loads, dropping duplicates and rows with nulls."""
    return (
        read_inserts(spark, data_dir, dataset)
        .select(*dataset.core_columns)
        .dropna()
        .distinct()
    )


def filter_dataset_inserts(feed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter a change feed to one dataset's inserts. The four entity datasets share a feed."""
    if dataset in ENTITY_DATASETS:
        feed_df = feed_df.filter(col("dataset") == dataset.name).drop("dataset")
    return filter_inserts(feed_df)


def filter_inserts(feed_df: DataFrame) -> DataFrame:
    """Filter a change feed to its inserts."""
    return feed_df.filter(col("change_action") == "INSERT").drop("change_action")


def _escape_glob(path: str) -> str:
    return re.sub(r"([{}\[\]*?])", r"\\\1", str(path))
