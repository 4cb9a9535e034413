"""Sessionize each catalog's uploads into deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    lit,
)

from menagerie.datasets import ALL_DATASETS
from menagerie.functions.times import FIVE_MINUTES, interval_start, micros_between
from menagerie.operators.sets import union_by_name
from menagerie.sources.inputs import stream_table
from menagerie.sources.landing import is_dataset_file
from menagerie.sources.tables import UpsertTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.runner import run_available_now

# A longer gap between a catalog's consecutive uploads starts a new delivery.
MAX_DELIVERY_GAP = FIVE_MINUTES


def stream_landing_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each catalog's deliveries and flag those that contain all nine datasets.

    Each upload starts as a single-file delivery. Each batch merges these with the existing deliveries of the same
    catalogs, so a late-arriving upload can extend a delivery or merge two.
    """
    workspace = resolve_workspace(spark, "deliveries", work_dir)
    deliveries = UpsertTable(
        workspace / "deliveries",
        "catalog string, first_landed_at timestamp, last_landed_at timestamp, file_count bigint, dataset_bits int",
        key=["catalog", "first_landed_at"],
    )
    dataset_position = array_position(
        lit([dataset.file_name for dataset in ALL_DATASETS]), col("path")
    )
    uploads = stream_table(spark, data_dir, "landing_files").filter(
        is_dataset_file("path", ALL_DATASETS)
    )
    single_file_deliveries = uploads.select(
        "catalog",
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
        lit(1).alias("file_count"),
        call_function("shiftleft", lit(1), dataset_position.cast("int")).alias(
            "dataset_bits"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = deliveries.matching(batch_df, ["catalog"], before=batch_id)
        deliveries.upsert(
            merge_deliveries(union_by_name([existing, batch_df])),
            batch_id,
            replacing=existing,
        )

    run_available_now(single_file_deliveries, process_batch, workspace, "deliveries")
    dataset_count = bit_count("dataset_bits").cast("bigint")
    completeness_columns = {
        "dataset_count": dataset_count,
        "complete": dataset_count == len(ALL_DATASETS),
    }
    return deliveries.read().withColumns(completeness_columns).drop("dataset_bits")


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Merge deliveries of the same catalog that overlap or are at most ``MAX_DELIVERY_GAP`` apart.

    Deliveries that start in the same time bucket of that length always merge. Pre-aggregating by bucket limits the
    window function's input to 288 rows per catalog per day, regardless of how many files are uploaded.
    """
    deliveries = _merge_by(
        deliveries, interval_start("first_landed_at", MAX_DELIVERY_GAP)
    )
    catalog_window = Window.partitionBy("catalog").orderBy("first_landed_at")
    prev_max_end = F.max("last_landed_at").over(
        catalog_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = deliveries.withColumn(
        "starts_anew",
        micros_between(prev_max_end, "first_landed_at") > MAX_DELIVERY_GAP,
    )
    return _merge_by(deliveries, count_if("starts_anew").over(catalog_window))


def _merge_by(deliveries: DataFrame, group_key: Column) -> DataFrame:
    return (
        deliveries.withColumn("together", group_key)
        .groupBy("catalog", "together")
        .agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("file_count").alias("file_count"),
            bit_or("dataset_bits").alias("dataset_bits"),
        )
        .drop("together")
    )
