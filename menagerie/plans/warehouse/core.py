"""Transformations that promote staging rows to the core layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from menagerie.datasets import Dataset
from menagerie.functions.numbers import has_invalid_number, whole_number
from menagerie.functions.times import interval_start
from menagerie.sources.inputs import read_inserts


def batch_start() -> Column:
    """Return the start of a change's promotion batch: the five-minute UTC window in which it reached the feed."""
    return interval_start("changed_at").alias("batch_start")


def build_core_rows(
    inserts: DataFrame, dataset: Dataset, unit: Column | str | None = None
) -> DataFrame:
    """Cast rows to their core types and deduplicate within each ``unit``, which defaults to the promotion batch.

    Duplicates across units are kept, so a row reloaded later appears in core twice. Casting happens before
    deduplication, so ``045`` and ``45`` are treated as duplicates.
    """
    return cast_to_core_types(
        inserts, dataset, batch_start() if unit is None else unit
    ).distinct()


def cast_to_core_types(
    inserts: DataFrame, dataset: Dataset, *leading_columns: Column | str
) -> DataFrame:
    """Select ``leading_columns`` and the typed core columns, dropping rows that cannot be cast."""
    return inserts.filter(~has_invalid_number(dataset.cast_on_promotion)).select(
        *leading_columns, *typed_columns(dataset)
    )


def typed_columns(dataset: Dataset) -> list[Column]:
    """Return the core column expressions for a staging row. Values that cannot be cast become null."""
    casts = dataset.cast_on_promotion
    return [
        whole_number(name).alias(name) if name in casts else col(name)
        for name in dataset.core_columns
    ]


def rejected_rows(inserts: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the unmodified staging rows that cannot be cast to their core types."""
    return inserts.filter(has_invalid_number(dataset.cast_on_promotion))


def read_core(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Build a dataset's core table by promoting its entire change feed."""
    return build_core_rows(read_inserts(spark, data_dir, dataset), dataset).drop(
        "batch_start"
    )
