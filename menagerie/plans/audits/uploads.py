"""Data quality audits for landing files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    sha2,
    transform,
    unhex,
    when,
)

from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.functions.csv_text import (
    data_lines,
    extract_header_line,
    split_on_commas,
    quoted_fields,
)
from menagerie.functions.times import interval_start
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.sources.landing import (
    dataset_name_from_path,
    has_invalid_numeric_field,
    is_dataset_file,
    read_uploads,
)


def landing_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-file issues the positional load ignores: header mismatches and short, long or duplicate lines."""
    files = read_uploads(spark, data_dir, is_dataset_file("path", ALL_DATASETS)).select(
        "file_id",
        dataset_name_from_path("path").alias("dataset"),
        extract_header_line("content")
        .eqNullSafe(_dataset_value_by_path(lambda dataset: dataset.usual_header))
        .alias("header_ok"),
        _dataset_value_by_path(lambda dataset: len(dataset.staging_columns)).alias(
            "usual_width"
        ),
        data_lines("content").alias("lines"),
    )
    field_count_diffs = transform(
        "lines", lambda line: array_size(split_on_commas(line)) - col("usual_width")
    )
    counts = {
        "data_lines": array_size("lines"),
        "short_lines": array_size(F.filter("surplus", lambda diff: diff < 0)),
        "long_lines": array_size(F.filter("surplus", lambda diff: diff > 0)),
        "repeated_lines": array_size("lines") - array_size(array_distinct("lines")),
    }
    return files.withColumn("surplus", field_count_diffs).select(
        "file_id",
        "dataset",
        "header_ok",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def landing_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines that need fixing to load into core correctly, each with its most severe error.

    A ``bad_id`` rejects the whole file; a ``bad_power`` rejects only the row. A ``quoted_value`` loads, but retains
    its quotes and is split on any embedded comma. ``position`` is the 1-based index among the file's data lines.
    """
    files = read_uploads(spark, data_dir, is_dataset_file("path", ALL_DATASETS))
    lines = files.select(
        "file_id", "path", posexplode(data_lines("content")).alias("index", "line")
    )
    error_type = (
        when(
            _dataset_value_by_path(
                lambda dataset: has_invalid_numeric_field(
                    "line", dataset, dataset.cast_on_load
                )
            ),
            "bad_id",
        )
        .when(
            _dataset_value_by_path(
                lambda dataset: has_invalid_numeric_field(
                    "line", dataset, dataset.cast_on_promotion
                )
            ),
            "bad_power",
        )
        .when(
            col("line").contains('"')
            & (quoted_fields("line") != split_on_commas("line")),
            "quoted_value",
        )
    )
    position = (col("index") + 1).alias("position")
    return lines.select(
        "file_id",
        dataset_name_from_path("path").alias("dataset"),
        position,
        error_type.alias("fault"),
        "line",
    ).dropna()


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the previous upload at the same path, and flag those that inflate the marts.

    A duplicate is harmless within the same promotion batch, but in a later batch it reinserts all its rows into core.
    An empty upload has no rows to duplicate and is never reported, but still counts as the next upload's predecessor.
    """
    files = read_uploads(spark, data_dir, is_dataset_file("path", ALL_DATASETS))
    uploads = scan_in_order(
        files.withColumn("digest", unhex(sha2(nullif("content", lit("")), 256))).drop(
            "content"
        ),
        group=["catalog", "path"],
        order=["landed_at", "file_id"],
        slice_by=time_slice("landed_at"),
        previous={
            "previous_file_id": "file_id",
            "previous_digest": "digest",
            "previous_landed_at": "landed_at",
        },
    )
    in_later_batch = interval_start("landed_at") > interval_start("previous_landed_at")
    return uploads.filter(col("digest") == col("previous_digest")).select(
        "file_id",
        "catalog",
        "path",
        "previous_file_id",
        in_later_batch.alias("in_later_batch"),
    )


def _dataset_value_by_path(
    get_value: Callable[[Dataset], Column | str | int],
) -> Column:
    return coalesce(
        *(
            when(col("path") == dataset.file_name, get_value(dataset))
            for dataset in ALL_DATASETS
        )
    )
