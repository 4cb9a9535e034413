"""Approximate aggregations over staging. Each runs in a single pass and shuffles small sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from menagerie.datasets import CREATURES, CREATURES_MOVES
from menagerie.functions.times import utc_date
from menagerie.plans.warehouse.stats import read_valid_stats
from menagerie.sources.inputs import read_inserts
from menagerie.sources.tables import SnapshotTable
from menagerie.sources.workspace import resolve_workspace

# A theta sketch of 2**13 hashes is exact up to that many distinct values, with a standard error of 1.1% above that.
_THETA_BITS = 13

_PERCENTILES = (25, 50, 75, 99)
_QUANTILE_ACCURACY = 2_000

# With 4096 counters the estimation error is below 0.1% of all rows. A 0.75% threshold therefore keeps every move with
# at least 1% of the rows and none with less than 0.5%, and fewer than 200 moves can meet it.
_FREQUENT_ITEM_COUNTERS = 4096
_FREQUENT_ITEM_MIN_SHARE = 0.0075
_MAX_FREQUENT_ITEMS = 200

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512


def approx_move_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's approximate distinct learner count and exact staged row count."""
    df = read_inserts(spark, data_dir, CREATURES_MOVES).dropna(
        subset=CREATURES_MOVES.core_columns
    )
    return df.groupBy("move_name").agg(
        count("*").alias("staged_rows"),
        theta_sketch_estimate(_distinct_sketch("creature_name")).alias(
            "learners_estimate"
        ),
    )


def approx_weekly_creatures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily sketches of loaded creatures and use them to estimate daily and rolling 7-day distinct counts."""
    daily_sketches = SnapshotTable(
        resolve_workspace(spark, "weekly_creatures", work_dir) / "daily_sketches",
        "load_date date, staged_rows bigint, sketch binary",
    )
    df = read_inserts(spark, data_dir, CREATURES).dropna(subset="name")
    daily_sketches.replace(
        df.groupBy(utc_date("modify_date").alias("load_date")).agg(
            count("*").alias("staged_rows"), _distinct_sketch("name").alias("sketch")
        )
    )

    window_ends = explode(
        array(*(date_add("load_date", offset) for offset in range(7)))
    ).alias("load_date")
    weekly = daily_sketches.read().select(window_ends, "sketch").groupBy("load_date")
    weekly = weekly.agg(
        theta_sketch_estimate(theta_union_agg("sketch", _THETA_BITS)).alias(
            "week_estimate"
        )
    )
    day_estimate = theta_sketch_estimate("sketch").alias("day_estimate")
    return (
        daily_sketches.read()
        .select("load_date", "staged_rows", day_estimate)
        .join(weekly, "load_date")
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of each characteristic's loaded values."""
    quantiles = percentile_approx(
        "power", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    summaries = read_valid_stats(spark, data_dir).groupBy("characteristic")
    summaries = summaries.agg(
        count("*").alias("value_count"), quantiles.alias("quantiles")
    )
    percentile_cols = explode(
        map_from_arrays(lit(list(_PERCENTILES)), "quantiles")
    ).alias("percent", "power_estimate")
    return summaries.select("*", percentile_cols).select(
        "characteristic", "percent", "value_count", "power_estimate"
    )


def approx_frequent_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves that account for roughly 1% or more of staged rows, using fixed memory regardless of cardinality."""
    df = read_inserts(spark, data_dir, CREATURES_MOVES).select("move_name").dropna()
    num_counters = lit(_FREQUENT_ITEM_COUNTERS)
    partial_sketches = df.withColumn(
        "part", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("part")
    partial_sketches = partial_sketches.agg(
        call_function("approx_top_k_accumulate", "move_name", num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # approx_top_k_combine fails on empty input. Grouping by a constant returns no rows in that case instead.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = inline(
        call_function("approx_top_k_estimate", "sketch", lit(_MAX_FREQUENT_ITEMS))
    )
    moves = merged_sketch.select(
        top_items.alias("move_name", "rows_estimate"), "total_rows"
    )
    return moves.filter(
        col("rows_estimate") >= col("total_rows") * _FREQUENT_ITEM_MIN_SHARE
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate a column into a theta sketch, which is unaffected by row order and duplicates.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return theta_sketch_agg(xxhash64(column), _THETA_BITS)
