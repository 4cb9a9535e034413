"""Current values and change history of creature stats across loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from menagerie.datasets import CREATURES_STATS, MAIN_STATS
from menagerie.functions.numbers import is_number, whole_number
from menagerie.operators.balance import hot_groups_apart
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.sources.inputs import read_inserts
from menagerie.sources.tables import SnapshotTable
from menagerie.sources.workspace import resolve_workspace

STAT_KEY = ["creature_name", "characteristic"]

# A stat's current row is the one with the highest values in these columns, compared in this order.
RECENCY_COLUMNS = ["modify_date", "changed_at", "power"]


def is_valid_stat() -> Column:
    """Check that a staged row has a non-null creature name and characteristic, and a numeric power."""
    has_key = col("creature_name").isNotNull() & col("characteristic").isNotNull()
    return has_key & col("power").isNotNull() & is_number("power")


def filter_valid_stats(inserts: DataFrame) -> DataFrame:
    """Return the valid staged rows, with ``power`` converted to an integer."""
    return inserts.filter(is_valid_stat()).withColumn("power", whole_number("power"))


def read_valid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from all loads, including duplicates."""
    return filter_valid_stats(read_inserts(spark, data_dir, CREATURES_STATS))


def get_current_stats(stats: DataFrame) -> DataFrame:
    """Return the latest row for each creature and characteristic."""
    return (
        stats.groupBy(*STAT_KEY)
        .agg(F.max(struct(*RECENCY_COLUMNS)).alias("current"))
        .select(*STAT_KEY, "current.*")
    )


def read_current_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid row for each creature and characteristic across all loads."""
    return get_current_stats(read_valid_stats(spark, data_dir))


def aggregate_total_power(current_stats: DataFrame) -> DataFrame:
    """Sum and count each creature's current stats."""
    return current_stats.groupBy("creature_name").agg(
        F.sum("power").alias("total_power"), count("*").alias("stat_count")
    )


def pivot_stats(current_stats: DataFrame) -> DataFrame:
    """Pivot to one row per creature, with a column for each main stat."""
    characteristic = col("characteristic")
    return current_stats.groupBy("creature_name").agg(
        *(
            F.max(when(characteristic == name, col("power"))).alias(name)
            for name in MAIN_STATS
        ),
        count_if(~characteristic.isin(*MAIN_STATS)).alias("other_count"),
        F.sum("power").alias("total_power"),
    )


def stat_versions(inserts: DataFrame, are_hot: bool) -> DataFrame:
    """Collapse consecutive loads with the same stat value into one version, using the maximum power in each load."""
    loads = filter_valid_stats(inserts).groupBy(
        *STAT_KEY, col("modify_date").alias("valid_from")
    )
    loads = loads.agg(F.max("power").alias("power"))
    window_args = (
        STAT_KEY,
        ["valid_from"],
        time_slice("valid_from") if are_hot else None,
    )
    loads = scan_in_order(loads, *window_args, previous={"previous_power": "power"})
    changes = loads.filter(~col("power").eqNullSafe(col("previous_power")))
    versions = scan_in_order(
        changes,
        *window_args,
        following={"valid_to": "valid_from"},
        running={"version_number": lit(1)},
    )
    return versions.select(
        *STAT_KEY, col("version_number").cast("int"), "power", "valid_from", "valid_to"
    )


def creature_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's current stats in wide format, with total power and a count of non-main stats."""
    return pivot_stats(read_current_stats(spark, data_dir))


def stats_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every stat, with a validity interval for each value."""
    history = SnapshotTable(
        resolve_workspace(spark, "stats_history", work_dir) / "stats_history",
        "creature_name string, characteristic string, version_number int, power bigint, "
        "valid_from timestamp, valid_to timestamp",
    )
    inserts = read_inserts(spark, data_dir, CREATURES_STATS).dropna(subset=STAT_KEY)
    history.replace(hot_groups_apart(inserts, STAT_KEY, stat_versions))
    return history.read()
