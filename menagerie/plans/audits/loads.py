"""Data quality audits for staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    left,
    length,
    struct,
    when,
)

from menagerie import datasets
from menagerie.datasets import GENERATIONS
from menagerie.functions.json_text import json_integer
from menagerie.functions.numbers import floor_div
from menagerie.functions.times import FIVE_MINUTES, SECOND, micros_between, utc_date
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.plans.extraction.documents import parse_json_responses
from menagerie.plans.warehouse.layers import source_catalog
from menagerie.plans.warehouse.stats import STAT_KEY, read_valid_stats
from menagerie.sources.inputs import (
    filter_inserts,
    read_all_changes,
    read_inserts,
    read_table,
)
from menagerie.sources.workspace import materialize

# Flag a reload whose row count grows or shrinks by at least this factor relative to the previous load.
_VOLUME_ANOMALY_RATIO = 1.5


def stat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads with conflicting values for the same stat, all of which would be summed into the power rating."""
    stats_by_load = read_valid_stats(spark, data_dir).groupBy(
        "filename", "modify_date", *STAT_KEY
    )
    power_summary = stats_by_load.agg(
        count_distinct("power").alias("value_count"),
        F.min("power").alias("min_power"),
        F.max("power").alias("max_power"),
    )
    return power_summary.filter(col("value_count") > 1)


def species_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """List species id changes between loads. Core retains both ids, so references may resolve incorrectly.

    A species is keyed by filename and name. If a load assigns it multiple ids, the minimum is used.
    """
    species_key = ["filename", "specie_name"]
    inserts = read_inserts(spark, data_dir, datasets.GENERATIONS_SPECIES).dropna(
        subset=["specie_name", "specie_id"]
    )
    id_history = scan_in_order(
        inserts.groupBy(*species_key, "modify_date").agg(
            F.min("specie_id").alias("specie_id")
        ),
        group=species_key,
        order=["modify_date"],
        slice_by=time_slice("modify_date"),
        previous={"previous_id": "specie_id"},
    )
    return id_history.filter(col("specie_id") != col("previous_id"))


def load_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, inserts, deletes and late-arriving inserts per staging table, load date and editor."""
    is_insert = col("change_action") == "INSERT"
    count_conditions = {
        "inserts": is_insert,
        "deletes": col("change_action") == "DELETE",
        "late_inserts": is_insert
        & (micros_between("modify_date", "changed_at") > FIVE_MINUTES),
    }
    return (
        read_all_changes(spark, data_dir)
        .groupBy("dataset", utc_date("modify_date").alias("load_date"), "editor")
        .agg(
            count_distinct("filename", "modify_date").alias("loads"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reload's row count with the previous load to detect truncated exports and duplicate deliveries.

    Every load is a full snapshot of its file and catalogs change slowly, so row counts should be stable per file.
    """
    inserts = filter_inserts(read_all_changes(spark, data_dir))
    loads = scan_in_order(
        inserts.groupBy("dataset", "filename", "modify_date").agg(
            F.count("*").alias("row_count")
        ),
        group=["dataset", "filename"],
        order=["modify_date"],
        slice_by=time_slice("modify_date"),
        previous={"previous_row_count": "row_count"},
    )
    current = col("row_count")
    previous = col("previous_row_count")
    anomaly = when(current >= previous * _VOLUME_ANOMALY_RATIO, "grew").when(
        previous >= current * _VOLUME_ANOMALY_RATIO, "shrank"
    )
    return loads.filter(previous.isNotNull()).withColumn(
        "verdict", anomaly.otherwise("steady")
    )


def mart_input_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest load times of the three crosstab inputs per catalog, and the spread between them."""
    inputs = {
        "types_loaded_at": datasets.CREATURES_TYPES,
        "species_loaded_at": datasets.CREATURES_SPECIES,
        "generations_loaded_at": datasets.GENERATIONS_SPECIES,
    }
    loads = union_by_name(
        read_inserts(spark, data_dir, dataset).select(
            source_catalog(), col("modify_date").alias(name)
        )
        for name, dataset in inputs.items()
    )
    latest_loads = loads.groupBy("catalog").agg(
        *(F.max(name).alias(name) for name in inputs)
    )
    return latest_loads.withColumns(
        {
            "missing_inputs": sum(col(name).isNull().cast("int") for name in inputs),
            "spread_seconds": floor_div(
                micros_between(least(*inputs), greatest(*inputs)), SECOND
            ),
        }
    )


def generation_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily reported generation count with the latest load as of that check to find catalogs to reload.

    Uses each day's last successful check. The state is ``behind``, ``ahead``, ``current`` or ``never_loaded``.
    """
    responses = parse_json_responses(
        repartition_small_scan(read_table(spark, data_dir, "count_checks"), "check_id"),
        "struct<count:variant>",
    )
    count = json_integer("payload.count").alias("reported_count")
    checks = responses.select(
        "catalog", utc_date("checked_at").alias("day"), "checked_at", "check_id", count
    ).dropna()
    checks = materialize(
        first_per_group(
            checks, ["catalog", "day"], [desc("checked_at"), desc("check_id")]
        )
    )

    suffix = f"/{GENERATIONS.file_name}"
    inserts = read_inserts(spark, data_dir, GENERATIONS).filter(
        col("filename").endswith(suffix)
    )
    loads = inserts.groupBy(
        left("filename", length("filename") - len(suffix)).alias("catalog"),
        "modify_date",
    )
    loads = loads.agg(
        struct("modify_date", count_distinct("name").alias("names")).alias("load")
    )
    loads = loads.select("catalog", utc_date("modify_date").alias("day"), "load")

    # Pre-aggregate to each day's latest load and its latest as of the check, so the window only has to sort days.
    load_as_of_check = when(col("load.modify_date") <= col("checked_at"), col("load"))
    daily_loads = join_lookup(loads, checks, ["catalog", "day"], "left").groupBy(
        "catalog", "day"
    )
    daily_loads = daily_loads.agg(
        F.max("load").alias("last"), F.max(load_as_of_check).alias("by_then")
    )
    prior_days_window = (
        Window.partitionBy("catalog")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_load = coalesce("by_then", F.max("last").over(prior_days_window))
    checks_with_load = (
        checks.join(daily_loads, ["catalog", "day"], "full")
        .withColumn("load", effective_load)
        .dropna(subset="check_id")
    )

    loaded = col("load.names")
    reported = col("reported_count")
    state = (
        when(loaded.isNull(), "never_loaded")
        .when(loaded < reported, "behind")
        .when(loaded > reported, "ahead")
    )
    return checks_with_load.select(
        "catalog",
        col("day").alias("check_date"),
        reported,
        col("load.modify_date").alias("loaded_at"),
        loaded.alias("loaded_count"),
        state.otherwise("current").alias("state"),
    )
