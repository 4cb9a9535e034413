"""Streaming jobs for the daily check of each catalog's reported generation count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trunc, when

from menagerie.functions.json_text import extract_integer_field, json_integer
from menagerie.functions.times import utc_date
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.plans.extraction.documents import parse_json_responses
from menagerie.sources.inputs import stream_table
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import UpsertTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.runner import run_available_now


def generation_count_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log each check once with the count reported by the API. Checks without a count are logged as failures."""
    workspace = resolve_workspace(spark, "generation_count_check", work_dir)
    schema = "check_id bigint, catalog string, check_date date, generation_count bigint, outcome string"
    check_log = PartitionedTable(
        workspace / "check_log",
        schema,
        trunc("check_date", "month"),
        sorted_by="check_date",
    )
    outcome = when(col("generation_count").isNull(), "failure").otherwise("success")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checks_df = repartition_small_scan(batch_df, "check_id").withColumn(
            "generation_count", extract_integer_field("body", "count")
        )
        checks_df = (
            checks_df.drop("body")
            .distinct()
            .withColumns({"check_date": utc_date("checked_at"), "outcome": outcome})
        )
        with workspace.draft() as scratch:
            check_log.append(check_log.unseen(checks_df, scratch, key=["check_id"]))

    run_available_now(
        stream_table(spark, data_dir, "count_checks"),
        process_batch,
        workspace,
        "check_log",
    )
    return check_log.read()


def stream_generation_count_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of checks whose count differs from the catalog's previous successful check.

    A late-arriving check can introduce or invalidate a later change, so each batch recomputes the affected catalogs,
    starting from each catalog's earliest new check.
    """
    workspace = resolve_workspace(spark, "generation_count_changes", work_dir)
    check_schema = "check_id bigint, catalog string, checked_at timestamp"
    checks_table = PartitionedTable.by_key(
        workspace / "successful_checks",
        f"{check_schema}, generation_count bigint",
        "catalog",
    )
    changes_table = UpsertTable(
        workspace / "count_changes",
        f"{check_schema}, previous_count bigint, generation_count bigint",
        key=["check_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = parse_json_responses(
            repartition_small_scan(batch_df, "check_id"), "struct<count:variant>"
        )
        counts_df = responses_df.withColumn(
            "generation_count", json_integer("payload.count")
        ).select(*checks_table.columns)
        with workspace.draft() as scratch:
            new_df = checks_table.unseen(
                counts_df.dropna().distinct(), scratch, key=["check_id"]
            )
            recompute_changes(new_df, batch_id)
            checks_table.append(new_df)

    def recompute_changes(new_df: DataFrame, batch_id: int) -> None:
        cutoffs_df = new_df.groupBy("catalog").agg(
            F.min("checked_at").alias("reopened_at")
        )
        needs_recompute = col("checked_at") >= col("reopened_at")
        existing_df = join_lookup(checks_table.near(new_df), cutoffs_df, ["catalog"])
        latest_first = [desc("checked_at"), desc("check_id")]
        baseline_df = first_per_group(
            existing_df.filter(~needs_recompute), ["catalog"], latest_first
        )
        existing_changes_df = changes_table.matching(
            cutoffs_df, ["catalog"], before=batch_id
        )
        stale_df = join_lookup(existing_changes_df, cutoffs_df, ["catalog"]).filter(
            needs_recompute
        )
        changes_table.upsert(
            detect_count_changes(
                union_by_name(
                    [baseline_df, existing_df.filter(needs_recompute), new_df]
                )
            ),
            batch_id,
            stale_df,
        )

    run_available_now(
        stream_table(spark, data_dir, "count_checks"),
        process_batch,
        workspace,
        "count_changes",
    )
    return changes_table.read()


def detect_count_changes(checks_df: DataFrame) -> DataFrame:
    """Return the checks whose ``generation_count`` differs from the same catalog's ``previous_count``."""
    lagged_df = scan_in_order(
        checks_df,
        group=["catalog"],
        order=["checked_at", "check_id"],
        slice_by=time_slice("checked_at"),
        previous={"previous_count": "generation_count"},
    )
    return lagged_df.filter(col("generation_count") != col("previous_count"))
