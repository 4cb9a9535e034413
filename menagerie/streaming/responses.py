"""Process API responses while their crawls are still running. Responses logged more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from menagerie.functions.json_text import is_json_object
from menagerie.functions.times import interval_start
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.sets import union_by_name
from menagerie.plans.extraction.documents import parse_json_responses
from menagerie.sources.inputs import stream_table
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import UpsertTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.runner import run_available_now

_MOVE_SCHEMA = "struct<name:string,learned_by_creature:array<struct<name:string>>>"


def stream_extract_learners(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten each incoming move document and store one row per learner."""
    workspace = resolve_workspace(spark, "extract_learners", work_dir)
    learners = PartitionedTable.by_run(
        workspace / "learners",
        "response_id bigint, position int, run_id bigint, creature_name string, move_name string",
    )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        moves = parse_json_responses(
            repartition_small_scan(responses, "response_id"), _MOVE_SCHEMA
        ).select(
            "response_id",
            "run_id",
            col("payload.name").alias("move_name"),
            col("payload.learned_by_creature.name").alias("names"),
        )
        rows = moves.distinct().select(
            "*", posexplode("names").alias("position", "creature_name")
        )
        with workspace.draft() as temp_dir:
            learners.append(
                learners.unseen(
                    rows.drop("names"), temp_dir, key=["response_id", "position"]
                )
            )

    # Parse only bodies that contain the array's field name, or Unicode escapes that could encode it.
    is_move_candidate = col("body").contains("learned_by_creature") | col(
        "body"
    ).contains("\\u")
    responses = stream_table(spark, data_dir, "api_responses").filter(is_move_candidate)
    run_available_now(
        responses.select("response_id", "run_id", "body"),
        process_batch,
        workspace,
        "learners",
    )
    return learners.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain request, retry and failure counts and the maximum latency per run and five-minute window.

    A window's metrics are updated whenever a response for it arrives, however late.
    """
    workspace = resolve_workspace(spark, "fetch_health", work_dir)
    window_key = ["run_id", "window_start"]
    metrics_schema = "run_id bigint, window_start timestamp, requests bigint, retries bigint, failures bigint, max_elapsed_ms int"
    processed = PartitionedTable.by_day(
        workspace / "counted", f"response_id bigint, {metrics_schema}", "window_start"
    )
    health = UpsertTable(workspace / "fetch_health", metrics_schema, key=window_key)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        with workspace.draft() as temp_dir:
            new_rows = processed.unseen(
                _with_response_metrics(responses).distinct(),
                temp_dir,
                key=["response_id"],
            )
            grouped = union_by_name(
                [health.matching(new_rows, window_key, before=batch_id), new_rows]
            ).groupBy(*window_key)
            sums = (
                F.sum(name).alias(name) for name in ("requests", "retries", "failures")
            )
            health.upsert(
                grouped.agg(*sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")),
                batch_id,
            )
            # Mark responses as processed only after their metrics are stored.
            processed.append(new_rows)

    run_available_now(
        stream_table(spark, data_dir, "api_responses").drop("url", "worker", "status"),
        process_batch,
        workspace,
        "fetch_health",
    )
    return health.read()


def _with_response_metrics(responses: DataFrame) -> DataFrame:
    """Return each response's contribution to the metrics of its window."""
    return repartition_small_scan(responses, "response_id").select(
        "response_id",
        "run_id",
        interval_start("requested_at").alias("window_start"),
        lit(1).cast("bigint").alias("requests"),
        (col("attempt") > 1).cast("bigint").alias("retries"),
        (~is_json_object("body")).cast("bigint").alias("failures"),
        col("elapsed_ms").alias("max_elapsed_ms"),
    )
