"""Upsert the change feeds into current-state tables, so that reloads replace rows instead of appending them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from menagerie.datasets import CREATURES_MOVES, CREATURES_STATS, CREATURES_TYPES
from menagerie.operators.sets import semi_join, union_by_name
from menagerie.plans.warehouse.stats import (
    RECENCY_COLUMNS,
    STAT_KEY,
    get_current_stats,
    is_valid_stat,
    aggregate_total_power,
    filter_valid_stats,
)
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import stream_inserts, stream_table
from menagerie.sources.tables import AppendTable, UpsertTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.runner import run_available_now


def upsert_latest_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per creature and characteristic, and quarantine invalid rows."""
    workspace = resolve_workspace(spark, "latest_stats", work_dir)
    current_stats = _current_stats_table(workspace)
    quarantine = AppendTable(
        workspace / "unusable_stats",
        f"{CREATURES_STATS.staging_schema}, changed_at timestamp",
    )

    def process_batch(inserts: DataFrame, batch_id: int) -> None:
        upsert_valid = partial(
            current_stats.upsert,
            get_current_stats(filter_valid_stats(inserts)),
            batch_id,
        )
        quarantine_invalid = partial(
            quarantine.append, inserts.filter(~is_valid_stat()), batch_id
        )
        run_concurrently(spark, [upsert_valid, quarantine_invalid])

    run_available_now(
        stream_inserts(spark, data_dir, CREATURES_STATS),
        process_batch,
        workspace,
        "latest_stats",
    )
    return current_stats.read()


def stream_total_power(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the sum of each creature's current stats. A batch recomputes totals only for the creatures in it."""
    workspace = resolve_workspace(spark, "total_power", work_dir)
    current_stats = _current_stats_table(workspace)
    totals = UpsertTable(
        workspace / "total_power",
        "creature_name string, total_power bigint, stat_count bigint",
        key=["creature_name"],
    )

    def process_batch(stats: DataFrame, batch_id: int) -> None:
        current_stats.upsert(get_current_stats(stats), batch_id)
        totals.upsert(
            aggregate_total_power(
                current_stats.groups_touched_by(batch_id, ["creature_name"])
            ),
            batch_id,
        )

    stats = filter_valid_stats(stream_inserts(spark, data_dir, CREATURES_STATS)).select(
        *STAT_KEY, *RECENCY_COLUMNS
    )
    run_available_now(stats, process_batch, workspace, "total_power")
    return totals.read()


def apply_type_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the creature-type pairs that remain in staging after applying inserts and deletes.

    Each staged row has a net count of inserts minus deletes. Negative counts are retained because a delete may
    arrive before its insert.
    """
    workspace = resolve_workspace(spark, "type_changes", work_dir)
    pair_key = list(CREATURES_TYPES.core_columns)
    row_key = [*pair_key, "filename", "modify_date"]
    pair_schema = CREATURES_TYPES.core_schema
    net_counts = UpsertTable(
        workspace / "balances",
        f"{pair_schema}, filename string, modify_date timestamp, copies bigint",
        key=row_key,
    )
    live_pairs = UpsertTable(
        workspace / "live_pairs",
        f"{pair_schema}, live_rows bigint, last_loaded_at timestamp",
        key=pair_key,
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        previous_counts = net_counts.matching(changes, row_key, before=batch_id)
        net_counts.upsert(
            union_by_name([previous_counts, changes])
            .groupBy(*row_key)
            .agg(F.sum("copies").alias("copies")),
            batch_id,
        )
        live_groups = (
            net_counts.groups_touched_by(batch_id, pair_key)
            .filter(col("copies") > 0)
            .groupBy(*pair_key)
        )
        live_pairs.upsert(
            live_groups.agg(
                F.sum("copies").alias("live_rows"),
                F.max("modify_date").alias("last_loaded_at"),
            ),
            batch_id,
            replacing=live_pairs.matching(changes, pair_key, before=batch_id),
        )

    action = col("change_action")
    feed = stream_table(spark, data_dir, CREATURES_TYPES.feed).filter(
        action.isin("INSERT", "DELETE")
    )
    run_available_now(
        feed.select(
            *row_key, when(action == "INSERT", 1).otherwise(-1).alias("copies")
        ),
        process_batch,
        workspace,
        "changes",
    )
    return live_pairs.read()


def replace_by_latest_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep only the distinct creature-move pairs from each file's latest load, even if loads arrive out of order."""
    workspace = resolve_workspace(spark, "latest_load", work_dir)
    pair_key = ["filename", *CREATURES_MOVES.core_columns]
    load_key = ["filename", "modify_date"]
    latest_loads = UpsertTable(
        workspace / "latest_loads",
        "filename string, modify_date timestamp",
        key=["filename"],
        newest_by=["modify_date"],
    )
    pairs = UpsertTable(
        workspace / "creatures_moves",
        f"filename string, {CREATURES_MOVES.core_schema}, modify_date timestamp",
        key=pair_key,
    )

    def process_batch(inserts: DataFrame, batch_id: int) -> None:
        latest_loads.upsert(
            inserts.groupBy("filename").agg(F.max("modify_date").alias("modify_date")),
            batch_id,
        )
        latest = latest_loads.groups_touched_by(batch_id, ["filename"])
        stale_pairs = pairs.matching(latest, ["filename"], before=batch_id).join(
            latest, load_key, "left_anti"
        )
        pairs.upsert(
            semi_join(inserts, latest, load_key).distinct(),
            batch_id,
            replacing=stale_pairs,
        )

    run_available_now(
        stream_inserts(spark, data_dir, CREATURES_MOVES).select(
            *pair_key, "modify_date"
        ),
        process_batch,
        workspace,
        "latest_load",
    )
    return pairs.read()


def _current_stats_table(workspace: Folder) -> UpsertTable:
    """Return the current stats table. Upserts compare recency, not arrival order, so stale late rows are ignored."""
    schema = "creature_name string, characteristic string, power bigint, modify_date timestamp, changed_at timestamp"
    return UpsertTable(
        workspace / "current_stats", schema, key=STAT_KEY, newest_by=RECENCY_COLUMNS
    )
