"""Merge, deduplicate and diff reloads of the creature-move file, which plain promotion appends as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, when

from menagerie.datasets import CREATURES_MOVES
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.operators.sets import union_by_name
from menagerie.plans.warehouse.core import read_core
from menagerie.sources.inputs import read_inserts
from menagerie.sources.landing import (
    is_dataset_file,
    parse_rows_by_position,
    read_uploads,
)
from menagerie.sources.tables import AppendTable, SnapshotTable
from menagerie.sources.workspace import materialize, resolve_workspace

PAIR_KEY = list(CREATURES_MOVES.core_columns)
LOAD_KEY = ["filename", "modify_date"]


def merge_new_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the landed creature-move files into a core table seeded from staging, inserting only missing pairs.

    Each pair in the merged table is reported as ``inserted``, ``matched`` or ``kept``.
    """
    workspace = resolve_workspace(spark, "merge_moves", work_dir)
    target = AppendTable(workspace / "creatures_moves", CREATURES_MOVES.core_schema)
    if not target.batches():
        target.append(
            read_inserts(spark, data_dir, CREATURES_MOVES).select(*PAIR_KEY).distinct(),
            target.next_batch(),
        )

    files = read_uploads(spark, data_dir, is_dataset_file("path", [CREATURES_MOVES]))
    source = parse_rows_by_position(
        files.select("landed_at", "content"), CREATURES_MOVES
    )
    # A single aggregation does a null-safe match of source and target and deduplicates before the shuffle.
    pairs = union_by_name(
        [target.read().withColumn("is_stored", lit(True)), source]
    ).groupBy(*PAIR_KEY)
    outcome = (
        when(count("is_stored") == 0, "inserted")
        .when(count("landed_at") == 0, "kept")
        .otherwise("matched")
    )
    merged = materialize(
        pairs.agg(outcome.alias("outcome"), F.min("landed_at").alias("first_landed_at"))
    )
    target.append(merged.filter(col("outcome") == "inserted"), target.next_batch())
    return merged


def compact_core_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the core creature-move table and report the number of rows removed per move.

    The result is written as a new table version, so the previous one stays current until the rewrite completes.
    """
    workspace = resolve_workspace(spark, "compact_moves", work_dir)
    core = SnapshotTable(workspace / "creatures_moves", CREATURES_MOVES.core_schema)
    if core.version() < 0:
        core.replace(read_core(spark, data_dir, CREATURES_MOVES))
    original = core.read()
    core.replace(original.distinct())

    combined = union_by_name(
        [
            original.withColumn("before", lit(True)),
            core.read().withColumn("after", lit(True)),
        ]
    )
    return combined.groupBy("move_name").agg(
        count("before").alias("rows_before"),
        count("after").alias("rows_after"),
        (count("before") - count("after")).alias("rows_removed"),
    )


def moves_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature-move pairs added or removed between consecutive loads of each file."""
    inserts = read_inserts(spark, data_dir, CREATURES_MOVES).select(
        *LOAD_KEY, *PAIR_KEY
    )
    loads = scan_in_order(
        inserts.select(*LOAD_KEY).distinct(),
        group=["filename"],
        order=["modify_date"],
        slice_by=time_slice("modify_date"),
        previous={"earlier": "modify_date"},
    )
    # Explode both timestamps so that each comparison joins to the rows of both loads.
    comparisons = loads.filter(col("earlier").isNotNull()).select(
        "filename",
        "earlier",
        col("modify_date").alias("later"),
        explode(array("earlier", "modify_date")).alias("compared"),
    )
    joined = inserts.withColumnRenamed("modify_date", "compared").join(
        comparisons, ["filename", "compared"]
    )
    pairs = joined.groupBy("filename", "earlier", "later", *PAIR_KEY).agg(
        bool_or(col("compared") == col("earlier")).alias("was_there"),
        bool_or(col("compared") == col("later")).alias("is_there"),
    )
    return pairs.filter(col("was_there") != col("is_there")).select(
        "filename",
        col("later").alias("modify_date"),
        *PAIR_KEY,
        when(col("is_there"), "added").otherwise("removed").alias("change_kind"),
        col("earlier").alias("previous_modify_date"),
    )
