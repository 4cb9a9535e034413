"""Incrementally maintained tables and marts, deduplicated across loads so that each creature is counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from menagerie.datasets import (
    CREATURES_MOVES,
    CREATURES_SPECIES,
    CREATURES_TYPES,
    GENERATIONS_SPECIES,
    Dataset,
)
from menagerie.operators.ranking import add_rank_deltas
from menagerie.operators.sets import union_by_name
from menagerie.plans.warehouse.core import cast_to_core_types
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import stream_inserts, get_table_size_bytes
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import AppendTable, SnapshotTable, UpsertTable
from menagerie.sources.workspace import materialize, resolve_workspace
from menagerie.streaming.runner import (
    ApplyBatch,
    run_available_now,
    append_deduplicated_stream,
)


def promote_deduplicated(
    inserts: DataFrame,
    dataset: Dataset,
    workspace: Folder,
    then: ApplyBatch | None = None,
    input_bytes: int = 0,
) -> AppendTable:
    """Promote a dataset to core, deduplicating across batches, and pass each batch's new rows to ``then``."""
    core = AppendTable(workspace / "distinct_core" / dataset.name, dataset.core_schema)
    append_deduplicated_stream(
        cast_to_core_types(inserts, dataset),
        core,
        workspace,
        f"promote_once_{dataset.name}",
        then,
        input_bytes,
    )
    return core


def stream_promote_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append creature-move pairs to core, skipping any that already exist."""
    workspace = resolve_workspace(spark, "promote_once", work_dir)
    inserts = stream_inserts(spark, data_dir, CREATURES_MOVES)
    input_bytes = get_table_size_bytes(spark, data_dir, CREATURES_MOVES.feed)
    return promote_deduplicated(
        inserts, CREATURES_MOVES, workspace, input_bytes=input_bytes
    ).read()


def stream_moves_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a materialized mart of each move's distinct learner count and its deltas from the adjacent ranks.

    Each refresh adds the batch's new learners to the previous snapshot's counts, without rescanning the stored pairs.
    """
    workspace = resolve_workspace(spark, "live_moves_statistics", work_dir)
    mart = SnapshotTable(
        workspace / "moves_statistics",
        "move_name string, learners bigint, delta_from_next_rank bigint, delta_from_previous_rank bigint",
    )

    def refresh_mart(new_pairs: DataFrame, batch_id: int) -> None:
        counts = union_by_name(
            [mart.read(before=batch_id), new_pairs.withColumn("learners", lit(1))]
        )
        counts = counts.groupBy("move_name").agg(F.sum("learners").alias("learners"))
        mart.replace(add_rank_deltas(counts, "move_name", "learners"), batch_id)

    inserts = stream_inserts(spark, data_dir, CREATURES_MOVES).dropna(
        subset=CREATURES_MOVES.core_columns
    )
    input_bytes = get_table_size_bytes(spark, data_dir, CREATURES_MOVES.feed)
    promote_deduplicated(
        inserts, CREATURES_MOVES, workspace, then=refresh_mart, input_bytes=input_bytes
    )
    return mart.read()


def stream_types_generations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain distinct creature counts per type and generation from three feeds that advance independently."""
    workspace = resolve_workspace(spark, "live_types_generations", work_dir)
    counts = MembershipCounts(workspace)
    feeds = (
        stream_inserts(spark, data_dir, dataset).select(
            lit(dataset.name).alias("dataset"), *dataset.core_columns
        )
        for dataset in counts.links
    )
    run_available_now(
        union_by_name(feed.dropna() for feed in feeds),
        counts.apply,
        workspace,
        "memberships",
    )
    return counts.cells.read()


class MembershipCounts:
    """An incremental join of the type, species and generation link tables.

    Every distinct link is retained indefinitely so that it can match late-arriving rows. A batch joins only its new
    links with the stored ones, and adds only memberships that have not been counted yet. Links are bucketed by join
    key, so a batch reads only the buckets containing its keys.
    """

    CELL = ["creature_type", "generation_name"]

    def __init__(self, workspace: Folder):
        def make_link_table(dataset: Dataset, key: str) -> PartitionedTable:
            return PartitionedTable.by_key(
                workspace / "links" / f"{dataset.name}_by_{key}",
                dataset.core_schema,
                key,
            )

        self._work = workspace
        self.links = {
            CREATURES_TYPES: make_link_table(CREATURES_TYPES, "creature_name"),
            CREATURES_SPECIES: make_link_table(CREATURES_SPECIES, "creature_name"),
            GENERATIONS_SPECIES: make_link_table(GENERATIONS_SPECIES, "specie_id"),
        }
        self._varieties = make_link_table(CREATURES_SPECIES, "specie_id")
        key_schema = "creature_type string, generation_name string"
        self.members = PartitionedTable.by_key(
            workspace / "members",
            f"{key_schema}, creature_name string",
            "creature_name",
        )
        self.cells = UpsertTable(
            workspace / "cells", f"{key_schema}, creature_count bigint", key=self.CELL
        )

    def apply(self, inserts: DataFrame, batch_id: int) -> None:
        """Process a batch of links from any of the three feeds, identified by the ``dataset`` column.

        Derived rows are written before their source rows. After an interruption, the source rows are still treated as
        new and are reprocessed, so no updates are lost.
        """
        spark = inserts.sparkSession
        with self._work.draft() as temp_dir:

            def get_new_links(dataset: Dataset, table: PartitionedTable) -> DataFrame:
                links = (
                    inserts.filter(col("dataset") == dataset.name)
                    .select(*table.columns)
                    .distinct()
                )
                return table.unseen(links, temp_dir)

            tables = [*self.links.items(), (CREATURES_SPECIES, self._varieties)]
            new_links = run_concurrently(
                spark, (partial(get_new_links, *entry) for entry in tables)
            )
            new_members = self.members.unseen(
                self._reached_by(*new_links[:3], temp_dir), temp_dir
            )
            deltas = new_members.withColumn("creature_count", lit(1))
            grouped = union_by_name(
                [self.cells.matching(deltas, self.CELL, before=batch_id), deltas]
            ).groupBy(*self.CELL)
            self.cells.upsert(
                grouped.agg(F.sum("creature_count").alias("creature_count")), batch_id
            )
            self.members.append(new_members)
            run_concurrently(
                spark,
                (
                    partial(table.append, rows)
                    for (_, table), rows in zip(tables, new_links)
                ),
            )

    def _reached_by(
        self,
        types: DataFrame,
        species: DataFrame,
        generations: DataFrame,
        temp_dir: Folder,
    ) -> DataFrame:
        """Return the distinct memberships that involve at least one of the new links."""
        lookup_types, lookup_species, lookup_generations = (
            table.near for table in self.links.values()
        )

        def join_generations(df: DataFrame) -> DataFrame:
            return df.join(
                union_by_name([generations, lookup_generations(df)]), "specie_id"
            )

        type_species = materialize(
            types.join(
                union_by_name([species, lookup_species(types)]), "creature_name"
            ),
            temp_dir,
        )
        creature_gens = [
            join_generations(species),
            self._varieties.near(generations).join(generations, "specie_id"),
        ]
        creature_gens = materialize(union_by_name(creature_gens), temp_dir)
        memberships = union_by_name(
            [
                join_generations(type_species),
                creature_gens.join(lookup_types(creature_gens), "creature_name"),
            ]
        )
        return memberships.select(*self.members.columns).distinct()
