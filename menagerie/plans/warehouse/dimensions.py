"""Dimensional models built from staging data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from menagerie import datasets
from menagerie.datasets import Dataset
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import read_inserts, read_links
from menagerie.sources.tables import SnapshotTable
from menagerie.sources.workspace import materialize, resolve_workspace


def creature_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one row per listed creature, with its latest species and generation, its types and its move count."""

    def read_latest_values(dataset: Dataset, key_col: str, value_col: str) -> DataFrame:
        inserts = read_inserts(spark, data_dir, dataset).dropna(
            subset=[key_col, value_col]
        )
        return first_per_group(
            inserts, [key_col], [desc("modify_date"), value_col]
        ).select(key_col, value_col)

    staged = read_inserts(spark, data_dir, datasets.CREATURES).dropna(subset="name")
    creatures = staged.groupBy(col("name").alias("creature_name")).agg(
        F.min("modify_date").alias("first_loaded_at")
    )
    generations = read_latest_values(
        datasets.GENERATIONS_SPECIES, "specie_id", "generation_name"
    )
    species = read_latest_values(
        datasets.CREATURES_SPECIES, "creature_name", "specie_id"
    )
    species = join_lookup(species, generations, ["specie_id"], "left")
    type_names = array_join(sort_array(collect_list("creature_type")), "|").alias(
        "type_names"
    )
    types = (
        read_links(spark, data_dir, datasets.CREATURES_TYPES)
        .groupBy("creature_name")
        .agg(type_names)
    )
    move_count = count("*").alias("move_count")
    moves = (
        read_links(spark, data_dir, datasets.CREATURES_MOVES)
        .groupBy("creature_name")
        .agg(move_count)
    )
    for attributes in (species, types, moves):
        creatures = creatures.join(attributes, "creature_name", "left")

    dimension = SnapshotTable(
        resolve_workspace(spark, "creature_dimension", work_dir) / "dim_creature",
        "creature_name string, first_loaded_at timestamp, specie_id bigint, generation_name string, "
        "type_names string, move_count bigint",
    )
    dimension.replace(creatures.fillna({"move_count": 0}))
    return dimension.read()


def star_schema_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the learned-move fact table and its creature and move dimensions, and return them joined."""
    workspace = resolve_workspace(spark, "star_schema_moves", work_dir)
    natural_key = ["creature_name", "move_name"]
    inserts = read_inserts(spark, data_dir, datasets.CREATURES_MOVES).dropna(
        subset=natural_key
    )
    facts = materialize(
        inserts.groupBy(*natural_key).agg(
            count_distinct("filename", "modify_date").alias("load_count")
        )
    )

    dimensions = {
        datasets.CREATURES: Dimension(workspace, "creature"),
        datasets.MOVES: Dimension(workspace, "move"),
    }
    run_concurrently(
        spark,
        (
            partial(dimension.extend, read_inserts(spark, data_dir, dataset), facts)
            for dataset, dimension in dimensions.items()
        ),
    )

    fact_table = SnapshotTable(
        workspace / "fact_learned_move",
        "creature_key bigint, move_key bigint, load_count bigint",
    )
    for dimension in dimensions.values():
        facts = facts.join(dimension.read(), dimension.name, "left")
    fact_table.replace(facts)

    result = fact_table.read()
    run_concurrently(
        spark,
        (
            partial(dimension.check_references, result)
            for dimension in dimensions.values()
        ),
    )
    for dimension in dimensions.values():
        result = result.join(dimension.read(), dimension.key)
    return result.select(
        *natural_key,
        "creature_key",
        "move_key",
        "load_count",
        "creature_listed",
        "move_listed",
    )


class Dimension:
    """A dimension table that maps each name to a stable, unique surrogate key."""

    def __init__(self, workspace: Folder, entity: str):
        self.name = f"{entity}_name"
        self.key = f"{entity}_key"
        self.listed = f"{entity}_listed"
        schema = f"{self.key} bigint, {self.name} string, {self.listed} boolean"
        self._table = SnapshotTable(workspace / f"dim_{entity}", schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def extend(self, entities: DataFrame, facts: DataFrame) -> None:
        """Upsert the names from an entity list, plus inferred members that appear only in the facts.

        New keys increase from the current maximum. Unlike hashes they cannot collide, and they require no sort.
        """
        existing = self.read()
        listed = entities.select(
            col("name").alias(self.name), lit(True).alias(self.listed)
        ).dropna()
        referenced = facts.select(self.name, lit(False).alias(self.listed))
        members = union_by_name([existing, listed, referenced]).groupBy(self.name)
        members = members.agg(
            F.max(self.key).alias(self.key), bool_or(self.listed).alias(self.listed)
        )
        key_offset = (existing.agg(F.max(self.key)).first()[0] or 0) + 1
        new_key = monotonically_increasing_id() + key_offset
        self._table.replace(members.withColumn(self.key, coalesce(self.key, new_key)))

    def check_references(self, facts: DataFrame) -> None:
        """Check referential integrity, raising ValueError if a fact's foreign key is missing from this dimension."""
        orphan = (
            facts.select(self.key)
            .distinct()
            .join(self.read(), self.key, "left_anti")
            .first()
        )
        if orphan is not None:
            raise ValueError(
                f"a fact has {self.key} {orphan[0]}, which its dimension lacks"
            )
