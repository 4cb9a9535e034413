"""Creature membership in types, species and generations, deduplicated across all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    when,
)

from menagerie.datasets import CREATURES_SPECIES, CREATURES_TYPES, GENERATIONS_SPECIES
from menagerie.operators.graph import connected_components
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.inputs import read_inserts, read_links
from menagerie.sources.workspace import materialize


def type_generation_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct matches of creature, type, species and generation that lie behind the cross-tabulation."""
    types, species, generations = (
        read_inserts(spark, data_dir, dataset).select(*dataset.core_columns).distinct()
        for dataset in (CREATURES_TYPES, CREATURES_SPECIES, GENERATIONS_SPECIES)
    )
    memberships = species.join(generations, "specie_id").join(types, "creature_name")
    return memberships.select(
        "creature_name", "creature_type", "specie_id", "generation_name"
    )


def types_generations_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct creatures and species by type and generation, with subtotals and a grand total."""
    dimensions = ["creature_type", "generation_name"]
    memberships = type_generation_membership(spark, data_dir).dropna(subset=dimensions)
    # An all-null row does not affect the counts, but ensures a grand total row even when the input is empty.
    totals = (
        union_by_name([memberships, spark.range(1, numPartitions=1).select()])
        .cube(*dimensions)
        .agg(
            get(
                lit(["cell", "type", "generation", "all"]), grouping_id().cast("int")
            ).alias("grain"),
            count_distinct("creature_name").alias("creature_count"),
            count_distinct("specie_id").alias("species_count"),
        )
    )
    is_nonempty_or_total = (col("creature_count") > 0) | (col("grain") == "all")
    return totals.filter(is_nonempty_or_total).select(
        "grain", *dimensions, "creature_count", "species_count"
    )


def species_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group species linked by shared creatures into connected components, each keyed by its smallest species id."""
    links = read_links(spark, data_dir, CREATURES_SPECIES)
    # Linking a creature's species to the smallest one (its anchor) connects them without generating all pairs.
    anchors = links.groupBy("creature_name").agg(F.min("specie_id").alias("anchor"))
    edges = materialize(
        join_lookup(links, anchors, ["creature_name"])
        .groupBy("specie_id", "anchor")
        .count()
    )
    components = connected_components(
        edges.select("specie_id", "anchor")
    ).withColumnRenamed("node", "specie_id")

    # Count each creature only under its anchor species to avoid double counting.
    anchor_count = when(col("specie_id") == col("anchor"), col("count")).otherwise(0)
    species = (
        edges.groupBy("specie_id")
        .agg(F.sum(anchor_count).alias("creatures"))
        .join(components, "specie_id", "left")
    )
    species = species.withColumn("family_id", coalesce("root", "specie_id"))
    families = species.groupBy("family_id").agg(
        count("*").alias("family_species"), F.sum("creatures").alias("family_creatures")
    )
    return join_lookup(
        species.select("specie_id", "family_id"), families, ["family_id"]
    )
