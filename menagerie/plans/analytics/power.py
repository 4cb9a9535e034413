"""Rankings and profiles of the creatures' current stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from menagerie.datasets import CREATURES_SPECIES, CREATURES_TYPES, GENERATIONS_SPECIES
from menagerie.operators.distribution import describe_integers
from menagerie.operators.ranking import add_rank_deltas, top_per_group
from menagerie.operators.sets import join_lookup
from menagerie.plans.warehouse.stats import read_current_stats, aggregate_total_power
from menagerie.sources.inputs import read_links


def power_ranking_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all creatures by current total power, with the deltas from the adjacent ranks."""
    totals = aggregate_total_power(read_current_stats(spark, data_dir)).drop(
        "stat_count"
    )
    return add_rank_deltas(totals, "creature_name", "total_power", rank_as="power_rank")


def strongest_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creatures per type by current total power."""
    totals = aggregate_total_power(read_current_stats(spark, data_dir))
    members = join_lookup(
        read_links(spark, data_dir, CREATURES_TYPES), totals, ["creature_name"]
    )
    strongest = top_per_group(
        members, ["creature_type"], [desc("total_power"), "creature_name"], 10
    )
    return strongest.select("creature_type", "position", "creature_name", "total_power")


def generation_stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median of each characteristic per generation."""
    species = read_links(spark, data_dir, CREATURES_SPECIES)
    members = (
        species.join(read_links(spark, data_dir, GENERATIONS_SPECIES), "specie_id")
        .drop("specie_id")
        .distinct()
    )
    stats = read_current_stats(spark, data_dir).join(members, "creature_name")
    return describe_integers(
        stats, ["generation_name", "characteristic"], "power"
    ).withColumnsRenamed(
        {
            "count": "creature_count",
            "mean": "mean_power",
            "stddev": "stddev_power",
            "median": "median_power",
        }
    )
