"""Definitions of the four data marts. Each is written once in SQL, for use as a catalog view or on DataFrames.

Queries reference core tables through ``{dataset}`` placeholders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from menagerie import datasets
from menagerie.datasets import REPORTED_GENERATIONS, Dataset

CoreReader = Callable[[Dataset], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A data mart: ``aggregation`` computes the measures per ``key``, and ``presentation`` reads them as ``figures``."""

    name: str
    inputs: tuple[Dataset, ...]
    key: str
    measures: tuple[str, ...]
    aggregation: str
    presentation: str
    labels: Mapping[str, str]

    @property
    def subject(self) -> str:
        return self.name.removesuffix("_statistics")

    @property
    def query(self) -> str:
        return f"WITH figures AS ({self.aggregation}) {self.presentation}"

    def figures(self, core_reader: CoreReader) -> DataFrame:
        """Return only the key and measure columns, unsorted."""
        return self._run(self.aggregation, core_reader)

    def rows(self, core_reader: CoreReader) -> DataFrame:
        """Return the full mart, sorted."""
        return self._run(self.query, core_reader)

    def publish(self, core_reader: CoreReader) -> DataFrame:
        """Register the mart as a temp view, plus a ``<name>_report`` view with human-readable column names."""
        mart_df = self.rows(core_reader)
        mart_df.createOrReplaceTempView(self.name)
        mart_df.withColumnsRenamed(dict(self.labels)).createOrReplaceTempView(
            f"{self.name}_report"
        )
        return mart_df.sparkSession.table(self.name)

    def _run(self, query: str, core_reader: CoreReader) -> DataFrame:
        tables = {dataset.name: core_reader(dataset) for dataset in self.inputs}
        return tables[self.inputs[0].name].sparkSession.sql(query, **tables)


def build_popularity_mart(
    name: str, dataset: Dataset, key: str, measure: str, labels: Mapping[str, str]
) -> Mart:
    """Build a mart of row counts per key, sorted descending, with deltas to the next and previous rank.

    Deltas are computed in ascending order of count and key, with a null key last among ties.

    A window over all keys would run in a single task. Among keys with the same count, only the first and last can
    have a nonzero delta, so the window runs over the distinct counts (``levels``) instead. N rows produce fewer than
    sqrt(2N) distinct counts.
    """
    return Mart(
        name=name,
        inputs=(dataset,),
        key=key,
        measures=(measure,),
        aggregation=f"SELECT {key}, count(*) AS {measure} FROM {{{dataset.name}}} GROUP BY {key}",
        presentation=f"""
            SELECT {key}, {measure},
                   if({key} <=> last_key, level_above - {measure}, 0) AS delta_from_next_rank,
                   if({key} <=> first_key, {measure} - level_below, 0) AS delta_from_previous_rank
            FROM figures
            JOIN (
                SELECT {measure},
                       min({key}) AS first_key,
                       if(count({key}) = count(*), max({key}), NULL) AS last_key,
                       lead({measure}) OVER (ORDER BY {measure}) AS level_above,
                       lag({measure}) OVER (ORDER BY {measure}) AS level_below
                FROM figures
                GROUP BY {measure}
            ) AS levels USING ({measure})
            ORDER BY {measure} DESC, {key} NULLS LAST
        """,
        labels={
            **labels,
            "delta_from_next_rank": "Delta from next rank",
            "delta_from_previous_rank": "Delta from previous rank",
        },
    )


def generation_column(generation: str) -> str:
    """Return the crosstab column name for a generation."""
    return generation.replace("generation-", "gen_")


def build_crosstab_mart(generations: Sequence[str] = REPORTED_GENERATIONS) -> Mart:
    """Build a mart that counts joined type, species and generation rows by type, with one column per generation.

    Duplicate rows fan out, so a direct join would explode on a hot creature or species key. Instead, each side is
    pre-aggregated and the counts are multiplied, so every join has unique keys on one side. Rows from other
    generations count as 0 but still match, so their types appear in the output.

    The joins are null-safe only so that Spark can split skewed keys (see ``join_lookup``). Null keys never match.
    """
    columns = {generation_column(generation): generation for generation in generations}
    count_exprs = ", ".join(
        f"count_if(generation_name = '{name}') AS {column}"
        for column, name in columns.items()
    )
    weighted_sum_exprs = ", ".join(
        f"sum(copies * {column}) AS {column}" for column in columns
    )
    return Mart(
        name="types_generations_statistics",
        inputs=(
            datasets.CREATURES_TYPES,
            datasets.CREATURES_SPECIES,
            datasets.GENERATIONS_SPECIES,
        ),
        key="creature_type",
        measures=tuple(columns),
        aggregation=f"""
            WITH per_species AS (
                SELECT specie_id AS species, {count_exprs}
                FROM {{generations_species}}
                WHERE specie_id IS NOT NULL
                GROUP BY specie_id
            ), per_creature AS (
                SELECT creature_name AS creature, {weighted_sum_exprs}
                FROM (SELECT creature_name, specie_id, count(*) AS copies FROM {{creatures_species}} GROUP BY ALL)
                JOIN per_species ON specie_id <=> species
                WHERE creature_name IS NOT NULL
                GROUP BY creature_name
            )
            SELECT creature_type, {weighted_sum_exprs}
            FROM (SELECT creature_name, creature_type, count(*) AS copies FROM {{creatures_types}} GROUP BY ALL)
            JOIN per_creature ON creature_name <=> creature
            GROUP BY creature_type
        """,
        presentation="SELECT * FROM figures ORDER BY creature_type NULLS LAST",
        labels={
            "creature_type": "Creature Type",
            **{name: name.removeprefix("gen_").upper() for name in columns},
        },
    )


TYPES_MART = build_popularity_mart(
    "types_statistics",
    datasets.CREATURES_TYPES,
    key="creature_type",
    measure="creature_count",
    labels={"creature_type": "Creature Type", "creature_count": "Number of creatures"},
)
MOVES_MART = build_popularity_mart(
    "moves_statistics",
    datasets.CREATURES_MOVES,
    key="move_name",
    measure="attack_usage",
    labels={"move_name": "Move name", "attack_usage": "Attack usage"},
)
STATS_MART = Mart(
    name="stats_statistics",
    inputs=(datasets.CREATURES_STATS,),
    key="creature_name",
    measures=("total_power",),
    aggregation="SELECT creature_name, sum(power) AS total_power FROM {creatures_stats} GROUP BY creature_name",
    presentation="SELECT * FROM figures ORDER BY total_power DESC NULLS LAST, creature_name NULLS LAST",
    labels={"creature_name": "Creature", "total_power": "Total power"},
)
TYPES_GENERATIONS_MART = build_crosstab_mart()

RANKED_MARTS = (TYPES_MART, MOVES_MART, STATS_MART)
ALL_MARTS = (*RANKED_MARTS, TYPES_GENERATIONS_MART)
