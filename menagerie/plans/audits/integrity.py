"""Referential integrity audits for links between datasets, which have no foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from menagerie import datasets
from menagerie.datasets import REPORTED_GENERATIONS, Dataset
from menagerie.operators.balance import small_tasks
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, semi_join, union_by_name
from menagerie.sources.inputs import (
    filter_inserts,
    read_inserts,
    read_table,
    get_table_size_bytes,
)
from menagerie.sources.workspace import materialize

# Maps each foreign key column to the entity dataset it references.
_REFERENCED_DATASETS = {
    "creature_name": datasets.CREATURES,
    "creature_type": datasets.TYPES,
    "move_name": datasets.MOVES,
    "generation_name": datasets.GENERATIONS,
}


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and species ids referenced by link rows but never loaded into the parent dataset, with row counts.

    Foreign keys and parent keys are unioned and compared in one aggregation. Spark would push an anti-join below the
    aggregation and then sort every row for a hot key in a single task.
    """
    species_dataset = datasets.GENERATIONS_SPECIES
    references = [
        (dataset, column)
        for dataset in datasets.LINK_DATASETS
        for column in dataset.core_columns
        if column in _REFERENCED_DATASETS
    ]
    references.append((datasets.CREATURES_SPECIES, "specie_id"))

    def read_keys(dataset: Dataset, column: str) -> DataFrame:
        parent_name = lit(_REFERENCED_DATASETS.get(column, species_dataset).name)
        df = read_inserts(spark, data_dir, dataset)
        return df.select(parent_name, col(column).cast("string")).toDF(
            "list", "missing_value"
        )

    listed_entities = filter_inserts(
        read_table(spark, data_dir, datasets.CREATURES.feed)
    )
    parent_keys = [
        listed_entities.select("dataset", "name").toDF("list", "missing_value"),
        read_keys(species_dataset, "specie_id"),
    ]
    foreign_keys = [
        read_keys(*ref).withColumn("reference", lit(index))
        for index, ref in enumerate(references)
    ]
    reference_counts = (
        struct(
            lit(dataset.name).alias("dataset"),
            lit(column).alias("column_name"),
            count_if(col("reference") == index).alias("row_count"),
        )
        for index, (dataset, column) in enumerate(references)
    )
    keys = (
        union_by_name([*parent_keys, *foreign_keys])
        .dropna(subset="missing_value")
        .groupBy("list", "missing_value")
    )
    keys = keys.agg(
        bool_or(isnull("reference")).alias("is_listed"),
        array(*reference_counts).alias("uses"),
    )
    orphans = (
        keys.filter(~col("is_listed"))
        .select("missing_value", inline("uses"))
        .filter(col("row_count") > 0)
    )
    feeds = (dataset.feed for dataset in (datasets.CREATURES, *datasets.LINK_DATASETS))
    with small_tasks(spark, get_table_size_bytes(spark, data_dir, *feeds)):
        return materialize(
            orphans.select("dataset", "column_name", "missing_value", "row_count")
        )


def entities_missing_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed types, moves and creatures that are missing from a mart, with one row per reason."""

    def tag_entities(df: DataFrame, column: str, tag: str) -> DataFrame:
        return df.select(
            lit(_REFERENCED_DATASETS[column].name).alias("dataset"),
            col(column).alias("name"),
            lit(tag).alias("fact"),
        )

    types, moves, stats, species, generations = (
        read_inserts(spark, data_dir, dataset)
        for dataset in (
            datasets.CREATURES_TYPES,
            datasets.CREATURES_MOVES,
            datasets.CREATURES_STATS,
            datasets.CREATURES_SPECIES,
            datasets.GENERATIONS_SPECIES,
        )
    )
    reported_generations = generations.filter(
        col("generation_name").isin(*REPORTED_GENERATIONS)
    )
    species = species.dropna(subset="specie_id")
    listed_entities = filter_inserts(
        read_table(spark, data_dir, datasets.CREATURES.feed)
    )
    tagged_entities = union_by_name(
        [
            listed_entities.select("dataset", "name", lit("listed").alias("fact")),
            tag_entities(types, "creature_type", "members"),
            tag_entities(moves, "move_name", "members"),
            tag_entities(stats, "creature_name", "stats"),
            tag_entities(types, "creature_name", "type"),
            tag_entities(species, "creature_name", "species"),
            tag_entities(
                semi_join(species, reported_generations, ["specie_id"]),
                "creature_name",
                "generation",
            ),
        ]
    )
    # Compute all of an entity's flags in one aggregation to avoid a separate join for each reason.
    tags = ("listed", "members", "stats", "type", "species", "generation")
    entities = tagged_entities.dropna().groupBy("dataset", "name")
    entities = entities.agg(*(bool_or(col("fact") == tag).alias(tag) for tag in tags))

    is_creature = col("dataset") == datasets.CREATURES.name
    reasons = {
        "no_members": col("dataset").isin(datasets.TYPES.name, datasets.MOVES.name)
        & ~col("members"),
        "no_stats": is_creature & ~col("stats"),
        "no_type": is_creature & ~col("type"),
        "no_species": is_creature & ~col("species"),
        "no_generation": is_creature & col("species") & ~col("generation"),
    }
    matched_reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in reasons.items()))
    )
    return entities.filter("listed").select(
        "dataset", "name", explode(matched_reasons).alias("reason")
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from the most frequent spelling only in case or spacing, and so split a mart's rows.

    To standardize them, join the link rows to this result on ``name`` and use ``usual_name``.
    """
    names = union_by_name(
        read_inserts(spark, data_dir, dataset).select(
            lit(column).alias("column_name"), col(column).alias("name")
        )
        for dataset in datasets.LINK_DATASETS
        for column in dataset.core_columns
        if column in _REFERENCED_DATASETS
    )
    spellings = (
        names.dropna().groupBy("column_name", "name").agg(count("*").alias("row_count"))
    )
    normalized_name = lower(trim(regexp_replace("name", "[ \N{NO-BREAK SPACE}]+", " ")))
    spellings = materialize(spellings.withColumn("folded", normalized_name))

    group_keys = ["column_name", "folded"]
    canonical = first_per_group(spellings, group_keys, [desc("row_count"), "name"])
    variants = join_lookup(
        spellings,
        canonical.select(*group_keys, col("name").alias("usual_name")),
        group_keys,
    )
    return variants.filter(col("name") != col("usual_name")).select(
        "column_name", "name", "usual_name", "row_count"
    )
