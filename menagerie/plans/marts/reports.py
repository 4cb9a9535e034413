"""Jobs that build the marts from the staging change feeds, and reports across all four marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
)

from menagerie.datasets import CREATURES_TYPES, REPORTED_GENERATIONS
from menagerie.functions.times import utc_date
from menagerie.operators.ranking import add_rank_deltas
from menagerie.operators.sets import semi_join, union_by_name
from menagerie.plans.marts.definitions import (
    MOVES_MART,
    RANKED_MARTS,
    STATS_MART,
    TYPES_GENERATIONS_MART,
    TYPES_MART,
    CoreReader,
    Mart,
    generation_column,
)
from menagerie.plans.warehouse.core import build_core_rows, read_core
from menagerie.plans.warehouse.layers import source_catalog
from menagerie.sources.inputs import read_inserts


def types_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per type, sorted descending, with deltas to the next and previous rank."""
    return TYPES_MART.publish(partial(read_core, spark, data_dir))


def moves_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures that learn each move, sorted descending, with deltas to the next and previous rank."""
    return MOVES_MART.publish(partial(read_core, spark, data_dir))


def stats_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creatures by the sum of their stats in the core layer, highest first."""
    return STATS_MART.publish(partial(read_core, spark, data_dir))


def types_generations_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures by type, with a column for each of the first eight generations."""
    return TYPES_GENERATIONS_MART.publish(partial(read_core, spark, data_dir))


def catalog_types_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the types mart per catalog, using only its latest load so that reloads do not inflate the counts."""
    inserts = read_inserts(spark, data_dir, CREATURES_TYPES)
    inserts = inserts.select(
        source_catalog(), "modify_date", *CREATURES_TYPES.core_columns
    )
    latest_loads = inserts.groupBy("catalog").agg(
        F.max("modify_date").alias("modify_date")
    )
    creature_types = semi_join(inserts, latest_loads, latest_loads.columns).distinct()
    counts = creature_types.groupBy("catalog", "creature_type").agg(
        count("*").alias("creature_count")
    )
    return add_rank_deltas(
        counts, "creature_type", "creature_count", within=["catalog"]
    )


def types_statistics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's cumulative end-of-day count in the types mart, for every day on which it increased."""
    core_rows = build_core_rows(
        read_inserts(spark, data_dir, CREATURES_TYPES), CREATURES_TYPES
    )
    daily_counts = core_rows.groupBy(
        "creature_type", utc_date("batch_start").alias("day")
    ).agg(count("*").alias("added"))
    # There is one row per type and day, so window partition size is bounded by the number of days.
    return daily_counts.withColumn(
        "creature_count",
        F.sum("added").over(Window.partitionBy("creature_type").orderBy("day")),
    )


def marts_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each mart with their primary measure."""
    return get_top_rows(partial(read_core, spark, data_dir), 10)


def get_top_rows(core_reader: CoreReader, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each mart in its sort order. For the crosstab, ``amount`` is the row total."""
    by_key = asc_nulls_last("row_key")

    def select_top_n(mart: Mart, *order: Column) -> DataFrame:
        amount = sum(map(col, mart.measures))
        rows = mart.figures(core_reader).select(
            col(mart.key).alias("row_key"), amount.alias("amount")
        )
        # Each task keeps only its local top N, so the row_number window processes at most `limit` rows.
        rows = (
            rows.orderBy(*order)
            .limit(limit)
            .withColumn("position", row_number().over(Window.orderBy(*order)))
        )
        return rows.select(
            lit(mart.subject).alias("mart"), "position", "row_key", "amount"
        )

    ranked = [
        select_top_n(mart, desc_nulls_last("amount"), by_key) for mart in RANKED_MARTS
    ]
    return union_by_name([*ranked, select_top_n(TYPES_GENERATIONS_MART, by_key)])


def get_all_metrics(core_reader: CoreReader) -> DataFrame:
    """Return all mart measures in long format, omitting empty crosstab cells.

    The output columns are ``mart``, ``row_key``, ``column_key`` and ``amount``.
    """
    totals = [
        mart.figures(core_reader).select(
            lit(mart.subject), mart.key, lit("total"), *mart.measures
        )
        for mart in RANKED_MARTS
    ]
    crosstab = TYPES_GENERATIONS_MART
    columns = [
        col(generation_column(generation)).alias(generation)
        for generation in REPORTED_GENERATIONS
    ]
    cells = (
        crosstab.figures(core_reader)
        .unpivot(crosstab.key, columns, "generation", "amount")
        .filter(col("amount") > 0)
    )
    metric_dfs = [*totals, cells.select(lit(crosstab.subject), "*")]
    return union_by_name(
        df.toDF("mart", "row_key", "column_key", "amount") for df in metric_dfs
    )
