"""Top-N rows per group, ranks, and deltas between adjacent rows in a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from menagerie.operators.ordered import scan_in_order, value_slice


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark limits each task's output to ``n`` rows per group before the shuffle, so hot groups stay small.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def add_rank_deltas(
    df: DataFrame,
    name_col: str,
    measure_col: str,
    within: Sequence[str] = (),
    rank_as: str | None = None,
) -> DataFrame:
    """Add each row's deltas to its adjacent rows, in ascending order of ``measure_col`` and then ``name_col``.

    ``delta_from_next_rank`` and ``delta_from_previous_rank`` are the absolute differences to the next and previous
    rows, or null if there is no such row. ``rank_as`` names an optional column for the descending rank, which is
    equal for ties. Names must be unique within a ranking, and a null name sorts last. The measure must be an integer;
    neither it nor the ``within`` columns may be null.

    The input rows are never sorted. Among rows tied on a value, only the first and last by name can have a nonzero
    delta, so it is enough to sort the distinct values and join them back.
    """
    measure = col(measure_col)
    distinct_values = df.groupBy(*within, measure_col).agg(
        F.min(name_col).alias("_first_name"),
        when(count(name_col) == count("*"), F.max(name_col)).alias("_last_name"),
        count("*").alias("_size"),
    )
    distinct_values = scan_in_order(
        distinct_values,
        within,
        [measure.desc()],
        value_slice(measure_col),
        previous={"_level_above": measure_col},
        following={"_level_below": measure_col},
        running={"_rows_from_top": "_size"} if rank_as else None,
    )
    is_first, is_last = (
        col(name_col).eqNullSafe(col(bound_col))
        for bound_col in ("_first_name", "_last_name")
    )
    rank_cols = (
        [(col("_rows_from_top") - col("_size") + 1).alias(rank_as)] if rank_as else []
    )
    return df.join(distinct_values, [*within, measure_col]).select(
        *df.columns,
        *rank_cols,
        when(is_last, col("_level_above") - measure)
        .otherwise(0)
        .alias("delta_from_next_rank"),
        when(is_first, measure - col("_level_below"))
        .otherwise(0)
        .alias("delta_from_previous_rank"),
    )
