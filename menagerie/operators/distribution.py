"""Exact summary statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from menagerie.operators.ordered import scan_in_order, value_slice
from menagerie.operators.sets import join_lookup


def describe_integers(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``stddev`` and exact ``median`` per group. Input columns must not be null.

    Spark's built-in median buffers all of a group's values in one task's memory. This instead builds a histogram and
    uses its cumulative counts to locate the middle values.
    """
    value, group_size = col(column), col("count")
    histogram = df.groupBy(*group_cols, column).agg(count("*").alias("copies"))
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("copies").alias("count"),
        (
            F.sum(value.cast("decimal(19,0)") * col("copies")).cast("double")
            / F.sum("copies")
        ).alias("mean"),
    )
    ranked = scan_in_order(
        histogram,
        group_cols,
        [column],
        value_slice(column),
        running={"last_rank": "copies"},
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, value)).cast("double")

    lower_median = min_value_where(col("last_rank") * 2 >= group_size)
    upper_median = min_value_where(col("last_rank") * 2 > group_size)
    squared_deviations = F.sum(col("copies") * F.pow(value - col("mean"), 2))
    return (
        join_lookup(ranked, totals, group_cols)
        .groupBy(*group_cols, "count", "mean")
        .agg(
            sqrt(try_divide(squared_deviations, group_size - 1)).alias("stddev"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )
