"""Unions and null-safe, skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per key, such as its own aggregates.

    Spark's skew join optimization applies only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join next to an aggregation on the same key violates both conditions. A
    null-safe join is partitioned by different expressions, so it satisfies them.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``."""
    return join_lookup(df, other_df.select(*key).distinct(), key, "left_semi")


def unseen(df: DataFrame, stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored_df``, which may be much larger than ``df``.

    A plain anti-join would shuffle the whole stored table. Semi-joining it to the incoming keys first lets Spark
    avoid that shuffle whenever those keys are small enough to broadcast.
    """
    existing_keys = semi_join(stored_df, df, key).select(*key).distinct()
    return join_lookup(df, existing_keys, key, "left_anti")


def filter_to_range_of(
    stored_df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``stored_df`` to the min/max range of ``column`` in ``reference_df``.

    The bounds are pushed down as literals, so the Parquet reader skips files and row groups outside the range.
    """
    # Arrow preserves time zones, so timestamp bounds do not depend on the driver's local time zone.
    bounds = (
        reference_df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .toArrow()
        .to_pylist()[0]
    )
    return stored_df.filter(col(column).between(bounds["low"], bounds["high"]))
