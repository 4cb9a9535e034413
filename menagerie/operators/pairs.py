"""Generate pairs of members within a group, for pairwise reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from menagerie.sources.workspace import materialize

TILE_SIZE = 512


def pairs_within(
    df: DataFrame,
    group_col: str,
    member_col: str,
    left_filter: Column | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return member pairs per group as ``group_col``, ``a`` and ``b``, where ``a < b`` and ``a`` meets ``left_filter``.

    Members must be unique within a group. Each group's self-join is split into tiles of about ``tile_side`` members
    per side, each with its own join key. This distributes a hot group's pairs across the cluster, so no single task
    holds the whole group.
    """
    left_filter = lit(True) if left_filter is None else left_filter
    group_sizes = df.groupBy(group_col).agg(
        count_if(left_filter).alias("leaders"), count("*").alias("members")
    )
    df = df.join(
        materialize(group_sizes.filter((col("leaders") > 0) & (col("members") > 1))),
        group_col,
    )

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64(member_col), ceil(col(count_col) / tile_side))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / tile_side) - 1))

    join_keys = [group_col, "tile_row", "tile_column"]
    left = (
        df.filter(left_filter)
        .select(group_col, assign_tile("leaders"), explode_tiles("members"), member_col)
        .toDF(*join_keys, "a")
    )
    right = df.select(
        group_col, explode_tiles("leaders"), assign_tile("members"), member_col
    ).toDF(*join_keys, "b")
    # Force a sort-merge join: a broadcast join would keep a group's tiles in the task that exploded them.
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col("a") < col("b"))
        .select(group_col, "a", "b")
    )
