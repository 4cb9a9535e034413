"""``lag``, ``lead`` and running sums for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lead, lit, shiftright, when

from menagerie.functions.times import MINUTE, interval_start


def time_slice(column: str) -> Column:
    """Return a slice key for rows ordered by timestamp. Each slice spans ten minutes, giving about 50,000 per year."""
    return interval_start(column, 10 * MINUTE)


def value_slice(column: str) -> Column:
    """Return a slice key for rows ordered by distinct integers. Each slice spans about two million values."""
    return shiftright(column, 21)


def scan_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column | None,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add lag, lead and inclusive running sum columns within each group.

    ``previous`` (lag), ``following`` (lead) and ``running`` (sum) map output column names to their inputs.
    ``order`` must have no ties within a group.

    A plain window processes a whole group in one task. ``slice_by`` instead splits each group into contiguous slices,
    such as time intervals, and must never be null. Slices are processed independently, and only their first and last
    rows are colocated to propagate values across slice boundaries. If the groups are known to be small, pass
    ``None`` to use a plain window, which needs fewer shuffles.
    """
    previous, following, running = previous or {}, following or {}, running or {}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **{name: lag(value).over(window) for name, value in previous.items()},
            **{name: lead(value).over(window) for name, value in following.items()},
            **{
                name: F.sum(value).over(_cumulative_frame(window, 0))
                for name, value in running.items()
            },
        }

    if slice_by is None:
        return df.withColumns(
            build_window_columns(Window.partitionBy(*group).orderBy(*order))
        )

    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    df = df.withColumn("_slice", slice_by).withColumns(
        {
            "_opens": lag("_slice").over(slice_window).isNull(),
            "_closes": lead("_slice").over(slice_window).isNull(),
            **build_window_columns(slice_window),
        }
    )

    is_first = col("_opens")
    is_last = col("_closes")
    boundary_window = Window.partitionBy(*group, "_inner_slice").orderBy(*order)
    offset_cols = {f"_before_{name}": name for name in running}
    boundary_exprs = {}
    for name, value in previous.items():
        boundary_exprs[name] = when(
            is_first, lag(value).over(boundary_window)
        ).otherwise(col(name))
    for name, value in following.items():
        boundary_exprs[name] = when(
            is_last, lead(value).over(boundary_window)
        ).otherwise(col(name))
    for offset_col, name in offset_cols.items():
        boundary_exprs[offset_col] = F.sum(when(is_last, col(name))).over(
            _cumulative_frame(boundary_window, -1)
        )
    df = df.withColumn(
        "_inner_slice", when(~is_first & ~is_last, col("_slice"))
    ).withColumns(boundary_exprs)

    # The first row of each slice now holds the sum of all earlier slices. Add that offset to every row in the slice.
    running_totals = {
        name: col(name)
        + coalesce(first(offset_col).over(_cumulative_frame(slice_window, 0)), lit(0))
        for offset_col, name in offset_cols.items()
    }
    return df.withColumns(running_totals).drop(
        "_slice", "_inner_slice", "_opens", "_closes", *offset_cols
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
