"""Partition sizing and skew handling to balance work across cores."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from menagerie.operators.sets import join_lookup
from menagerie.sources.workspace import materialize

# A single task can sort a group of this many narrow rows without becoming a straggler.
ROWS_PER_TASK = 50_000

# This much Parquet holds about a million link rows, which take roughly 40x as much space in a hash table.
TASK_BYTES = 4 * 2**20

# Past this task count, increase the task size instead, or shuffle blocks would become too small.
_MAX_SCAN_TASKS = 10_000


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily scale the partition count with the input size, so tasks over narrow rows do not spill.

    Applies to jobs that run inside the block. Existing settings that yield even smaller tasks are preserved.
    """
    task_bytes = max(TASK_BYTES, input_bytes // _MAX_SCAN_TASKS)
    conf_bounds = {
        "spark.sql.files.maxPartitionBytes": (min, task_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (min, 4 * task_bytes),
        "spark.sql.shuffle.partitions": (max, 2 * input_bytes // task_bytes),
    }
    original_conf = {key: spark.conf.get(key, None) for key in conf_bounds}
    try:
        for key, (clamp, bound) in conf_bounds.items():
            spark.conf.set(key, clamp(bound, _parse_byte_size(spark.conf.get(key))))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Use before expensive per-row work.

    Text compresses so well that one small file can take minutes to parse. Large tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` clustered by ``key``. A hot key is still split across files.

    Downstream aggregations on that key can then do nearly all of their work map-side, before the shuffle.
    """
    return materialize(df.hint("rebalance", key).sortWithinPartitions(key))


def hot_groups_apart(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    limit: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``transform(df, is_hot)`` separately to hot groups (over ``limit`` rows) and the rest, then union them.

    This way only hot groups incur the extra shuffles needed to split a group.
    """
    hot_keys = materialize(df.groupBy(*group_cols).count().filter(col("count") > limit))
    if hot_keys.isEmpty():
        return transform(df, False)
    cold_df, hot_df = (
        join_lookup(df, hot_keys.select(*group_cols), group_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(cold_df, False).unionByName(transform(hot_df, True))
