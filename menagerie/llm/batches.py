"""Helpers for running vectorized code over partitions in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sized
from functools import wraps
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Vectorized code needs tens of bytes of memory per byte of text, and the default batch holds 10,000 full documents.
    Batch size does not affect results. A single row that exceeds the limit gets its own batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each non-empty partition with ``mapInArrow``. It must yield columns keyed by name."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @wraps(func)
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        if (first_batch := next(non_empty_batches, None)) is not None:
            for columns in func(chain([first_batch], non_empty_batches)):
                yield pa.record_batch(
                    [
                        _to_arrow_array(columns[field.name], field.type)
                        for field in arrow_schema
                    ],
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently using ``map_partitions``."""
    return map_partitions(df, wraps(func)(lambda batches: map(func, batches)), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Like ``map_batches``, but batches are sorted by an integer ``key`` and groups are never split across them.

    Many small groups share a batch, whereas ``applyInArrow`` would process them one at a time. The caller must bound
    the group size.
    """

    @wraps(func)
    def rebatch_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        buffer = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if (
                last_group_start
                and sum(buffered.nbytes for buffered in buffer) >= BATCH_BYTES // 2
            ):
                yield func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer, batch = [], batch[last_group_start:]
            buffer.append(batch)
        yield func(pa.concat_batches(buffer))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), rebatch_and_apply, schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``sizes`` and ``step`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(
        0, offsets[-1] * step, step
    )


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


class BoundedCache(dict):
    """A size-bounded memoization cache that evicts all entries when full."""

    MAX_ENTRIES = 1_000_000
    MAX_KEY_LENGTH = 64

    def __init__(self, compute: Callable[[Sized], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Sized):
        result = self._compute(key)
        if len(self) >= self.MAX_ENTRIES:
            self.clear()
        if len(key) <= self.MAX_KEY_LENGTH:
            self[key] = result
        return result


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
