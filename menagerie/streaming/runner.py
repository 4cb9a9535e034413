"""Run streaming queries that write each micro-batch to tables through ``foreachBatch``.

Spark may replay a batch after a crash. The jobs keep exactly-once semantics because every table write is keyed by the
batch id, and because a batch reads only the table state from before it ran or from after its own writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from menagerie.operators.balance import small_tasks
from menagerie.sources.folders import Folder
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import is_local

ApplyBatch = Callable[[DataFrame, int], None]

# Keep state in RocksDB on local disk rather than on the heap, and upload only its changelog to the checkpoint.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A stream's state partition count is fixed when it first starts, and the cluster may have few executors at that point.
_MIN_STATE_PARTITIONS = 1_000


def run_available_now(
    stream: DataFrame,
    process_batch: ApplyBatch,
    workspace: Folder,
    checkpoint_name: str,
) -> None:
    """Process all data that has arrived since the checkpoint ``checkpoint_name`` in ``workspace``, then stop.

    No batch runs if there is no new data. Run a job on a schedule to keep its tables up to date.
    """
    _await_termination(
        _build_stream_writer(stream, process_batch, workspace, checkpoint_name).start()
    )


def append_deduplicated_stream(
    stream: DataFrame,
    table: AppendTable,
    workspace: Folder,
    checkpoint_name: str,
    on_new_rows: ApplyBatch | None = None,
    input_bytes: int = 0,
) -> None:
    """Append each distinct row of the stream exactly once, and pass each batch's new rows to ``on_new_rows``.

    Previously seen rows are kept in streaming state, so a batch's cost depends on its own size, not the table's.
    The state holds the timestamps of the first and last batch containing a row, which are equal only while it is new.
    Unlike ``dropDuplicates``, this aggregation combines duplicates before the shuffle, so they cannot cause skew.

    Each task holds the distinct rows of its partition of a batch in memory, so files are read in small splits and a
    new stream starts with enough partitions for a backlog of ``input_bytes``.
    """
    grouped = stream.withColumn("seen_at", current_timestamp()).groupBy(*table.columns)
    new_rows = grouped.agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    ).filter("is_new")

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # State is updated only when the batch is evaluated, so a replayed batch must be evaluated too.
            rows.write.format("noop").mode("append").save()
        table.append(rows, batch_id)
        if on_new_rows and table.has_batch(batch_id):
            on_new_rows(table.read_batch(batch_id), batch_id)

    spark = stream.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else _MIN_STATE_PARTITIONS,
    )
    with _temporary_conf_defaults(
        spark,
        {**_LARGE_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        with small_tasks(spark, input_bytes):
            _await_termination(
                _build_stream_writer(new_rows, append_batch, workspace, checkpoint_name)
                .outputMode("update")
                .start()
            )


def _build_stream_writer(
    stream: DataFrame,
    process_batch: ApplyBatch,
    workspace: Folder,
    checkpoint_name: str,
) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    return writer.option(
        "checkpointLocation", (workspace / "checkpoints" / checkpoint_name).path
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
