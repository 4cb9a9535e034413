"""Promote newly staged rows to the core tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
)

from menagerie import datasets
from menagerie.datasets import Dataset
from menagerie.functions.numbers import has_invalid_number
from menagerie.functions.times import utc_date
from menagerie.operators.sets import join_lookup, semi_join, union_by_name
from menagerie.plans.warehouse.core import batch_start, typed_columns
from menagerie.plans.warehouse.layers import core_table
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import filter_inserts, stream_table
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import materialize, resolve_workspace
from menagerie.streaming.runner import run_available_now

_COUNT_COLUMNS = ("staged_rows", "rejected_rows", "core_rows")


class Promotion:
    """Casts one feed's inserts, deduplicates them per five-minute batch and appends them to the core tables.

    A batch is a ``changed_at`` window, not a micro-batch, so the result does not depend on when the job runs.
    Changes may arrive arbitrarily late. They are deduplicated against the core rows of the same day, which needs
    neither a watermark nor streaming state that grows with the table.
    """

    def __init__(self, workspace: Folder, target_datasets: Sequence[Dataset]):
        self.work = workspace
        self.core = {
            dataset: core_table(workspace, dataset) for dataset in target_datasets
        }
        # All datasets in a feed share the same schema.
        self._shape = target_datasets[0]
        self.feed = self._shape.feed
        self.quarantine = AppendTable(
            workspace / "rejected_rows" / self._shape.name,
            f"{self._shape.staging_schema}, changed_at timestamp",
        )
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.log = PartitionedTable(
            workspace / "promotion_log" / self.feed,
            f"micro_batch bigint, dataset string, batch_start timestamp, {counts_schema}",
            trunc(utc_date("batch_start"), "quarter"),
        )

    @classmethod
    def per_feed(
        cls, workspace: Folder, target_datasets: Sequence[Dataset]
    ) -> list[Promotion]:
        return [
            cls(workspace, list(group))
            for _, group in groupby(target_datasets, lambda dataset: dataset.feed)
        ]

    def consume(self, data_dir: str) -> None:
        """Promote the feed's inserts since the last checkpoint."""
        inserts = filter_inserts(stream_table(self.work.spark, data_dir, self.feed))
        if "dataset" not in inserts.columns:
            inserts = inserts.withColumn("dataset", lit(self._shape.name))
        inserts = inserts.filter(
            col("dataset").isin([dataset.name for dataset in self.core])
        )
        columns = (
            self.quarantine.columns
            if self._shape.cast_on_promotion
            else [*self._shape.core_columns, "changed_at"]
        )
        run_available_now(
            inserts.select("dataset", *columns),
            self.apply,
            self.work,
            f"promote_{self.feed}",
        )

    def apply(self, inserts: DataFrame, micro_batch_id: int) -> None:
        """Idempotently promote inserts that have a ``dataset`` column, scanning them only once.

        The log is written before core. If the job stops between the two, the log is complete and core catches up.
        """
        with self.work.draft() as temp_dir:
            deduplicated = self._marked_if_new(
                materialize(self._distinct_rows(inserts), temp_dir), temp_dir
            )
            self._log(deduplicated, micro_batch_id)
            new_rows = deduplicated.filter("is_new")
            writes = [
                partial(table.append, new_rows.filter(new_rows.dataset == dataset.name))
                for dataset, table in self.core.items()
            ]
            if self._shape.cast_on_promotion:
                rejected = deduplicated.filter(isnotnull("rejected")).select(
                    "rejected.*"
                )
                writes.append(partial(self.quarantine.append, rejected, micro_batch_id))
            run_concurrently(self.work.spark, writes)

    def _distinct_rows(self, inserts: DataFrame) -> DataFrame:
        """Cast and deduplicate rows per batch, counting ``copies``. ``rejected`` rows stay intact and are not merged."""
        projection = ["dataset", batch_start(), *typed_columns(self._shape)]
        rejected = lit(None).cast("boolean")
        if cast_columns := self._shape.cast_on_promotion:
            raw_row = struct(
                *self.quarantine.columns, monotonically_increasing_id().alias("serial")
            )
            rejected = when(has_invalid_number(cast_columns), raw_row)
        rows = inserts.select(*projection, rejected.alias("rejected"))
        return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))

    def _marked_if_new(self, deduplicated: DataFrame, temp_dir: Folder) -> DataFrame:
        if not any(table.folder.exists() for table in self.core.values()):
            return deduplicated.withColumn("is_new", isnull("rejected"))
        join_keys = ["dataset", "batch_start", *self._shape.core_columns]
        stored = union_by_name(
            table.near(deduplicated).withColumn("dataset", lit(dataset.name))
            for dataset, table in self.core.items()
        )
        matched = semi_join(stored, deduplicated, join_keys).withColumn(
            "is_known", lit(True)
        )
        flagged = join_lookup(deduplicated, matched, join_keys, "left").withColumn(
            "is_new", isnull("rejected") & isnull("is_known")
        )
        return materialize(flagged, temp_dir)

    def _log(self, deduplicated: DataFrame, micro_batch_id: int) -> None:
        counts = deduplicated.groupBy(
            lit(micro_batch_id).cast("bigint").alias("micro_batch"),
            "dataset",
            "batch_start",
        ).agg(
            F.sum("copies").alias("staged_rows"),
            count("rejected").alias("rejected_rows"),
            count_if("is_new").alias("core_rows"),
        )
        logged = self.log.near(deduplicated).filter(
            col("micro_batch") == micro_batch_id
        )
        self.log.append(counts.join(logged, ["dataset", "batch_start"], "left_anti"))


def core_promotion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Promote new rows from all nine staging tables and return the logged counts per dataset and five-minute batch."""
    logs = union_by_name(
        promotion.log.read()
        for promotion in _promote_feeds(
            spark, data_dir, datasets.ALL_DATASETS, work_dir
        )
    )
    return logs.groupBy("dataset", "batch_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def promote_resource_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct names to the core lists of creatures, types, moves and generations."""
    (promotion,) = _promote_feeds(spark, data_dir, datasets.ENTITY_DATASETS, work_dir)
    return union_by_name(
        table.read().select("batch_start", lit(dataset.name).alias("dataset"), "name")
        for dataset, table in promotion.core.items()
    )


def promote_creatures_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct stat rows to core, quarantining rows whose power is not a valid integer."""
    return _promote_dataset(spark, data_dir, datasets.CREATURES_STATS, work_dir)


def promote_creatures_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct creature-type pairs to core."""
    return _promote_dataset(spark, data_dir, datasets.CREATURES_TYPES, work_dir)


def promote_creatures_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct creature-move pairs to core."""
    return _promote_dataset(spark, data_dir, datasets.CREATURES_MOVES, work_dir)


def promote_generations_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct generation-species pairs to core, without the species' name and URL."""
    return _promote_dataset(spark, data_dir, datasets.GENERATIONS_SPECIES, work_dir)


def promote_creatures_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each batch's distinct creature-species pairs to core."""
    return _promote_dataset(spark, data_dir, datasets.CREATURES_SPECIES, work_dir)


def _promote_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, work_dir: str | None
) -> DataFrame:
    (promotion,) = _promote_feeds(spark, data_dir, [dataset], work_dir)
    return promotion.core[dataset].read()


def _promote_feeds(
    spark: SparkSession,
    data_dir: str,
    target_datasets: Sequence[Dataset],
    work_dir: str | None,
) -> list[Promotion]:
    promotions = Promotion.per_feed(
        resolve_workspace(spark, "promotion", work_dir), target_datasets
    )
    run_concurrently(
        spark, (partial(promotion.consume, data_dir) for promotion in promotions)
    )
    return promotions
