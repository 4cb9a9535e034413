"""End-to-end jobs that load data through the warehouse layers into the marts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from menagerie.datasets import ALL_DATASETS
from menagerie.operators.sets import union_by_name
from menagerie.plans.landing.drop_folder import DropFolder
from menagerie.plans.marts.definitions import (
    ALL_MARTS,
    MOVES_MART,
    STATS_MART,
    TYPES_GENERATIONS_MART,
    TYPES_MART,
    Mart,
)
from menagerie.plans.marts.reports import get_all_metrics
from menagerie.plans.warehouse.deployment import Warehouse
from menagerie.plans.warehouse.layers import staging_table
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import stream_table
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.crawled_runs import load_runs_to_core
from menagerie.streaming.ingest import Loader
from menagerie.streaming.promotion import Promotion
from menagerie.streaming.runner import run_available_now


def landing_to_marts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load incoming files through staging and core, and return all metrics from the four marts.

    The layers are registered in the SQL catalog as ``landed_staging``, ``landed_warehouse`` and ``landed_data_marts``.
    """
    warehouse = Warehouse.attach(
        resolve_workspace(spark, "warehouse", work_dir), prefix="landed_"
    )
    update_warehouse(warehouse, stream_table(spark, data_dir, "landing_files"))
    return get_all_metrics(warehouse.core)


def landing_folder_to_marts(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str | None = None,
    archive: bool = False,
) -> DataFrame:
    """Load new and overwritten CSV files from a drop folder through staging and core, and return the mart metrics.

    Instead of a data folder, this job takes the folder containing ``<catalog>/<dataset>.csv``. Pass the ``work_dir``
    of ``warehouse_deploy`` to load into that warehouse. If ``archive`` is set, the files are then moved to
    ``_archive`` in the drop folder.
    """
    warehouse = Warehouse.attach(resolve_workspace(spark, "warehouse", work_dir))
    drop_folder = DropFolder(
        Folder(spark, landing_dir),
        Loader(warehouse.folder),
        then=_make_batch_promoter(warehouse),
    )
    drop_folder.visit()
    if archive:
        drop_folder.archive()
    warehouse.refresh()
    return get_all_metrics(warehouse.core)


def update_warehouse(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Stage and promote all new uploads in the stream before refreshing the marts."""
    loader = Loader(warehouse.folder)
    promote_batch = _make_batch_promoter(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.land_and_load(batch_df, batch_id)
        promote_batch(batch_id)

    run_available_now(uploads, process_batch, warehouse.folder, "ingest")
    warehouse.refresh()


def api_to_marts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all nine datasets of each run from API responses into the four marts, and return all metrics.

    Responses are parsed once, whereas the four single-mart jobs each parse them separately. Like those jobs, this one
    processes runs that are new or have late-arriving responses, and overwrites their existing data.
    """
    read_core = load_runs_to_core(
        data_dir, ALL_DATASETS, resolve_workspace(spark, "api_to_marts", work_dir)
    )
    for mart in ALL_MARTS:
        mart.publish(read_core)
    return get_all_metrics(read_core)


def api_to_types_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each run's types from API responses through CSV, staging and core into the types mart."""
    return load_runs_to_mart(spark, data_dir, TYPES_MART, work_dir)


def api_to_moves_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each run's moves from API responses through CSV, staging and core into the moves mart."""
    return load_runs_to_mart(spark, data_dir, MOVES_MART, work_dir)


def api_to_stats_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each run's stats from API responses through CSV, staging and core into the power rating mart."""
    return load_runs_to_mart(spark, data_dir, STATS_MART, work_dir)


def api_to_types_generations_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each run's types, generations and species from API responses into the crosstab mart."""
    return load_runs_to_mart(spark, data_dir, TYPES_GENERATIONS_MART, work_dir)


def load_runs_to_mart(
    spark: SparkSession, data_dir: str, mart: Mart, work_dir: str | None = None
) -> DataFrame:
    """Update all of a mart's input tables before publishing it."""
    return mart.publish(
        load_runs_to_core(
            data_dir, mart.inputs, resolve_workspace(spark, mart.name, work_dir)
        )
    )


def _make_batch_promoter(warehouse: Warehouse) -> Callable[[int], None]:
    """Return a function that promotes a staged batch for all datasets. Any pending backfill is promoted immediately."""
    promotions = Promotion.per_feed(warehouse.folder, ALL_DATASETS)

    def promote_feed(promotion: Promotion, batch_id: int) -> None:
        tables = {
            dataset.name: staging_table(warehouse.folder, dataset)
            for dataset in promotion.core
        }
        if any(table.has_batch(batch_id) for table in tables.values()):
            dfs = (
                table.read_batch(batch_id).withColumn("dataset", lit(name))
                for name, table in tables.items()
            )
            promotion.apply(
                union_by_name(dfs).withColumn("changed_at", col("modify_date")),
                batch_id,
            )

    def promote_batch(batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            (partial(promote_feed, promotion, batch_id) for promotion in promotions),
        )

    backfill_marker = warehouse.folder / "checkpoints" / "backfill_promoted"
    if not backfill_marker.exists():
        promote_batch(Warehouse.BACKFILL_BATCH)
        backfill_marker.create()
    return promote_batch
