"""Warehouse deployment in the SQL catalog: three layers, 18 typed tables and four marts.

Each mart is a view, with a companion ``<mart>_report`` view that uses human-readable column labels.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.operators.sets import union_by_name
from menagerie.plans.marts.definitions import ALL_MARTS, Mart
from menagerie.plans.warehouse.layers import core_table, staging_table
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import read_inserts
from menagerie.sources.workspace import resolve_workspace

STAGING = "staging"
CORE = "warehouse"
MARTS = "data_marts"


def warehouse_deploy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deploy an empty warehouse, backfill its staging tables from the change feeds, and list its objects."""
    warehouse = Warehouse.deploy(resolve_workspace(spark, "warehouse", work_dir))

    def backfill(dataset: Dataset) -> None:
        inserts = read_inserts(spark, data_dir, dataset).withColumn(
            "file_id", lit(None).cast("bigint")
        )
        staging_table(warehouse.folder, dataset).append(
            inserts, Warehouse.BACKFILL_BATCH
        )

    run_concurrently(spark, (partial(backfill, dataset) for dataset in ALL_DATASETS))
    warehouse.refresh()
    return warehouse.inventory()


class Warehouse:
    """A deployment of the warehouse layers. ``prefix`` isolates its namespaces from those of other warehouses.

    A deployment stores its tables and streaming checkpoints in one ``deployment=N`` folder. Redeploying points
    the catalog at a new, empty folder, which resets both data and load progress without deleting any files.
    """

    # Streaming batch IDs start at 0, so files can still be ingested after a backfill.
    BACKFILL_BATCH = -1

    def __init__(self, folder: Folder, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix):
            raise ValueError(f"a namespace cannot start with {prefix!r}")
        self.folder = folder
        self.spark = folder.spark
        self._prefix = prefix

    @classmethod
    def deploy(cls, root: Folder, prefix: str = "") -> Warehouse:
        """Create or replace all tables and views in a new, empty deployment."""
        return cls(
            root / f"deployment={root.next_number('deployment')}", prefix
        )._register()

    @classmethod
    def attach(cls, root: Folder, prefix: str = "") -> Warehouse:
        """Register the latest deployment and its data in the catalog, or deploy if none exists."""
        return cls(
            root / f"deployment={max(root.numbers('deployment'), default=0)}", prefix
        )._register()

    def name(self, layer: str, object_name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self._prefix}{layer}.{object_name}"

    def read(self, layer: str, object_name: str) -> DataFrame:
        return self.spark.table(self.name(layer, object_name))

    def core(self, dataset: Dataset) -> DataFrame:
        return self.read(CORE, dataset.name)

    def refresh(self) -> None:
        """Refresh cached table metadata so that newly published batches are visible to SQL in this session."""
        for layer in (STAGING, CORE):
            for dataset in ALL_DATASETS:
                self.spark.catalog.refreshTable(self.name(layer, dataset.name))

    def inventory(self) -> DataFrame:
        """List each table and mart view with its row count and, for tables, its columns, as read via the catalog."""
        tables = [
            (layer, dataset.name, "table")
            for layer in (STAGING, CORE)
            for dataset in ALL_DATASETS
        ]
        views = [(MARTS, mart.name, "view") for mart in ALL_MARTS]
        return union_by_name(
            run_concurrently(
                self.spark,
                (partial(self._describe, *entry) for entry in tables + views),
            )
        )

    def _describe(self, layer: str, object_name: str, kind: str) -> DataFrame:
        df = self.read(layer, object_name)
        return df.agg(count("*").alias("row_count")).select(
            lit(layer).alias("layer"),
            lit(object_name).alias("object_name"),
            lit(kind).alias("kind"),
            lit(",".join(df.columns) if kind == "table" else None)
            .cast("string")
            .alias("column_names"),
            "row_count",
        )

    def _register(self) -> Warehouse:
        for layer in (STAGING, CORE, MARTS):
            location = (self.folder / "namespaces" / layer).path
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._prefix}{layer} LOCATION {{path}}",
                path=location,
            )
        run_concurrently(
            self.spark,
            (partial(self._replace_tables, dataset) for dataset in ALL_DATASETS),
        )
        run_concurrently(
            self.spark, (partial(self._replace_views, mart) for mart in ALL_MARTS)
        )
        return self

    def _replace_tables(self, dataset: Dataset) -> None:
        self._replace_table(
            STAGING,
            dataset,
            staging_table(self.folder, dataset).folder,
            dataset.staging_schema,
        )
        self._replace_table(
            CORE, dataset, core_table(self.folder, dataset).folder, dataset.core_schema
        )

    def _replace_views(self, mart: Mart) -> None:
        view = self.name(MARTS, mart.name)
        core_names = {
            dataset.name: self.name(CORE, dataset.name) for dataset in ALL_DATASETS
        }
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {mart.query.format(**core_names)}"
        )
        select_list = ", ".join(
            f"{column} AS `{label}`" for column, label in mart.labels.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view}_report AS SELECT {select_list} FROM {view}"
        )

    def _replace_table(
        self, layer: str, dataset: Dataset, location: Folder, schema: str
    ) -> None:
        name = self.name(layer, dataset.name)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise RuntimeError(
                    f"{name} is not an external table, and replacing it could delete its data"
                )
            self.spark.sql(f"DROP TABLE {name}")
        location.create()
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) LOCATION {{path}}",
            path=location.path,
        )
