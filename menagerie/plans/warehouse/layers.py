"""Staging and core table definitions, and lineage columns for staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_user, substring_index

from menagerie.datasets import Dataset
from menagerie.sources.folders import Folder
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import AppendTable


def staging_table(workspace: Folder, dataset: Dataset) -> AppendTable:
    """Return the dataset's staging table. Paths are not unique, so ``file_id`` identifies each row's upload."""
    return AppendTable(
        workspace / "staging" / dataset.name,
        f"{dataset.staging_schema}, file_id bigint",
    )


def core_table(workspace: Folder, dataset: Dataset) -> PartitionedTable:
    """Return the dataset's core table, partitioned by day. ``batch_start`` lets late changes merge into their batch."""
    schema = f"batch_start timestamp, {dataset.core_schema}"
    return PartitionedTable.by_day(
        workspace / "core" / dataset.name, schema, "batch_start"
    )


def with_lineage(df: DataFrame, filename: Column, modify_date: Column) -> DataFrame:
    """Add lineage columns for the source file, the current user and the load timestamp."""
    return df.withColumns(
        {"filename": filename, "editor": current_user(), "modify_date": modify_date}
    )


def source_catalog() -> Column:
    """Extract a staged row's source catalog, which is its ``filename`` up to the first slash."""
    return substring_index("filename", "/", 1).alias("catalog")
