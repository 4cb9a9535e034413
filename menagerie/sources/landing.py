"""Landing area storage and parsing of landed files into rows.

An *upload* is a row representing one file: ``file_id``, ``catalog``, ``path``, ``landed_at`` and ``content``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    pmod,
    substring_index,
    when,
)

from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.functions.csv_text import data_lines, get_field_at, split_on_commas
from menagerie.functions.numbers import has_invalid_number
from menagerie.operators.balance import repartition_small_scan
from menagerie.sources.files import write_files
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import read_table
from menagerie.sources.lines import add_line_numbers, scan_text
from menagerie.sources.tables import AppendTable

ARRIVAL_SCHEMA = "file_id bigint, catalog string, path string, landed_at timestamp"

# Within a batch, each dataset's files are bucketed into this many subfolders to limit the entries per folder.
_NUM_SUBFOLDERS = 8


def read_uploads(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    """Read the uploads that match ``condition``, repartitioning small scans for parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "landing_files").filter(condition), "file_id"
    )


def dataset_name_from_path(
    path_col: str, datasets: Iterable[Dataset] = ALL_DATASETS
) -> Column:
    """Return the name of the dataset whose file name equals the full path (case-sensitive), or null if none does."""
    return when(is_dataset_file(path_col, datasets), substring_index(path_col, ".", 1))


def is_dataset_file(path_col: str, datasets: Iterable[Dataset]) -> Column:
    """Return whether the full path equals the file name of one of the datasets."""
    return col(path_col).isin([dataset.file_name for dataset in datasets])


def parse_rows_by_position(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Explode uploads into one row per data line and parse each with ``parse_positional_fields``."""
    return parse_positional_fields(
        files_df.withColumn("line", explode(data_lines("content"))).drop("content"),
        dataset,
    )


def parse_positional_fields(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace ``line`` with string fields mapped to the staging columns by position, ignoring the header."""
    other_cols = [name for name in lines_df.columns if name != "line"]
    parsed_cols = (
        get_field_at("fields", i).alias(name)
        for i, name in enumerate(dataset.staging_columns)
    )
    return lines_df.select(*other_cols, split_on_commas("line").alias("fields")).select(
        *other_cols, *parsed_cols
    )


def has_invalid_numeric_field(
    line: Column | str, dataset: Dataset, numeric_columns: Iterable[str]
) -> Column:
    """Return whether a line has a non-numeric value in any of ``numeric_columns``."""
    positions = map(dataset.staging_columns.index, numeric_columns)
    return has_invalid_number(
        get_field_at(split_on_commas(line), position) for position in positions
    )


def file_id_from_name() -> Column:
    """Extract the ID from a scanned file named ``<file_id>.csv``, with an optional compression extension."""
    return substring_index("_metadata.file_name", ".", 1).cast("bigint")


class LandingArea:
    """Stores uploads as unmodified files and maintains an index of them.

    Files are stored by ID, so a later upload to the same path never overwrites an earlier one and user-supplied
    names never reach the file system. A file counts as landed once it is indexed. Each batch has its own folder,
    so loading a batch does not list earlier files.
    """

    def __init__(self, folder: Folder, loaded_datasets: Iterable[Dataset]):
        self.folder = folder
        self.index = AppendTable(folder / "index", f"{ARRIVAL_SCHEMA}, location string")
        self._loaded = loaded_datasets

    def receive(self, uploads_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of uploads idempotently and return its index rows."""
        prefix = coalesce(
            concat(lit("datasets/"), dataset_name_from_path("path", self._loaded)),
            lit("other"),
        )
        subfolder = pmod("file_id", lit(_NUM_SUBFOLDERS))
        location = format_string(
            f"files/{batch_id}/%s/%d/%d.csv", prefix, subfolder, "file_id"
        )
        files_df = repartition_small_scan(uploads_df, "file_id").withColumn(
            "location", location
        )
        self.index.append(write_files(self.folder, files_df), batch_id)
        return self.index.read_batch(batch_id)

    def lines(self, batch_id: int, scratch: Folder) -> DataFrame | None:
        """Return a batch's numbered lines with their ``dataset``, or None if it has no files for a loaded dataset."""
        datasets_folder = self.folder / f"files/{batch_id}/datasets"
        if not datasets_folder.exists():
            return None
        dataset = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 1
        ).alias("dataset")
        return add_line_numbers(
            scan_text(datasets_folder),
            file_id_from_name(),
            dataset,
            self.index.read_batch(batch_id),
            scratch,
        )
