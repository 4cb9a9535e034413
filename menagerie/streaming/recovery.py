"""Recover valid lines from species files that the loader rejects entirely.

Most of these files are valid CSV. Either their columns are in a different order, or the positional load treats a
quoted comma as a delimiter, so another field ends up in the id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from menagerie.datasets import CREATURES_SPECIES, GENERATIONS_SPECIES, Dataset
from menagerie.functions.csv_text import get_field_at, quoted_fields
from menagerie.functions.numbers import has_invalid_number, whole_number
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.inputs import stream_table
from menagerie.sources.landing import is_dataset_file
from menagerie.sources.lines import is_data_line
from menagerie.sources.tables import AppendTable
from menagerie.sources.workspace import resolve_workspace
from menagerie.streaming.ingest import Loader
from menagerie.streaming.runner import run_available_now

# Each dataset's source column for the report's ``name`` column.
_NAME_COLUMN_BY_DATASET = {
    GENERATIONS_SPECIES: "generation_name",
    CREATURES_SPECIES: "creature_name",
}


def recover_rejected_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reparse rejected species files using their headers, stage the valid lines and report each line's outcome."""
    loader = RecoveringLoader(
        resolve_workspace(spark, "recovery", work_dir), list(_NAME_COLUMN_BY_DATASET)
    )
    uploads = stream_table(spark, data_dir, "landing_files").filter(
        is_dataset_file("path", loader.datasets)
    )
    run_available_now(uploads, loader.land_and_load, loader.work, "ingest")
    return union_by_name(
        loader.second_reading(dataset)
        .read()
        .select(
            "file_id",
            "line_number",
            lit(dataset.name).alias("dataset"),
            col(name_column).alias("name"),
            whole_number("specie_id").alias("specie_id"),
            when(has_invalid_number(["specie_id"]), "quarantined")
            .otherwise("recovered")
            .alias("outcome"),
        )
        for dataset, name_column in _NAME_COLUMN_BY_DATASET.items()
    )


class RecoveringLoader(Loader):
    """A loader that reparses rejected files using their headers and quarantines only the lines that remain invalid."""

    def second_reading(self, dataset: Dataset) -> AppendTable:
        """Return the table of reparsed data lines from rejected files, with unquoted fields in the standard columns."""
        schema = f"{self.quarantine(dataset).schema}, {dataset.file_schema}"
        return AppendTable(self.work / "second_reading" / dataset.name, schema)

    def _salvage(
        self, dataset: Dataset, lines: DataFrame, batch_id: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        header_by_column = dict(
            zip(dataset.staging_columns, dataset.usual_header.split(","))
        )
        positions = (
            (array_position(quoted_fields("line"), header_name) - 1)
            .cast("int")
            .alias(name)
            for name, header_name in header_by_column.items()
        )
        headers = lines.filter(col("line_number") == 1).select("file_id", *positions)
        split_lines = join_lookup(
            lines.filter(is_data_line()), headers, ["file_id"]
        ).withColumn("fields", quoted_fields("line"))
        table = self.second_reading(dataset)
        table.append(
            split_lines.withColumns(
                {name: get_field_at("fields", col(name)) for name in header_by_column}
            ),
            batch_id,
        )

        reparsed = table.read_batch(batch_id)
        is_invalid = has_invalid_number(dataset.cast_on_load)
        return reparsed.filter(is_invalid), [reparsed.filter(~is_invalid)]
