"""Header-based CSV parsing that unquotes fields, as opposed to the positional load into staging."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from menagerie.datasets import CREATURES_TYPES, GENERATIONS_SPECIES
from menagerie.functions.csv_text import (
    data_lines,
    get_field_at,
    extract_header_line,
    quoted_fields,
)
from menagerie.sources.formats import HEADED_CSV, read_csv_by_header
from menagerie.sources.inputs import read_table
from menagerie.sources.landing import is_dataset_file, read_uploads
from menagerie.sources.tables import OutputTable
from menagerie.sources.workspace import resolve_workspace

# A column is inferred as a numeric type only if all of its values match the pattern. Narrowest type first.
_NUMERIC_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?[0-9]+(?:[.][0-9]+)?\z",
}


def csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the generation-species rows as CSV with a header and read them back by column name.

    Values are preserved, except that empty strings become null. Overwrites ``<work_dir>/generations_species/current``.
    """
    schema = "specie_name string, specie_url string, generation_name string, specie_id bigint"
    workspace = resolve_workspace(spark, "csv_round_trip", work_dir)
    export_table = OutputTable(workspace / GENERATIONS_SPECIES.name, schema, HEADED_CSV)
    export_table.replace(read_table(spark, data_dir, GENERATIONS_SPECIES.feed))
    return read_csv_by_header(spark, export_table.path, schema)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, value counts and inferred types of every landed CSV file, without sampling."""
    return infer_columns(read_uploads(spark, data_dir, col("path").endswith(".csv")))


def union_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed creature-type files by header name, regardless of column order or count."""
    files = read_uploads(spark, data_dir, is_dataset_file("path", [CREATURES_TYPES]))
    return parse_rows_by_header(
        files, {"creature": "creature_name", "type": "creature_type", "slot": "slot"}
    )


def parse_rows_by_header(
    files: DataFrame, columns_by_header: Mapping[str, str]
) -> DataFrame:
    """Parse each data line into a row, using the first field matching each header, or null if the header is missing."""
    with_headers = files.withColumn(
        "headings", quoted_fields(extract_header_line("content"))
    )
    positions = (
        (array_position("headings", header) - 1).cast("int").alias(column)
        for header, column in columns_by_header.items()
    )
    indexed = with_headers.select("file_id", "content", *positions)
    lines = indexed.withColumn("line", explode(data_lines("content"))).withColumn(
        "fields", quoted_fields("line")
    )
    values = (
        get_field_at("fields", col(column)).alias(column)
        for column in columns_by_header.values()
    )
    return lines.select("file_id", *values)


def infer_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the widest type of its values: empty, bigint, double or string."""
    all_lines = concat(array(extract_header_line("content")), data_lines("content"))
    lines = files.filter(extract_header_line("content") != "").select(
        "file_id", posexplode(all_lines).alias("row", "line")
    )
    cells = lines.select(
        "file_id", "row", posexplode(quoted_fields("line")).alias("index", "text")
    )

    text, is_header = col("text"), col("row") == 0
    numeric_checks = {
        name: text.rlike(pattern) for name, pattern in _NUMERIC_PATTERNS.items()
    }
    type_checks = {
        "empty": is_header | (text == ""),
        **numeric_checks,
        "string": lit(True),
    }
    type_rank = coalesce(
        *(when(condition, rank) for rank, condition in enumerate(type_checks.values()))
    )
    # Combine headers with their values in a second aggregation: a string aggregate here would sort every cell.
    partials = cells.withColumn("width", type_rank).groupBy(
        "file_id", "index", when(is_header, text).alias("heading")
    )
    partials = partials.agg(
        count_if(col("width") > 0).alias("values"), F.max("width").alias("width")
    )
    columns = partials.groupBy("file_id", (col("index") + 1).alias("position")).agg(
        F.max("heading").alias("column_name"),
        F.sum("values").alias("value_count"),
        get(lit(list(type_checks)), F.max("width")).alias("inferred_type"),
    )
    return columns.dropna(subset="column_name").withColumn(
        "column_name", nullif("column_name", lit(""))
    )
