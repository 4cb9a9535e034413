"""File formats for stored tables: Parquet, and CSV with a header, configured for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# By default, a file stream silently skips new files that are a week older than the newest, such as restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with matching writer and reader options."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        df.write.save(path, self.source, partitionBy=partition_by, **self.write_options)

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: str | None = None,
        **options: str,
    ) -> DataFrame:
        return spark.read.load(
            path, self.source, schema, **self.read_options, **options
        )


PARQUET = FileFormat("parquet")

# By default, Spark trims values, escapes quotes with a backslash, and also treats NUL as an escape character.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so files are not splittable. Capping rows per file preserves read parallelism.
# The writer quotes a first field that starts with the comment character, so use one that needs quoting anyway.
HEADED_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "emptyValue": "",
        "comment": '"',
        "maxRecordsPerFile": "2000000",
    },
    read_options={**_CSV_DIALECT, "multiLine": "true"},
)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files with a common header, resolving the columns of ``schema`` by name rather than position.

    Without a schema, all columns are read and their types are inferred, which costs an extra pass. Only empty
    fields are read as null. A mismatched header fails the read instead of misaligning values.
    """
    df = HEADED_CSV.read(
        spark, path, enforceSchema="false", inferSchema=str(schema is None)
    )
    if schema is None:
        return df
    columns = StructType.fromDDL(schema)
    return df.select(
        *(col(f"`{column.name}`").cast(column.dataType) for column in columns)
    )
