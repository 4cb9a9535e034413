"""Read and write landing folders containing both compressed and uncompressed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from menagerie.datasets import Dataset
from menagerie.sources.files import write_files
from menagerie.sources.folders import Folder
from menagerie.sources.formats import PARQUET
from menagerie.sources.landing import parse_positional_fields, file_id_from_name
from menagerie.sources.lines import (
    CODECS,
    codec_from_file_name,
    is_data_line,
    add_line_numbers,
    scan_text,
)


def store_with_codecs(uploads: DataFrame, workspace: Folder) -> Folder:
    """Write each upload to a new folder using its ``codec`` (none, gzip or bzip2), and return the folder."""
    extensions = (
        when(col("codec") == codec, extension) for extension, codec in CODECS.items()
    )
    location = format_string(
        "%d/%d.csv%s", spark_partition_id(), "file_id", coalesce(*extensions, lit(""))
    )
    with workspace.draft() as folder:
        size = octet_length("content").cast("bigint").alias("size_bytes")
        written_files = write_files(
            folder,
            uploads.select("file_id", size, location.alias("location"), "content"),
        )
        PARQUET.write(written_files, (folder / "_index").path)
        folder.publish(f"landing={workspace.next_number('landing')}")
    return folder


def load_folder(folder: Folder, dataset: Dataset) -> DataFrame:
    """Load all ``<file_id>.csv[.<extension>]`` files in a folder in one scan, tagging rows with the file's ``codec``."""
    index = folder / "_index"
    sizes = (
        PARQUET.read(folder.spark, index.path, "file_id bigint, size_bytes bigint")
        if index.exists()
        else None
    )
    codec = codec_from_file_name(col("_metadata.file_name")).alias("codec")
    lines = add_line_numbers(scan_text(folder), file_id_from_name(), codec, sizes)
    return parse_positional_fields(
        lines.filter(is_data_line()).drop("line_number", "size_bytes"), dataset
    )
