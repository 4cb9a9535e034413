"""Line-based readers for landed files, using Spark's text source to split large files across tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    trim,
    when,
)

from menagerie.operators.sets import join_lookup
from menagerie.sources.folders import Folder
from menagerie.sources.workspace import materialize

# Compression codecs by file extension.
CODECS = {".gz": "gzip", ".bz2": "bzip2"}

_BYTE_ORDER_MARK_BYTES = 3


def scan_text(folder: Folder, **options: str) -> DataFrame:
    """Recursively read a folder's files as LF-delimited lines, decompressing by file extension."""
    return folder.spark.read.options(**options).text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    )


def scan_files(folder: Folder, locations: Iterable[str]) -> DataFrame:
    """Read only the given files as ``scan_text`` would, without listing the folder."""
    paths = [
        re.sub(r"([{}\[\]*?\\])", r"\\\1", f"{folder.path}/{location}")
        for location in locations
    ]
    return folder.spark.read.text(paths, lineSep="\n")


def codec_from_file_name(file_name: Column) -> Column:
    """Infer the compression codec from the file extension: gzip, bzip2 or none."""
    return coalesce(
        *(when(file_name.endswith(ext), codec) for ext, codec in CODECS.items()),
        lit("none"),
    )


def add_line_numbers(
    df: DataFrame,
    file_id: Column,
    partition_col: Column,
    files_df: DataFrame | None = None,
    scratch: Folder | None = None,
) -> DataFrame:
    """Return ``file_id``, a 1-based ``line_number`` and ``line`` (without LF or CRLF) for ``scan_text`` output.

    Files are scanned once and materialized, partitioned by the named column ``partition_col`` so that filters on it
    are cheap. A line's number is its position within its split plus the line count of all preceding splits.

    ``files_df`` optionally supplies extra columns, joined to each line on ``file_id``. A carriage return at the end
    of a file is kept as data. Detecting that no line feed follows it requires the uncompressed file size, so in a
    compressed file it is treated as a line terminator unless ``files_df`` provides that size as ``size_bytes``.
    """
    size_on_disk = when(
        codec_from_file_name(col("_metadata.file_name")) == "none",
        col("_metadata.file_size"),
    )
    scanned_df = df.select(
        file_id.alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        size_on_disk.alias("size_on_disk"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        partition_col,
    )
    partition_key = scanned_df.columns[-1]
    lines_df = materialize(
        scanned_df.hint("rebalance", partition_key), scratch, partition_by=partition_key
    )

    splits_df = lines_df.groupBy("file_id", "size_on_disk", "split").agg(
        F.min("serial").alias("first_serial"),
        count("*").alias("lines"),
        F.sum(octet_length("line") + 1).alias("bytes"),
    )
    extra_cols = [] if files_df is None else files_df.drop("file_id").columns
    splits_df = splits_df.join(files_df, "file_id", "left") if extra_cols else splits_df
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("lines").over(file_window.orderBy("split")) - col("lines")
    # The byte count assumes every line ends in a line feed. The reader may also have skipped a byte order mark.
    size_diff = F.sum("bytes").over(file_window) - col(
        "size_bytes" if "size_bytes" in extra_cols else "size_on_disk"
    )
    splits_df = splits_df.select(
        "file_id",
        "split",
        *extra_cols,
        (lines_before - col("first_serial") + 1).alias("offset"),
        when(
            size_diff.isin(1, 1 - _BYTE_ORDER_MARK_BYTES),
            F.sum("lines").over(file_window),
        ).alias("unended_line"),
    )

    line_number = col("serial") + col("offset")
    line = col("line")
    ends_in_crlf = line.endswith("\r") & ~line_number.eqNullSafe(col("unended_line"))
    stripped_line = when(ends_in_crlf, left(line, length(line) - 1)).otherwise(line)
    joined_df = join_lookup(
        lines_df, materialize(splits_df, scratch), ["file_id", "split"]
    )
    return joined_df.select(
        "file_id",
        partition_key,
        *extra_cols,
        line_number.alias("line_number"),
        stripped_line.alias("line"),
    )


def is_data_line() -> Column:
    """Return whether a numbered line is neither the header nor blank (empty or only spaces)."""
    return (col("line_number") > 1) & (trim("line") != "")
