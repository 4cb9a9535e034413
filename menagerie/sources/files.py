"""Write, list, read, move and delete individual files on the executors, one file per row.

Spark's writers generate their own file names, so they cannot store an upload as an individual file, and its readers
collect every file status on the driver. All operations here are idempotent, because Spark retries tasks after
executor loss. They are also lazy and only take effect when the returned DataFrame is written.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from menagerie.sources.folders import TempFolder, Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LINES_PER_BATCH = 10_000


def write_files(root: Folder, files: DataFrame) -> DataFrame:
    """Write each ``content`` as UTF-8 to its ``location`` under ``root``, inferring compression from the extension."""
    files = files.withColumn("content", coalesce("content", lit("")).cast("binary"))
    return _apply_per_file(
        root, files, _RootedFileSystem.write, ["location", "content"], "is_written"
    ).drop("is_written")


def list_files(root: Folder) -> DataFrame:
    """List the ``location``, ``size_bytes`` and ``modified_nanos`` of non-hidden files in the subfolders of ``root``.

    Each subfolder is listed by a task. Unlike Spark's readers, this includes empty files.
    """
    root_uri = root.qualified()
    columns = ["location", "size_bytes", "modified_nanos"]

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _RootedFileSystem(root_uri)
        for batch in batches:
            if files := [
                file
                for name in batch["name"].to_pylist()
                for file in filesystem.files_in(name)
            ]:
                yield pa.record_batch(list(zip(*files)), names=columns)

    subfolders = root.spark.createDataFrame(
        pa.table({"name": pa.array(root.names(), pa.string())})
    )
    return subfolders.mapInArrow(
        list_partition, "location string, size_bytes bigint, modified_nanos bigint"
    )


def read_lines(root: Folder, files: DataFrame) -> DataFrame:
    """Read the file at each ``location`` into ``line_number`` and ``line``, consistent with ``add_line_numbers``.

    Each line retains its file's other columns. A single task reads each file, so this is intended for small files.
    """
    root_uri = root.qualified()
    keep_cols = files.drop("location").columns

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _RootedFileSystem(root_uri)
        for batch in batches:
            locations = enumerate(batch["location"].to_pylist())
            lines = (
                (index, *line)
                for index, location in locations
                for line in filesystem.lines(location)
            )
            for chunk in batched(lines, _LINES_PER_BATCH):
                indices, numbers, texts = map(pa.array, zip(*chunk))
                yield batch.select(keep_cols).take(indices).append_column(
                    "line_number", numbers
                ).append_column("line", texts)

    schema = (
        files.select(*keep_cols).schema.add("line_number", "long").add("line", "binary")
    )
    return files.mapInArrow(read_partition, schema).withColumn(
        "line", col("line").cast("string")
    )


def move_files(
    root: Folder, files: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Move each file between two locations under ``root``. ``is_moved`` indicates whether it is at its target."""
    return _apply_per_file(
        root, files, _RootedFileSystem.move, [source_col, target_col], "is_moved"
    )


def remove_files(temp_folder: TempFolder, files: DataFrame) -> DataFrame:
    """Delete the file at each ``location`` from a folder created by this run. ``is_gone`` reports the result."""
    return _apply_per_file(
        temp_folder, files, _RootedFileSystem.remove, ["location"], "is_gone"
    )


def check_files_exist(
    root: Folder, files: DataFrame, location_col: str, result_col: str
) -> DataFrame:
    """Add a boolean column indicating whether a file exists at each location under ``root``."""
    return _apply_per_file(
        root, files, _RootedFileSystem.exists, [location_col], result_col
    )


def _apply_per_file(
    root: Folder,
    files: DataFrame,
    operation: Callable[..., bool],
    arg_cols: Sequence[str],
    result_col: str,
) -> DataFrame:
    root_uri = root.qualified()
    keep_cols = [name for name in files.columns if name != "content"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem = _RootedFileSystem(root_uri)
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in arg_cols))
            results = pa.array(
                [operation(filesystem, *row) for row in rows], pa.bool_()
            )
            yield batch.select(keep_cols).append_column(result_col, results)

    return files.mapInArrow(
        process_partition, files.select(*keep_cols).schema.add(result_col, "boolean")
    )


class _RootedFileSystem:
    """Per-task file system wrapper that resolves paths relative to a root folder."""

    def __init__(self, root_uri: str):
        scheme, authority, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", root_uri
        ).groups("")
        self._files, base = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        self._root = base.rstrip("/") + path
        self._made_folders: set[str] = set()

    def exists(self, location: str) -> bool:
        return self._files.get_file_info(self._path(location)).is_file

    def files_in(self, subfolder: str) -> Iterator[tuple[str, int, int]]:
        if not self.exists(subfolder):
            for entry in self._files.get_file_info(
                fs.FileSelector(self._path(subfolder), recursive=True)
            ):
                location = entry.path.removeprefix(f"{self._root}/")
                if entry.is_file and not re.search("/[_.]", location):
                    yield location, entry.size, entry.mtime_ns

    def lines(self, location: str) -> Iterator[tuple[int, bytes]]:
        try:
            stream = self._files.open_input_stream(
                self._path(location), compression="detect"
            )
        except FileNotFoundError:
            return
        is_compressed = isinstance(stream, pa.CompressedInputStream)
        with io.BufferedReader(stream) as reader:
            for line_number, line in enumerate(reader, 1):
                if is_compressed or line.endswith(b"\n"):
                    line = line.removesuffix(b"\n").removesuffix(b"\r")
                yield line_number, (
                    line.removeprefix(BOM_UTF8) if line_number == 1 else line
                )

    def write(self, location: str, content: bytes) -> bool:
        folder, name = posixpath.split(self._prepare(location))
        temp_path = f"{folder}/.{uuid.uuid4().hex}-{name}"
        with self._files.open_output_stream(temp_path, compression="detect") as stream:
            stream.write(content)
        self._files.move(temp_path, f"{folder}/{name}")
        return True

    def move(self, source: str, target: str) -> bool:
        try:
            self._files.move(self._path(source), self._prepare(target))
        except OSError:
            if not self.exists(target):
                raise
        return True

    def remove(self, location: str) -> bool:
        try:
            self._files.delete_file(self._path(location))
        except OSError:
            return not self.exists(location)
        return True

    def _prepare(self, location: str) -> str:
        path = self._path(location)
        folder = posixpath.dirname(path)
        if folder not in self._made_folders:
            self._files.create_dir(folder)
            self._made_folders.add(folder)
        return path

    def _path(self, location: str) -> str:
        if ".." in location.split("/"):
            raise ValueError(f"{location} leads out of {self._root}")
        return f"{self._root}/{location}"
