"""Directory utilities for the cluster's shared file system, with atomic publishing by rename."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Spark readers ignore names that start with an underscore, which hides temporary and replaced output.
_TEMP_DIR = "_drafts"
_SWAPPING_DIR = "_swapping"
_REPLACED_DIR = "_replaced"


class Folder:
    """A path on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves identically on every node."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        if not entries:
            return []
        # Fetch all paths as a single string to avoid one JVM call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            self._java("org.apache.commons.lang3.ArrayUtils")
            .toString(paths)
            .removeprefix("{")
            .removesuffix("}")
        )
        names = f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def undo_broken_swaps(self) -> None:
        """Restore subfolders moved aside by an interrupted ``swap_in``, and archive those already replaced."""
        for name in (self / _SWAPPING_DIR).names():
            backup = self / _SWAPPING_DIR / name
            if (self / name).exists():
                (self / _REPLACED_DIR).create()
                backup._rename(self / _REPLACED_DIR / f"{name}-{uuid.uuid4().hex}")
            else:
                backup._rename(self / name)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numbers of the entries named ``<prefix>=<number>``, in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.names()
            if name.startswith(f"{prefix}=")
        )

    def next_number(self, prefix: str) -> int:
        return max(self.numbers(prefix), default=-1) + 1

    @contextmanager
    def draft(self) -> Iterator[TempFolder]:
        """Yield a hidden temporary subfolder that is deleted on exit unless it has been published."""
        temp_folder = TempFolder(self)
        try:
            yield temp_folder
        finally:
            if not temp_folder.published:
                temp_folder.remove()

    def _rename(self, target: Folder) -> None:
        file_system, source = self._locate()
        destination = self._java("org.apache.hadoop.fs.Path")(target.path)
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise FileExistsError(
                f"cannot publish {target.path}: is another job writing to the same folder?"
            )

    def _locate(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return _java_class(self.spark._jvm, class_name)


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


class TempFolder(Folder):
    """A uniquely named temporary folder owned by this run. Only this folder type supports deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{_TEMP_DIR}/{uuid.uuid4().hex}")
        self._parent = parent
        self.published = False

    def part(self, name: str) -> TempFolder:
        """Return a child of this folder that can be published independently to the same parent."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def publish(self, name: str) -> None:
        """Publish this folder atomically by renaming it into its parent."""
        target = self._parent / name
        self._rename(target)
        self.path = target.path
        self.published = True

    def swap_in(self, name: str) -> None:
        """Publish this folder as ``name``, archiving any existing entry under ``_replaced`` instead of deleting it."""
        self._parent.undo_broken_swaps()
        try:
            if (self._parent / name).exists():
                (self._parent / _SWAPPING_DIR).create()
                (self._parent / name)._rename(self._parent / _SWAPPING_DIR / name)
            self.publish(name)
        finally:
            self._parent.undo_broken_swaps()

    def add_to(self, name: str) -> None:
        """Publish this folder's files one at a time into an existing subfolder of its parent."""
        for file_name in self.names():
            self.part(file_name).publish(f"{name}/{file_name}")

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
