"""Folder operations on any Hadoop file system, with atomic publishing by rename.

Output is written to a hidden staging folder and published with a single rename, so readers never see partial
output. As with Spark's streaming checkpoints, the file system must support atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_batch_name() -> str:
    """Generate a unique default batch name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def validate_batch_name(name: str) -> str:
    """Return the batch name, or raise ``ValueError`` if it is not safe to use in a folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"Batch names are made of letters, digits, '_', '.' and '-': {name!r}"
        )
    return name


def _get_entry_name(entry: JavaObject) -> str:
    return entry.getPath().getName()


class Folder:
    """A path on a Hadoop file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def absolute(self) -> Folder:
        return Folder(self.spark, self._fs.makeQualified(self._path).toString())

    def parent(self) -> Folder:
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "[^_.]*") -> Iterator[str]:
        """Iterate over entry names matching a glob, in descending order. Hidden entries are excluded by default.

        Names are fetched lazily, so finding the latest of many batches stays cheap.
        """
        return map(_get_entry_name, reversed(self._entries(pattern)))

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path.rstrip("/"))
        return self._fs.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging folder for this path. It is deleted on exit unless it has been published.

        It is placed under the nearest existing ancestor, so an aborted write leaves no folders behind.
        """
        ancestor = self.parent()
        while not ancestor.exists():
            ancestor = ancestor.parent()
        staging_folder = ancestor / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            self._fs.delete(staging_folder._path, True)

    def publish(self, staging_folder: Folder) -> None:
        """Atomically rename the staging folder to this path, which must not already exist."""
        self.parent().create()
        renamed = not self.exists() and self._fs.rename(
            staging_folder._path, self._path
        )
        # If a concurrent writer creates the path after the check, the rename nests the staging folder inside it.
        if not renamed or (self / staging_folder.name).exists():
            raise FileExistsError(f"Could not publish {self}: the path is taken")


class Version(NamedTuple):
    number: int
    label: str
    folder: Folder


class VersionedFolder:
    """A folder with one numbered subfolder per version, where the latest version is the active one.

    Each update publishes a new version. Earlier versions are retained so in-progress reads are unaffected;
    cleanup is left to the owner's retention policy. Assumes a single writer at a time.
    """

    _NUMBER = "v" + "[0-9]" * 10

    def __init__(self, folder: Folder):
        self.folder = folder

    def _version(self, name: str) -> Version:
        number, _, label = name.partition("-")
        return Version(int(number[1:]), label, self.folder / name)

    def newest_first(self) -> Iterator[Version]:
        return map(self._version, self.folder.names(f"{self._NUMBER}*"))

    def chain(self, get_previous_number: Callable[[Version], int]) -> list[Version]:
        """Return the version chain, starting at the latest and following ``get_previous_number`` until it reaches 0."""
        entries = self.folder._entries(f"{self._NUMBER}*")
        versions = []
        end = len(entries)
        while end:
            versions.append(self._version(_get_entry_name(entries[end - 1])))
            skips_versions = (
                previous_number := get_previous_number(versions[-1])
            ) < versions[-1].number - 1
            end = (
                bisect_left(
                    entries, f"v{previous_number + 1:010d}", hi=end, key=_get_entry_name
                )
                if skips_versions
                else end - 1
            )
        return versions

    def has_label(self, label: str) -> bool:
        return any(self.folder.names(f"{self._NUMBER}-{validate_batch_name(label)}"))

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def publish(self, label: str = "") -> Iterator[Version]:
        """Yield the next version, staged for writing, and publish it if the block exits without an error."""
        latest_version = self.newest()
        number = latest_version.number + 1 if latest_version else 1
        target = self.folder / (
            f"v{number:010d}-{label}" if label else f"v{number:010d}"
        )
        with target.staging() as staging_folder:
            yield Version(number, label, staging_folder)
            target.publish(staging_folder)
