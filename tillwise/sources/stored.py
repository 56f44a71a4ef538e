"""Parquet tables with atomic append, overwrite and upsert operations.

Each write is committed by publishing one folder. An optional batch name is embedded in the folder name,
so the data and its batch marker are committed together and a restarted job cannot apply a batch twice.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.operators.joins import Lookup, skew_safe_join
from tillwise.session import create_local_frame
from tillwise.sources.folders import (
    Folder,
    Version,
    VersionedFolder,
    validate_batch_name,
    generate_batch_name,
)
from tillwise.sources.scratch import cached

log = logging.getLogger(__name__)

_COMPACTED_PATTERN = re.compile(r"~from(\d+)~in(\d+)")


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Run a write and return the number of rows written, without a second pass over the data."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


class _StoredTable:
    """Base class for Parquet tables. If a schema is given, a table that was never written reads as empty."""

    def __init__(self, folder: Folder, schema: str | StructType | None = None):
        self.folder = folder
        self.spark = folder.spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _reader(self, *extra_fields: StructField) -> DataFrameReader:
        reader = self.spark.read
        return (
            reader.schema(StructType([*self.schema, *extra_fields]))
            if self.schema
            else reader
        )

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"Nothing is stored in {self.folder}")
        return create_local_frame(self.spark, [], self.schema)


class AppendTable(_StoredTable):
    """An append-only table written in atomic batches."""

    def __init__(
        self,
        folder: Folder,
        schema: str | StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema)
        self.partition_by = list(partition_by)

    def _batch_folder(self, batch_name: str) -> Folder:
        return self.folder / f"load_batch={validate_batch_name(batch_name)}"

    def batches(self) -> list[str]:
        """Return the names of the committed batches, in sorted order."""
        return sorted(name.partition("=")[2] for name in self.folder.names())

    def holds(self, batch_name: str) -> bool:
        return self._batch_folder(batch_name).exists()

    def append(self, df: DataFrame, batch_name: str | None = None) -> int:
        """Atomically append ``df`` and return the number of rows written.

        An empty DataFrame creates no batch, and a named batch that is already committed is skipped.
        """
        target = self._batch_folder(batch_name or generate_batch_name())
        if target.exists():
            return 0
        with target.staging() as staged:
            row_count = write_and_count(
                df,
                lambda out: out.write.parquet(
                    staged.path, partitionBy=self.partition_by
                ),
            )
            if row_count:
                target.publish(staged)
        log.info("Appended %d rows to %s", row_count, self.folder)
        return row_count

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read the whole table, or only the given batch."""
        folder = self._batch_folder(batch_name) if batch_name else self.folder
        if not any(folder.names()):
            return self._empty()
        if self.partition_by:
            return self._reader().parquet(folder.path).drop("load_batch")
        return self._reader().parquet(folder.path, recursiveFileLookup=True)


class OverwriteTable(_StoredTable):
    """A table that is overwritten in full. The previous version stays readable until the new one is committed."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        with VersionedFolder(self.folder).publish() as version:
            row_count = write_and_count(
                df, lambda out: out.write.parquet(version.folder.path)
            )
        log.info("Replaced %s with %d rows", self.folder, row_count)
        return row_count

    def read(self) -> DataFrame:
        latest_version = VersionedFolder(self.folder).newest()
        return (
            self._reader().parquet(latest_version.folder.path)
            if latest_version
            else self._empty()
        )


class DatedTable(_StoredTable):
    """A date-partitioned table that supports overwriting selected partitions."""

    def __init__(
        self,
        folder: Folder,
        partition_column: str,
        schema: str | StructType | None = None,
    ):
        super().__init__(folder, schema)
        self.column = partition_column

    def _owners(self) -> dict[str, Folder]:
        """Map each partition name to the folder of the latest version that contains it."""
        folder_by_partition: dict[str, Folder] = {}
        for version in VersionedFolder(self.folder).newest_first():
            for partition in version.folder.names():
                folder_by_partition.setdefault(partition, version.folder)
        return folder_by_partition

    def holds(self, dates: Sequence[object]) -> set:
        """Return the subset of ``dates`` that have a partition, including empty partitions."""
        folder_by_partition = self._owners()
        return {day for day in dates if f"{self.column}={day}" in folder_by_partition}

    def replace(self, df: DataFrame, dates: Sequence[object]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``. A date with no rows gets an empty partition."""
        with VersionedFolder(self.folder).publish() as version:
            df.write.parquet(version.folder.path, partitionBy=self.column)
            for day in dates:
                (version.folder / f"{self.column}={day}").create()

    def read(self) -> DataFrame:
        paths_by_base: dict[str, list[str]] = {}
        for partition, version_folder in self._owners().items():
            paths_by_base.setdefault(version_folder.path, []).append(
                f"{version_folder}/{partition}"
            )
        scans = [
            self._reader().option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, scans) if scans else self._empty()


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and reads return the latest row per key. Beyond ``max_deltas`` versions,
    the most recent are compacted into one. An older version is included only once the newer ones total at least
    half its size, so small batches never rewrite a large table. Compacted versions are hash-bucketed by key with a
    target size of ``bucket_bytes``, so key lookups scan only the matching buckets.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: str | StructType | None = None,
        max_deltas: int = 16,
        bucket_bytes: int = 2**25,
    ):
        super().__init__(folder, schema)
        self.key = list(key)
        self.max_deltas = max_deltas
        self.bucket_bytes = bucket_bytes
        self._versions = VersionedFolder(folder)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        labels = [version.label for version in self._versions.newest_first()]
        return [
            label
            for label in reversed(labels)
            if label and not _COMPACTED_PATTERN.fullmatch(label)
        ]

    def holds(self, batch_name: str | None) -> bool:
        return batch_name is not None and self._versions.has_label(batch_name)

    def _live_versions(self) -> list[Version]:
        return self._versions.chain(
            lambda version: _parse_version_layout(version)[0] - 1
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys_df``. Key matching is null-safe."""
        versions = self._live_versions()
        if not versions:
            return self._empty()
        if keys_df is None:
            return self._current(versions)
        typed_keys_df = keys_df.select(*self.key).to(
            self._scan([versions[0].folder]).select(*self.key).schema
        )
        key_lookup = Lookup(typed_keys_df.distinct(), self.key)
        df = key_lookup.attach(
            self._scan(
                self._folders_with(key_lookup.frame, versions) or [versions[0].folder]
            )
        )
        return self._newest_per_key(df) if len(versions) > 1 else df.drop("_version")

    def _current(self, versions: Sequence[Version]) -> DataFrame:
        *delta_folders, base_folder = (version.folder for version in versions)
        base_df = self._scan([base_folder]).drop("_version")
        if not delta_folders:
            return base_df
        # The base version is usually by far the largest. The anti join avoids shuffling it while the deltas are small.
        delta_df = self._scan(delta_folders)
        unchanged_df = skew_safe_join(
            base_df, delta_df.select(*self.key), self.key, "anti"
        )
        return unchanged_df.unionByName(self._newest_per_key(delta_df))

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets)).alias("key_bucket")

    def _folders_with(
        self, keys_df: DataFrame, versions: Sequence[Version]
    ) -> list[Folder]:
        """Return the folders that may contain the given keys.

        Bucket counts are powers of two, so bucket IDs for the largest count determine those for every smaller count.
        """
        counts = [_parse_version_layout(version)[1] for version in versions]
        bucket_rows = (
            keys_df.select(self._bucket(max(counts))).distinct().collect()
            if max(counts) > 1
            else []
        )
        folders = []
        for (_, _, folder), count in zip(versions, counts):
            candidates = (
                folder / f"key_bucket={bucket}"
                for bucket in {index % count for [index] in bucket_rows}
            )
            folders += filter(Folder.exists, candidates) if count > 1 else [folder]
        return folders

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self._reader(StructField("_version", LongType()))
        return reader.parquet(*map(str, folders), recursiveFileLookup=True)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop("_version").columns), "_version")
        return df.groupBy(*self.key).agg(latest_row.alias("newest")).select("newest.*")

    def _write(self, df: DataFrame, label: str, num_buckets: int = 1) -> None:
        with self._versions.publish(label) as version:
            typed_df = df.to(self.schema.toNullable()) if self.schema else df
            versioned_df = typed_df.withColumn(
                "_version", lit(version.number).cast("bigint")
            )
            if num_buckets == 1:
                versioned_df.write.parquet(version.folder.path)
            else:
                bucketed_df = versioned_df.select(
                    "*", self._bucket(num_buckets)
                ).repartition("key_bucket")
                bucketed_df.write.parquet(version.folder.path, partitionBy="key_bucket")

    def _compact(self) -> None:
        """Compact recent versions when there are too many, or split a large new version into buckets."""
        versions = self._live_versions()
        if (
            len(versions) <= self.max_deltas
            and versions[0].folder.size() <= self.bucket_bytes
        ):
            return
        sizes = [version.folder.size() for version in versions]
        merge_count = 1 + max(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[:i])), default=0
        )
        num_buckets = 1 << (sum(sizes[:merge_count]) // self.bucket_bytes).bit_length()
        if merge_count > 1 or num_buckets > 1:
            self._write(
                self._current(versions[:merge_count]),
                f"~from{_parse_version_layout(versions[merge_count - 1])[0]}~in{num_buckets}",
                num_buckets,
            )

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert ``df``, which must have one row per key. A batch that is already committed is skipped."""
        if not self.holds(batch_name):
            self._write(df, batch_name or "")
            self._compact()

    def merge(
        self,
        df: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        batch_name: str | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for the same keys, apply ``combine_fn`` and upsert the result."""
        if self.holds(batch_name):
            return
        if self._versions.newest() is None:
            self.upsert(combine_fn(df), batch_name)
            return
        with cached(df):
            self.upsert(combine_fn(self.read(df).unionByName(df)), batch_name)


def _parse_version_layout(version: Version) -> tuple[int, int]:
    """Return the oldest version number included in ``version`` and the bucket count of ``version``."""
    match = _COMPACTED_PATTERN.fullmatch(version.label)
    return (int(match[1]), int(match[2])) if match else (version.number, 1)
