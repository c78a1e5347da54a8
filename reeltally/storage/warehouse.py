"""Versioned Parquet tables with atomic multi-table transactions.

Overwriting a Parquet folder deletes before it writes, so a failure in between loses rows, and a
retried append duplicates them. Here a job writes only new folders and then commits a manifest that
lists the current folders of every partition. Readers use the latest manifest, so they never see
uncommitted data, and older versions remain readable. Only one writer is supported at a time.

Late-arriving rows cause small updates to many partitions, so keyed tables use merge-on-read: a
partition's first folder is its base, and changes are appended as deltas that readers merge with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.model import Table
from reeltally.operators.joins import bloom_prefilter
from reeltally.settings import default_settings
from reeltally.storage.files import FileSystem
from reeltally.storage.journal import Journal
from reeltally.storage.scratch import scratch_folder

PARTITION = "part"
NULL_PARTITION = "none"

DELTAS_PER_COMPACTION = 16
# Rewrite a base only when its deltas reach this fraction of its row count.
_COMPACTION_RATIO = 0.25

# Every version is retained, so use zstd to save space. Concurrent writers let a task skip the
# sort before a partitioned write, unless its rows span more partitions than this limit.
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


class Batch(NamedTuple):
    """The idempotency key for a unit of work. Batch numbers may arrive out of order."""

    source: str
    number: int = 0


def partition_name(table: Table) -> Column:
    """Return an expression for each row's partition name."""
    value = table.partition() if table.partition else F.lit(None)
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


def partitions_of(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct partitions in `df`. The list is bounded by the table's date range."""
    if table.partition is None:
        return [NULL_PARTITION]
    return [name for (name,) in df.select(partition_name(table)).distinct().collect()]


class Snapshot:
    """A view of all tables as of one commit.

    `notes` holds small metadata values that a job persists between commits.
    """

    def __init__(
        self, spark: SparkSession, fs: FileSystem, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.version = version
        self.notes: dict = manifest.get("notes", {})
        # Applied batch numbers per source, as contiguous, inclusive [first, last] ranges.
        self._applied: dict[str, list[list[int]]] = manifest.get("applied", {})
        self._tables: dict[str, dict[str, list[str]]] = manifest.get("tables", {})
        self._layouts: dict[str, str] = manifest.get("layouts", {})
        self._files = fs

    def has_applied(self, batch: Batch) -> bool:
        ranges = self._applied.get(batch.source, ())
        return any(first <= batch.number <= last for first, last in ranges)

    def batches_applied(self, source: str) -> int:
        return sum(last - first + 1 for first, last in self._applied.get(source, ()))

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return a table's mapping from partition name to data folders."""
        return self._tables.setdefault(table.folder, {})

    def all_folders(self) -> set[str]:
        folder_lists = (
            folders for table in self._tables.values() for folders in table.values()
        )
        return set().union(*folder_lists)

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty."""
        partition_folders = self.folders(table)
        names = sorted(partition_folders if partitions is None else set(partitions))
        folder_lists = [
            partition_folders[name] for name in names if name in partition_folders
        ]
        if self._layouts.get(table.folder, "").endswith("keyed"):
            return self._with_deltas(table, folder_lists)
        return self._scan(table, chain(*folder_lists))

    def read_keys(self, table: Table, keys: DataFrame) -> DataFrame:
        """Look up `keys` in a keyed table. The pre-shuffle Bloom filter may keep extra rows."""
        df = self._scan(table, chain(*self.folders(table).values()))
        return table.conform(
            table.combine(bloom_prefilter(df, keys.select(*table.key)))
        )

    def file_sizes(self, table: Table) -> DataFrame:
        """Return the number of data `files` and `bytes` per partition, using only file listings."""
        paths = self._paths(
            folder for folders in self.folders(table).values() for folder in folders
        )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        name = F.regexp_extract("path", f"/{PARTITION}=([^/]+)/[^/]+$", 1)
        return (
            reader.load(paths)
            .groupBy(
                (name if table.partition else F.lit(NULL_PARTITION)).alias(PARTITION)
            )
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def _with_deltas(self, table: Table, folder_lists: list[list[str]]) -> DataFrame:
        """Merge deltas with their bases on read, re-aggregating only the keys that have deltas."""
        compacted = self._scan(
            table, [base for base, *deltas in folder_lists if not deltas]
        )
        if all(len(folders) == 1 for folders in folder_lists):
            return compacted
        if not table.key:
            raise ValueError(
                f"{table.folder} has deltas, so it must be read as a keyed table."
            )
        bases = self._scan(table, [base for base, *deltas in folder_lists if deltas])
        changes = self._scan(table, chain(*(deltas for _, *deltas in folder_lists)))
        # Wrap the join key in a struct to make the comparison null-safe.
        keys = changes.select(F.struct(*table.key).alias("_key"))
        changed, unchanged = (
            bases.join(keys, F.struct(*table.key) == F.col("_key"), how)
            for how in ("semi", "anti")
        )
        return compacted.union(unchanged).union(
            table.conform(table.combine(changed.union(changes)))
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._files.root}/{folder}" for folder in folders]

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = self._paths(folders)
        if not paths:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which others see only after the commit."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the written rows."""
        return self.replace(table, df, partitions=())

    def add(
        self,
        table: Table,
        changes: DataFrame,
        compact_after: int = DELTAS_PER_COMPACTION,
    ) -> DataFrame:
        """Write `changes`, already combined by key, as a delta and return the written rows.

        Once a partition has `compact_after` deltas, they are compacted into one, or into the base
        if they are large relative to it. Write volume thus scales with the changes, not the table.
        """
        written = self.append(table, changes)
        if to_compact := [
            name
            for name, folders in self.folders(table).items()
            if len(folders) > compact_after
        ]:
            self._thin_deltas(table, to_compact)
        return written

    def fold(self, table: Table, partitions: Iterable[str] | None = None) -> None:
        """Compact a keyed table's deltas into their bases, so that reads become plain scans."""
        partition_folders = self.folders(table)
        names = partition_folders if partitions is None else partitions
        if to_compact := [name for name in names if len(partition_folders[name]) > 1]:
            self.replace(table, self.read(table, to_compact), to_compact)

    def append_unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Append the distinct rows that are not already in the table and return the written rows.

        The comparison is null-safe. Only the affected partitions are scanned, and partial
        aggregation removes duplicates before the shuffle, however many there are.
        """
        df = table.conform(df)
        existing = self.read(table, self._touched(table, df)).withColumn(
            "_stored", F.lit(True)
        )
        combined = existing.unionByName(df, allowMissingColumns=True)
        deduplicated = combined.groupBy(*df.columns).agg(
            F.max("_stored").alias("_stored")
        )
        return self.append(table, deduplicated.filter(F.col("_stored").isNull()))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an entire table, including its layout, and return the written rows."""
        self._layouts.pop(table.folder, None)
        return self.replace(table, df, list(self.folders(table)))

    def merge(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by `df`, applying `combine` to existing and new rows.

        Other partitions are neither read nor written.
        """
        affected_partitions = self._touched(table, df)
        existing = self.read(table, affected_partitions).select(df.columns)
        self.replace(table, combine(existing.unionByName(df)), affected_partitions)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[str],
        rebalance: bool = True,
    ) -> DataFrame:
        """Truncate the given partitions, append `df`, and return the written rows.

        Rebalancing writes one file per small partition and splits large partitions across
        tasks. Disable it if `df` is already partitioned the way it should be stored.
        """
        self._check_layout(table)
        folder = f"_versions/{table.folder}/{self.version:06d}-{uuid4().hex[:12]}"
        path = f"{self._files.root}/{folder}"
        df = table.conform(df)
        if table.partition is None:
            with default_settings(df.sparkSession, _WRITE_SETTINGS):
                df.write.parquet(path)
            new_folders = {NULL_PARTITION: folder}
        else:
            df = df.withColumn(PARTITION, partition_name(table))
            if rebalance:
                df = df.hint("rebalance", PARTITION)
            with default_settings(df.sparkSession, _WRITE_SETTINGS):
                df.write.partitionBy(PARTITION).parquet(path)
            new_folders = {
                entry.removeprefix(f"{PARTITION}="): f"{folder}/{entry}"
                for entry in self._files.names_in(folder)
                if entry.startswith(f"{PARTITION}=")
            }
        partition_folders = self.folders(table)
        for name in partitions:
            partition_folders.pop(name, None)
        for name, location in new_folders.items():
            partition_folders.setdefault(name, []).append(location)
        return self._scan(table, new_folders.values())

    def mark_applied(self, batch: Batch) -> None:
        ranges = []
        for first, last in sorted(
            [*self._applied.get(batch.source, ()), [batch.number] * 2]
        ):
            if ranges and ranges[-1][1] + 1 == first:
                first = ranges.pop()[0]
            ranges.append([first, last])
        self._applied[batch.source] = ranges

    def manifest(self) -> dict:
        return {
            "tables": self._tables,
            "layouts": self._layouts,
            "applied": self._applied,
            "notes": self.notes,
        }

    def _thin_deltas(self, table: Table, partitions: list[str]) -> None:
        partition_folders = self.folders(table)

        def read_deltas(names: Iterable[str]) -> DataFrame:
            return self._scan(
                table, chain(*(partition_folders[name][1:] for name in names))
            )

        bases = self._scan(table, [partition_folders[name][0] for name in partitions])
        base_counts, delta_counts = (
            Counter(dict(df.groupBy(partition_name(table)).count().collect()))
            for df in (bases, read_deltas(partitions))
        )
        below_threshold = {
            name
            for name in partitions
            if delta_counts[name] < _COMPACTION_RATIO * base_counts[name]
        }
        self.fold(table, set(partitions) - below_threshold)
        if below_threshold:
            merged_deltas = table.combine(read_deltas(below_threshold))
            partition_folders.update(
                {name: partition_folders[name][:1] for name in below_threshold}
            )
            self.append(table, merged_deltas)

    def _touched(self, table: Table, df: DataFrame) -> list[str]:
        return partitions_of(table, df) if self.folders(table) else []

    def _check_layout(self, table: Table) -> None:
        """Reject layout mismatches: a narrower view is safe to read, but writes would lose data."""
        properties = {"partitioned": table.partition, "keyed": table.key}
        layout = ", ".join(
            [table.schema.simpleString(), *filter(properties.get, properties)]
        )
        stored_layout = self._layouts.setdefault(table.folder, layout)
        if layout != stored_layout:
            raise ValueError(
                f"{table.folder} is stored as {stored_layout}, not as {layout}"
            )


class Warehouse:
    """A collection of versioned tables under one root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self._manifests = Journal(spark, f"{root}/_manifests")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, scratch_folder(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest one by default."""
        version = self._manifests.last_number() if version is None else version
        return Snapshot(self.spark, self._files, version, self._manifests.read(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def superseded_folders(self, oldest_kept: int) -> set[str]:
        """Return the root-relative folders referenced only by versions before `oldest_kept`.

        The library never deletes them; the retention policy is left to the warehouse owner.
        """
        old_folders = (
            self.snapshot(version).all_folders() for version in range(1, oldest_kept)
        )
        return set().union(*old_folders) - self.snapshot(oldest_kept).all_folders()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically. Nothing is committed if it raises."""
        transaction = self._begin()
        yield transaction
        self._commit(transaction)

    def apply(self, batch: Batch, process_batch: Callable[..., object], *args) -> bool:
        """Run and commit `process_batch(transaction, *args)` unless `batch` was already applied."""
        transaction = self._begin()
        if transaction.has_applied(batch):
            return False
        transaction.mark_applied(batch)
        process_batch(transaction, *args)
        self._commit(transaction)
        return True

    def _begin(self) -> Transaction:
        version = self._manifests.last_number()
        return Transaction(
            self.spark, self._files, version + 1, self._manifests.read(version)
        )

    def _commit(self, transaction: Transaction) -> None:
        self._manifests.write(transaction.version, transaction.manifest())
