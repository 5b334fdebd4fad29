"""Parquet tables under one folder with atomic multi-table commits.

Spark's own ``overwrite`` deletes a table before it writes the new one, and ``append`` can expose
partial writes. Here every write goes to a new folder, and a small versioned manifest, published
last, lists the folders that make up each table. Files are never modified or deleted, so a failed
job leaves the store unchanged and a DataFrame that was read earlier stays valid. A store supports
only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from serialis.sources.folders import Folder
from serialis.sources.tables import empty_table

# Tiered compaction merges this many folders of one tier into one of the next. This keeps the folder
# count low while rewriting each row only a logarithmic number of times.
FOLDERS_PER_TIER = 8


class StoreTypeMismatchError(ValueError):
    """Raised when the tables in the manifest differ from those the store declares."""


def _manifest_path(version: int) -> str:
    return f"manifests/{version:010d}.json"


def _parse_tier(folder: str) -> int:
    return int(folder.partition("-tier")[2] or 0)


class Snapshot:
    """A consistent view of a store's tables as of its latest commit."""

    def __init__(self, store: "Store"):
        self._store = store
        self.version = store.version()
        text = (
            store.folder.read_text(_manifest_path(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(text)
        self.batch_id: int | None = manifest.get("batch_id")
        self.folders: dict[str, list[str]] = manifest.get(
            "tables", {name: [] for name in store.TABLES}
        )
        if self.folders.keys() != store.TABLES.keys():
            raise StoreTypeMismatchError(
                f"{store.folder.location} holds another kind of store"
            )

    def read(self, table: str) -> DataFrame:
        """Read a table as of this snapshot."""
        return self._read(table, self.folders[table])

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        spark = self._store.spark
        schema = self._store.TABLES[table]
        if not folders:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(*map(self._store.folder.path, folders))


class Commit(Snapshot):
    """An open transaction that reads its own writes, which stay invisible until it is published."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, matching columns by name, and return the written rows."""
        return self._write(table, df, f"{table}/{uuid.uuid4().hex}")

    def _write(self, table: str, df: DataFrame, name: str) -> DataFrame:
        folder = self._store.folder
        codec = self._store.COMPRESSION
        df = df.to(StructType.fromDDL(self._store.TABLES[table]))
        partition_col = self._store.partition_name(table)
        if partition_col is None:
            df.write.parquet(folder.path(name), compression=codec)
            new_folders = [name]
        else:
            writer = df.withColumn("part", partition_col).write.partitionBy("part")
            writer.parquet(folder.path(name), compression=codec)
            new_folders = [f"{name}/{part}" for part in folder.subfolders(name)]
        self.folders[table] = self.folders[table] + new_folders
        return self._read(table, new_folders)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.folders[table] = []
        return self.append(table, df)

    def merge_full_tiers(self, table: str) -> None:
        """Compact the latest folders of an unpartitioned table while they form a full tier."""
        while (
            len(latest := self.folders[table][-FOLDERS_PER_TIER:]) == FOLDERS_PER_TIER
        ):
            if _parse_tier(latest[0]) != _parse_tier(latest[-1]):
                break
            del self.folders[table][-FOLDERS_PER_TIER:]
            name = f"{table}/{uuid.uuid4().hex}-tier{_parse_tier(latest[0]) + 1}"
            self._write(
                table, self._store.condense(table, self._read(table, latest)), name
            )

    def keep_partitions(self, table: str, partitions: set[str]) -> None:
        """Drop all partitions except ``partitions`` from a table, without rewriting any data."""
        folders = self.folders[table]
        self.folders[table] = [
            name for name in folders if name.partition("=")[2] in partitions
        ]


class Store:
    """A folder of tables; subclasses declare their names and schemas in ``TABLES``."""

    TABLES: ClassVar[Mapping[str, str]] = {}
    # Parquet compression codec for new files; None uses the session default.
    COMPRESSION: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def partition_name(self, table: str) -> Column | None:
        """Return a table's partition value as a plain string column, or None if unpartitioned."""
        return None

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        """Reduce a table's rows to an equivalent, ideally smaller, set for compaction."""
        return df

    def version(self) -> int:
        """Return the number of commits, using exponential search to avoid listing manifests."""

        def is_manifest_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_path(version))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_manifest_missing)

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of a table."""
        return Snapshot(self).read(table)

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Atomically publish the writes of a ``with`` block, unless it raises.

        Raises ``FileExistsError`` if another writer has committed since the block began.
        """
        commit = Commit(self)
        yield commit
        for table in self.TABLES:
            if self.partition_name(table) is None:
                commit.merge_full_tiers(table)
        last_batch_id = commit.batch_id if batch_id is None else batch_id
        manifest = json.dumps(
            {"batch_id": last_batch_id, "tables": commit.folders}, indent=1
        )
        self.folder.publish_text(_manifest_path(commit.version + 1), manifest)

    def compact(self) -> None:
        """Rewrite each table that spans multiple folders, such as after many small commits."""
        with self.commit() as commit:
            for table in self.TABLES:
                if len(commit.folders[table]) > 1:
                    commit.replace(table, self.condense(table, commit.read(table)))

    def unused_folders(self) -> list[str]:
        """List folders left by replaced or aborted writes; safe to delete when no job is active."""
        snapshot = Snapshot(self)
        referenced = {
            name.split("/")[1] for names in snapshot.folders.values() for name in names
        }
        return [
            self.folder.path(f"{table}/{name}")
            for table in filter(self.folder.exists, self.TABLES)
            for name in self.folder.subfolders(table)
            if name not in referenced
        ]
