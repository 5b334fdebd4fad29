"""Stores backed by session catalog tables, bucketed and sorted by key.

Spark uses the bucketing metadata to join and aggregate on the key without a shuffle, and prunes
point lookups to a single bucket. The tables can also be queried by name in SQL.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from serialis.sources.folders import Folder
from serialis.sources.workspace import using_settings
from serialis.stores.skipping import SMALL_PAGE_OPTIONS, bloom_filter_options
from serialis.stores.store import StoreTypeMismatchError

_TABLE_NAME_PATTERN = re.compile(r"(\w+\.)?\w+", re.ASCII)
_LAYOUT_FILE = "_layout.json"
# Reuse the existing bucketing for joins on the key plus other columns, and for plain copies.
_BUCKETED_SCAN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class BucketedTable:
    """A named Parquet table; subclasses declare its ``SCHEMA`` and its ``KEY`` column.

    Each table version is an ``edition-*`` folder under ``location`` (by default in the warehouse)
    with a layout metadata file. If the table is missing from the session catalog, it is registered
    from that file, so no metastore is needed. ``buckets`` only applies to new tables and defaults
    to the number of shuffle partitions; use ``compact`` to change it. A table supports one writer
    at a time and never deletes files.
    """

    SCHEMA: ClassVar[str]
    KEY: ClassVar[str]
    # Optional low-cardinality partition column. Must be the last column of the schema.
    PARTITION: ClassVar[str | None] = None

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not the name of a table")
        self.spark, self.name = spark, name
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        registered_location, _, _ = self._registration()
        self.folder = Folder(
            spark, location or registered_location or self._warehouse_folder()
        )
        version = self._newest_edition()
        if registered_location and (
            registered_location != self.folder.location or not version
        ):
            raise StoreTypeMismatchError(f"the name {name} is taken by another table")
        if version:
            layout = json.loads(self.folder.read_text(f"{version}/{_LAYOUT_FILE}"))
            if layout["schema"] != self.SCHEMA:
                raise StoreTypeMismatchError(
                    f"{self.folder.location} holds another kind of table"
                )
            self.buckets = layout["buckets"]
            self._point_name_to(version)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table. Raises ``AnalysisException`` if it does not exist."""
        return self.spark.table(self.name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._new_edition(), self.buckets)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns to the table schema by name."""
        self.create()
        self._insert(df, self.name, self.buckets)

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Write a new table version and point the catalog at it once the write completes.

        Readers see either the old or the new version. If the table is partitioned or ``buckets``
        changes, the table is briefly missing from the catalog during the swap.
        """
        buckets = self.buckets if buckets is None else buckets
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        version = self._new_edition()
        with self._draft(version, buckets) as staging_table:
            self._insert(df, staging_table, buckets)
        self._publish(version, buckets)

    def condensed(self) -> DataFrame:
        """Return the rows to retain during compaction."""
        return self.read()

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the ``condensed`` rows as one file per bucket, merging the files from appends.

        Pass ``buckets`` to rebucket a table that has outgrown its bucket count.
        """
        self.replace(self.condensed(), buckets)

    def unused_folders(self) -> list[str]:
        """List superseded or incomplete version folders, safe to delete while no job is running."""
        current_version = self._newest_edition()
        return [
            self.folder.path(name)
            for name in self._editions()
            if name != current_version
        ]

    def _insert(self, df: DataFrame, table_name: str, buckets: int) -> None:
        repartitioned_df = df.repartition(buckets, self.KEY)
        with using_settings(df.sparkSession, _BUCKETED_SCAN_CONF):
            repartitioned_df.to(StructType.fromDDL(self.SCHEMA)).write.insertInto(
                table_name
            )

    def _registration(self) -> tuple[str, str, int] | tuple[None, None, None]:
        """Return the table's location, version and bucket count as registered in the catalog."""
        if not self.exists():
            return None, None, None
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        if metadata.get("Type") != "EXTERNAL":
            raise StoreTypeMismatchError(
                f"the name {self.name} is taken by a view or a managed table"
            )
        table_root, _, version = metadata["Location"].rpartition("/")
        return (
            Folder(self.spark, table_root).location,
            version,
            int(metadata.get("Num Buckets", 0)),
        )

    def _warehouse_folder(self) -> str:
        database_name, _, table_name = self.name.lower().rpartition(".")
        database = self.spark.catalog.getDatabase(
            database_name or self.spark.catalog.currentDatabase()
        )
        return f"{unquote(database.locationUri)}/{table_name}"

    def _editions(self) -> list[str]:
        names = self.folder.subfolders(".") if self.folder.exists(".") else []
        return [name for name in names if name.startswith("edition-")]

    def _newest_edition(self) -> str | None:
        for version in reversed(self._editions()):
            if self.folder.exists(f"{version}/{_LAYOUT_FILE}"):
                return version
        return None

    def _new_edition(self) -> str:
        max_version = max(
            (int(name.removeprefix("edition-")) for name in self._editions()), default=0
        )
        version = f"edition-{max_version + 1:010d}"
        self.folder.create_folder(version)
        return version

    def _publish(self, version: str, buckets: int) -> None:
        layout = json.dumps({"schema": self.SCHEMA, "buckets": buckets})
        self.folder.publish_text(f"{version}/{_LAYOUT_FILE}", layout)
        self.buckets = buckets
        self._point_name_to(version)

    def _point_name_to(self, version: str) -> None:
        registered_location, registered_version, registered_buckets = (
            self._registration()
        )
        if registered_location not in (None, self.folder.location):
            raise StoreTypeMismatchError(
                f"the name {self.name} is taken by another table"
            )
        # The catalog cannot alter a table's bucket count or relocate all its partitions at once.
        if registered_buckets != self.buckets or (
            registered_version != version and self.PARTITION
        ):
            with self._draft(version, self.buckets) as staging_table:
                if self.PARTITION:
                    self.spark.catalog.recoverPartitions(staging_table)
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
        elif registered_version != version:
            location = _quote_sql_string(self.folder.path(version))
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
        elif self.PARTITION:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    @contextmanager
    def _draft(self, version: str, buckets: int) -> Iterator[str]:
        """Register a version as a staging table for the duration of a ``with`` block."""
        staging_table = f"{self.name}_draft_{uuid.uuid4().hex}"
        options = SMALL_PAGE_OPTIONS | bloom_filter_options(self.KEY)
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({self.PARTITION})" if self.PARTITION else ""
        )
        self.spark.sql(f"""
            CREATE TABLE {staging_table} ({self.SCHEMA}) USING parquet OPTIONS ({options_sql}) {partition_clause}
            CLUSTERED BY ({self.KEY}) SORTED BY ({self.KEY}) INTO {buckets} BUCKETS
            LOCATION {_quote_sql_string(self.folder.path(version))}
        """)
        try:
            yield staging_table
        finally:
            # The table is external, so dropping it removes the catalog entry but keeps the files.
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
