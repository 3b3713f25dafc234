"""Job output warehouse: a catalog namespace whose tables are stored under one folder."""

import zlib
from collections.abc import Callable, Sequence
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from motorlake.sources import files
from motorlake.sources.history_folder import HistoryStore
from motorlake.sources.staging import get_shared_folder, unique_name
from motorlake.sources.swap_folder import BucketSpec, TableVersion, DoubleBufferedTable

VIEW_FILE = "_view.sql"
CHANGES_SUFFIX = "_changes"
# Glob patterns that identify an append-only table: streaming sink metadata or partition directories.
APPENDED_TABLE_MARKERS = "_spark_metadata,*=*"


class Warehouse:
    """Named tables in ``namespace``, stored in ``location`` in a self-describing file format such as Parquet or ORC.

    All state is persisted in the folder, so later runs can rediscover the tables even without a persistent
    catalog. ``platform`` is the label that the run log uses to record where a stage ran.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        platform: str = "spark",
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualify_path(spark, str(location))
        self.platform = platform
        self.table_format = table_format
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [namespace, self.location],
        )
        registered_location = files.qualify_path(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        if registered_location != self.location:
            raise ValueError(
                f"the namespace {namespace} already belongs to {registered_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared folder."""
        namespace = unique_name("motorlake")
        return cls(spark, namespace, f"{get_shared_folder(spark)}/{namespace}")

    def within(self, name: str) -> Self:
        """Return a warehouse with its own namespace, stored in a subfolder of this one."""
        return type(self)(
            self.spark,
            f"{self.namespace}_{name}",
            self.folder(name),
            self.platform,
            self.table_format,
        )

    def table_name(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def folder(self, name: str) -> str:
        """Return the storage path of a table, model or streaming checkpoint."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists, ignoring files left by an incomplete first write."""
        return self._copies(name).generation() > 0 or self._holds(
            name, f"{{{VIEW_FILE},{APPENDED_TABLE_MARKERS}}}"
        )

    def read(self, name: str) -> DataFrame:
        """Refresh a table's catalog entry and return its rows."""
        if version := self._copies(name).live():
            if files.glob_exists(
                self.spark, (history := self.history(name)).log_folder
            ):
                self._define_view(f"{name}{CHANGES_SUFFIX}", history.changes_query())
                self._define_view(name, history.query())
            else:
                self._point_to(name, version)
        elif self._holds(name, VIEW_FILE):
            self._define_view(
                name, files.read_text(self.spark, f"{self.folder(name)}/{VIEW_FILE}")
            )
        elif self.exists(name):
            self._register_appended(name)
        return self.spark.table(self.table_name(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from it, and return the stored table.

        The new version is written alongside the old one, which stays readable until the write completes.
        """
        self._point_to(
            name, self._copies(name).write(df, partition_by, buckets=buckets)
        )
        return self.spark.table(self.table_name(name))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the whole table."""
        if not self.exists(name):
            return self.replace(name, df)
        df.select(*self.read(name).columns).write.insertInto(self.table_name(name))
        return self.spark.table(self.table_name(name))

    def append_to_partition(
        self, name: str, df: DataFrame, column: str, value: str
    ) -> None:
        """Append rows to a single partition. Jobs may append to different partitions concurrently."""
        df.write.save(
            f"{self.folder(name)}/{column}={quote(value, safe='')}",
            self.table_format,
            mode="append",
        )
        self._register_appended(name)

    def publish(self, name: str, query: str) -> DataFrame:
        """Persist a query over a stream's stored output as a named view, and return its rows."""
        files.write_text(self.spark, f"{self.folder(name)}/{VIEW_FILE}", query)
        self._define_view(name, query)
        return self.spark.table(self.table_name(name))

    def history(self, name: str) -> HistoryStore:
        """Return the history store backing an SCD Type 2 table."""
        return HistoryStore(self._copies(name))

    def update_history(
        self, name: str, update: Callable[[HistoryStore], None]
    ) -> DataFrame:
        """Initialize or load an SCD Type 2 table with ``update``, and return all row versions."""
        update(self.history(name))
        return self.read(name)

    def changes(self, name: str) -> DataFrame:
        """Return the change feed of an SCD Type 2 table, available in SQL as ``<name>_changes``."""
        self.read(name)
        return self.spark.table(self.table_name(f"{name}{CHANGES_SUFFIX}"))

    def _copies(self, name: str) -> DoubleBufferedTable:
        return DoubleBufferedTable(
            self.spark, self.folder(name), self.table_format, self.namespace
        )

    def _holds(self, name: str, pattern: str) -> bool:
        return files.glob_exists(self.spark, f"{self.folder(name)}/{pattern}")

    def _define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS {query}")

    def _point_to(self, name: str, version: TableVersion) -> None:
        """Point the table's catalog entry at ``version``.

        Changing the location is atomic for readers. Partitioned tables and schema changes require recreating the entry.
        """
        catalog = self.spark.catalog
        table = self.table_name(name)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in version.schema
        )
        definition = f"({columns}) USING {self.table_format}"
        if version.partition_by:
            definition += f" PARTITIONED BY ({', '.join(version.partition_by)})"
        if version.buckets:
            definition += f" CLUSTERED BY ({', '.join(version.buckets.columns)}) INTO {version.buckets.number} BUCKETS"
        # The table comment stores a fingerprint that shows whether the entry can be reused for this version.
        fingerprint = (
            f"layout {zlib.crc32(definition.encode())}"
            + f", write {version.generation}" * bool(version.partition_by)
        )
        if catalog.tableExists(table):
            entry = catalog.getTable(table)
            if entry.description == fingerprint:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, version.folder]
                )
                return
            # Dropping an external table removes only its catalog entry, not its data files.
            if entry.tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is in the catalog, but is not a plain table of this warehouse"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [table])
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {definition} LOCATION ? COMMENT ?"
        self.spark.sql(create_sql, [table, version.folder, fingerprint])
        if version.partition_by:
            catalog.recoverPartitions(table)

    def _register_appended(self, name: str) -> None:
        catalog = self.spark.catalog
        table = self.table_name(name)
        if not catalog.tableExists(table):
            catalog.createTable(table, self.folder(name), self.table_format)
        if self._holds(name, "*=*"):
            catalog.recoverPartitions(table)
        else:
            catalog.refreshTable(table)
