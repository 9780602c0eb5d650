"""A store of Parquet tables in a single Spark catalog database, which can also be queried with plain SQL."""

import atexit
from dataclasses import dataclass
from functools import partial
from posixpath import basename
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.runtime import (
    glob_paths,
    resolve_hadoop_path,
    is_running,
    new_scratch_path,
    run_concurrently,
)
from waymark.schemas import ACTIVITY_COUNT_VIEW, CORE_TABLES, SCHEMAS
from waymark.sources.journal import Journal
from waymark.sources.tables import conform_to_schema

_TABLE_DELETE_ORDER = (
    "rejected_points",
    "finished_logs",
    "logs",
    "quarantine",
    "malformed_lines",
    *reversed(CORE_TABLES),
)
# Each trackpoint batch is range-partitioned on these columns, so filters on user and time can skip most files.
_POINT_SORT_COLUMNS = ("user_id", "date_time", "id")

# Batch directories created by this process, keyed by basename. No other directories are ever deleted.
_created_in_this_run: dict[str, str] = {}


@dataclass(frozen=True)
class Store:
    """Catalog tables written in batches, with one partition per batch. Only one writer at a time is supported.

    A write saves its files to new directories, records the current table state in a journal, and only then updates
    the catalog. If any step fails, the store keeps serving the previous snapshot, and the next write starts by rolling
    back the catalog. Until then, direct SQL queries may see part of the failed write.

    The tables are external: replacing or dropping one deletes no files, so active readers are unaffected and mistakes
    are recoverable. :meth:`unused_folders` lists the directories that are safe to delete.
    """

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Store":
        """Open a store, creating its database if needed at ``location`` or in the default warehouse directory."""
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a valid database name")
        location_clause = (
            "" if location is None else f"LOCATION {_quote_sql_string(location)}"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        return cls(
            spark, database, unquote(spark.catalog.getDatabase(database).locationUri)
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch storage. Its database is dropped on exit if the session is still running."""
        store = cls.open(
            spark, f"waymark_{uuid4().hex}", new_scratch_path(spark, "store")
        )
        atexit.register(store._leave_catalog)
        return store

    def exists(self, name: str) -> bool:
        snapshot = self._journal.open_record() or {}
        return (
            bool(snapshot[name])
            if name in snapshot
            else self.spark.catalog.tableExists(self._table(name))
        )

    def read(self, name: str) -> DataFrame:
        if snapshot_paths := (self._journal.open_record() or {}).get(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(*snapshot_paths)
        return self.spark.table(self._table(name)).drop("batch_no")

    def highest(self, name: str, column: str = "id") -> int:
        """Return the maximum value of a column, or 0 if the table is missing or the column has no values."""
        return (
            (self.read(name).agg(F.max(column)).first()[0] or 0)
            if self.exists(name)
            else 0
        )

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables, creating any that do not exist."""
        self._write(tables, keep_rows=True)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite tables. The new contents may be derived from the tables being overwritten."""
        self._write(tables, keep_rows=False)

    def create_activity_count_view(self) -> None:
        """Create or replace the per-user activity count view."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._table(ACTIVITY_COUNT_VIEW)} AS "
            f"SELECT user_id, count(*) AS activity_count FROM {self._table('activities')} GROUP BY user_id"
        )

    def drop(self) -> None:
        """Drop the view and the tables in reverse dependency order, skipping any that do not exist."""
        self._undo_failed_write()
        self.spark.sql(f"DROP VIEW IF EXISTS {self._table(ACTIVITY_COUNT_VIEW)}")
        for name in _TABLE_DELETE_ORDER:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(name)}")

    def unused_folders(self) -> list[str]:
        """List batch directories orphaned by an overwrite, a drop or a failed write. Call only between writes."""
        return [
            batch_path
            for name in _TABLE_DELETE_ORDER
            for batch_path, is_used in self._on_disk(name).items()
            if not is_used
        ]

    def space(self, name: str) -> tuple[int, int]:
        """Return the total and unused sizes of a table's batch directories, in bytes."""
        total_bytes = unused_bytes = 0
        for batch_path, is_used in self._on_disk(name).items():
            filesystem, hadoop_path = resolve_hadoop_path(
                self.spark.sparkContext, batch_path
            )
            size = filesystem.getContentSummary(hadoop_path).getLength()
            total_bytes = total_bytes + size
            unused_bytes = unused_bytes + (0 if is_used else size)
        return total_bytes, unused_bytes

    def reclaim(self) -> list[str]:
        """Delete unused directories created by this process. Return those from earlier runs without deleting them."""
        self._undo_failed_write()
        for batch_path in self.unused_folders():
            if created_path := _created_in_this_run.pop(basename(batch_path), None):
                filesystem, hadoop_path = resolve_hadoop_path(
                    self.spark.sparkContext, created_path
                )
                filesystem.delete(hadoop_path, True)
        return self.unused_folders()

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/journal")

    def _write(self, tables: dict[str, DataFrame], keep_rows: bool) -> None:
        self._undo_failed_write()
        batch_paths = {
            name: f"{self.location}/{name}/batch-{uuid4().hex}" for name in tables
        }
        _created_in_this_run.update(
            {basename(batch_path): batch_path for batch_path in batch_paths.values()}
        )
        writes = (
            partial(_repartition_and_sort(df, name).write.parquet, batch_paths[name])
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

        snapshot = {name: self._registered(name) for name in tables}
        self._journal.begin(snapshot)
        for name, batch_path in batch_paths.items():
            self._register(
                name,
                snapshot[name],
                [*snapshot[name], batch_path] if keep_rows else [batch_path],
            )
        self._journal.close()

    def _undo_failed_write(self) -> None:
        if (snapshot := self._journal.open_record()) is not None:
            for name, batch_paths in snapshot.items():
                self._register(name, self._registered(name), batch_paths)
            self._journal.close()

    def _register(
        self, name: str, current_paths: list[str], target_paths: list[str]
    ) -> None:
        """Register ``target_paths`` as the table's partitions, numbered from 0. Drop the table if there are none."""
        table = self._table(name)
        if not target_paths:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name].toDDL()}) USING parquet "
            f"PARTITIONED BY (batch_no INT) LOCATION {_quote_sql_string(f'{self.location}/{name}')}"
        )
        for batch_no in reversed(range(len(target_paths), len(current_paths))):
            self.spark.sql(f"ALTER TABLE {table} DROP {_partition_clause(batch_no)}")
        for batch_no, batch_path in enumerate(target_paths):
            if batch_no >= len(current_paths):
                self.spark.sql(
                    f"ALTER TABLE {table} ADD {_partition_clause(batch_no)} LOCATION {_quote_sql_string(batch_path)}"
                )
            elif batch_path != current_paths[batch_no]:
                self.spark.sql(
                    f"ALTER TABLE {table} {_partition_clause(batch_no)} SET LOCATION {_quote_sql_string(batch_path)}"
                )

    def _registered(self, name: str) -> list[str]:
        """Return the table's partition locations from the catalog, in batch order."""
        table, batch_paths = self._table(name), []
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            if self.spark.catalog.tableExists(table)
            else []
        )
        for batch_no in range(len(partitions)):
            details = self.spark.sql(
                f"DESCRIBE EXTENDED {table} {_partition_clause(batch_no)}"
            ).collect()
            location = next(
                row.data_type for row in details if row.col_name == "Location"
            )
            batch_paths.append(f"{self.location}/{name}/{basename(location)}")
        return batch_paths

    def _on_disk(self, name: str) -> dict[str, bool]:
        """Map each of the table's batch directories to whether the catalog or the journal references it."""
        referenced_names = set(
            map(
                basename,
                self._registered(name)
                + (self._journal.open_record() or {}).get(name, []),
            )
        )
        batch_paths = glob_paths(self.spark, f"{self.location}/{name}/batch-*")
        return {
            batch_path: basename(batch_path) in referenced_names
            for batch_path in batch_paths
        }

    def _leave_catalog(self) -> None:
        if is_running(self.spark):
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"


def _repartition_and_sort(df: DataFrame, name: str) -> DataFrame:
    df = conform_to_schema(df, name)
    if name != "trackpoints":
        return df
    return df.repartitionByRange(*_POINT_SORT_COLUMNS).sortWithinPartitions(
        *_POINT_SORT_COLUMNS
    )


def _partition_clause(batch_no: int) -> str:
    return f"PARTITION (batch_no = {batch_no})"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
