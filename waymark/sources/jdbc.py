"""Read and write the three core tables over JDBC. Reads also support tables written by other applications.

Tasks write to staging tables. A single transaction then moves the rows into tables with a primary key on ``id``, so
a task retried after committing creates no duplicates and readers never see a partial load.

JDBC converts timestamps through the JVM time zone, which shifts values that fall in a daylight saving gap. Timestamps
are therefore written as strings and read as a date plus seconds since midnight, with the database doing the conversion.
"""

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waymark.functions.readings import is_finite
from waymark.runtime import is_local, materialize, new_scratch_path
from waymark.schemas import (
    ACTIVITY_COUNT_VIEW,
    CORE_TABLES,
    DOUBLE,
    LONG,
    SCHEMAS,
    TEXT,
    TIME,
)
from waymark.sources.jdbc_connection import Connection, transaction
from waymark.sources.tables import TableSource, conform_to_schema

URL_CONFIG_KEY = "spark.waymark.jdbc.url"

# Each entry is (child table, foreign key column, parent table).
_FOREIGN_KEYS = (
    ("activities", "user_id", "users"),
    ("trackpoints", "user_id", "users"),
    ("trackpoints", "activity_id", "activities"),
)
# String columns are stored as VARCHAR of this length, widened if needed to fit the longest value.
_MIN_VARCHAR_LENGTH = 30
_DEFAULT_TABLE_NAMES = {"quarantine": "load_quarantine"}


@dataclass(frozen=True)
class Database:
    """A JDBC database, accessed with at most ``connections`` connections per table.

    ``properties`` are passed to the JDBC driver, e.g. ``user`` and ``password``. ``names`` maps logical table names
    to physical ones, e.g. ``{"users": "User"}``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 10
    batch_rows: int = 2500

    @classmethod
    def configured(cls, spark: SparkSession, **table_names: str) -> "Database":
        """Return the database at ``spark.waymark.jdbc.url``, defaulting to a new embedded Derby one in local mode."""
        if not (url := spark.conf.get(URL_CONFIG_KEY, None)):
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {URL_CONFIG_KEY}: executors cannot reach an embedded database."
                )
            url = f"jdbc:derby:{new_scratch_path(spark, 'derby').removeprefix('file:')};create=true"
        return cls(spark, url, names=table_names)

    def exists(self, name: str) -> bool:
        with self._transaction() as connection:
            return connection.find(self._name(name)) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table, partitioned by ``id`` range if ``id`` is numeric. Raise if the table or a column is missing."""
        with self._transaction() as connection:
            if not (table := connection.find(self._name(name))):
                raise ValueError(f"The database has no table {self._name(name)}")
            db_cols = {
                column.lower(): connection.quoted(column)
                for column in self._load(table).columns
            }
        if missing_cols := [
            column for column in SCHEMAS[name].names if column not in db_cols
        ]:
            raise ValueError(
                f"The table {self._name(name)} lacks the columns {', '.join(missing_cols)}"
            )

        sql_exprs, output_cols = [], []
        for column, data_type in (
            (struct_field.name, struct_field.dataType) for struct_field in SCHEMAS[name]
        ):
            sql_expr = db_cols[column]
            output_col = F.col(column).cast(data_type)
            if data_type == TIME:
                second_of_day = f"{{fn HOUR({sql_expr})}} * 3600 + {{fn MINUTE({sql_expr})}} * 60 + {{fn SECOND({sql_expr})}}"
                sql_expr = f"CAST(CAST({sql_expr} AS DATE) AS CHAR(10)) AS {column}, {second_of_day} AS {column}_s"
                output_col += F.col(f"{column}_s").cast("long").cast("interval second")
            elif sign_col := db_cols.get(f"{column}_infinity"):
                sql_expr = f"{sql_expr}, {sign_col}"
                output_col = F.coalesce(
                    output_col, F.col(f"{column}_infinity") * math.inf
                )
            sql_exprs.append(sql_expr)
            output_cols.append(output_col.alias(column))
        has_numeric_id = (
            "id" in SCHEMAS[name].names and SCHEMAS[name]["id"].dataType == LONG
        )
        partition_options = (
            self._id_ranges(table, db_cols["id"]) if has_numeric_id else {}
        )
        return self._load(
            f"(SELECT {', '.join(sql_exprs)} FROM {table}) fetched", **partition_options
        ).select(output_cols)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the core tables with foreign keys enforced, and the quarantine table if one is given."""
        self.create_tables(
            {name: conform_to_schema(tables[name], name) for name in CORE_TABLES},
            with_references=True,
        )
        if "quarantine" in tables:
            with self._transaction() as connection:
                table = connection.find(
                    self._name("quarantine")
                ) or connection.new_name(self._name("quarantine"))
            self._save(conform_to_schema(tables["quarantine"], "quarantine"), table)

    def replace_tables(self, source: TableSource) -> None:
        """Copy the core tables exactly. Foreign keys are omitted so that orphan rows are preserved.

        Many databases do not support NaN or infinity, so the sign of each non-finite value (0 for NaN) is stored in
        ``<name>_infinity``.
        """
        tables = {
            name: conform_to_schema(source.read(name), name) for name in CORE_TABLES
        }
        for name, df in tables.items():
            for column in _get_columns_of_type(df, DOUBLE):
                sign = F.when(
                    ~is_finite(column),
                    F.nanvl(F.signum(column), F.lit(0.0)).cast("int"),
                )
                tables[name] = tables[name].withColumn(f"{column}_infinity", sign)
        self.create_tables(tables)

    def create_tables(
        self, tables: Mapping[str, DataFrame], with_references: bool = False
    ) -> None:
        """Recreate the core tables with exactly the given columns, parents first. Non-finite values become null."""
        staging_tables: dict[str, str] = {}
        try:
            statements = []
            for name in CORE_TABLES:
                staging_tables[name] = f"staged_{uuid4().hex}"
                statements += self._stage(
                    name, materialize(tables[name]), staging_tables[name]
                )
            with self._transaction() as connection:
                self._drop(connection)
                for statement in statements:
                    connection.execute(statement)
                for child, column, parent in _FOREIGN_KEYS if with_references else ():
                    identifiers = map(
                        connection.new_name,
                        (self._name(child), column, self._name(parent), "id"),
                    )
                    connection.execute(
                        "ALTER TABLE {} ADD FOREIGN KEY ({}) REFERENCES {} ({})".format(
                            *identifiers
                        )
                    )
        finally:
            with self._transaction() as connection:
                for table in filter(
                    None, map(connection.find, staging_tables.values())
                ):
                    connection.execute(f"DROP TABLE {table}")

    def create_activity_count_view(self) -> None:
        """Create the per-user activity count view in the database."""
        with self._transaction() as connection:
            view = self._name(ACTIVITY_COUNT_VIEW)
            activities_table = connection.find(self._name("activities"))
            query = f"SELECT user_id, COUNT(*) AS activity_count FROM {activities_table} GROUP BY user_id"
            connection.execute(f"CREATE VIEW {connection.new_name(view)} AS {query}")

    def drop(self) -> None:
        """Drop only the view and the core tables, children first, skipping any that do not exist."""
        with self._transaction() as connection:
            self._drop(connection)

    def _drop(self, connection: Connection) -> None:
        for name in (ACTIVITY_COUNT_VIEW, *reversed(CORE_TABLES)):
            if identifier := connection.find(self._name(name)):
                connection.execute(
                    f"DROP {'TABLE' if name in CORE_TABLES else 'VIEW'} {identifier}"
                )

    def _stage(self, name: str, df: DataFrame, staging_table: str) -> list[str]:
        """Write to a staging table and return the SQL that builds the target table and its primary key from it."""
        string_cols = _get_columns_of_type(df, TEXT)
        timestamp_cols = _get_columns_of_type(df, TIME)
        length_exprs = [
            F.greatest(F.max(F.octet_length(column)), F.lit(_MIN_VARCHAR_LENGTH))
            for column in string_cols
        ]
        row_count, *lengths = df.agg(F.count("*"), *length_exprs).first()
        varchar_types = {
            column: f"VARCHAR({length})" for column, length in zip(string_cols, lengths)
        }
        # Spark binds null strings as CLOB, which Derby rejects for VARCHAR columns, so encode nulls in flag columns.
        staging_df = (
            df.withColumns(
                {
                    f"{column}_is_set": F.isnotnull(column).cast("int")
                    for column in string_cols + timestamp_cols
                }
            )
            .withColumns(
                {
                    column: F.coalesce(F.col(column).cast(TEXT), F.lit(""))
                    for column in string_cols + timestamp_cols
                }
            )
            .withColumns(
                {
                    column: F.when(is_finite(column), F.col(column))
                    for column in _get_columns_of_type(df, DOUBLE)
                }
            )
        )
        with self._transaction() as connection:
            table = connection.new_name(self._name(name))
            sql_types = {
                column.name: varchar_types.get(column.name)
                or connection.sql_type(column.dataType)
                for column in df.schema
            }
            sql_exprs = {column: connection.quoted(column) for column in df.columns}
            sql_exprs |= {
                column: connection.as_time(sql_exprs[column])
                for column in timestamp_cols
            }
            for column in string_cols + timestamp_cols:
                sql_exprs[column] = (
                    f"CASE WHEN {connection.quoted(f'{column}_is_set')} = 1 THEN {sql_exprs[column]} END"
                )
        varchar_types |= dict.fromkeys(
            timestamp_cols, f"VARCHAR({_MIN_VARCHAR_LENGTH})"
        )
        self._save(
            staging_df,
            staging_table,
            createTableColumnTypes=", ".join(map(" ".join, varchar_types.items())),
        )

        was_retried = (
            self._load(f"(SELECT COUNT(*) AS n FROM {staging_table}) staged").first()[0]
            > row_count
        )
        sql_types["id"] += " NOT NULL"
        return [
            f"CREATE TABLE {table} ({', '.join(map(' '.join, sql_types.items()))})",
            f"INSERT INTO {table} SELECT {'DISTINCT ' * was_retried}{', '.join(sql_exprs.values())} FROM {staging_table}",
            f"ALTER TABLE {table} ADD PRIMARY KEY (id)",
        ]

    def _id_ranges(self, table: str, id_col: str) -> dict[str, object]:
        min_id, max_id = self._load(
            f"(SELECT MIN({id_col}) AS lowest, MAX({id_col}) AS highest FROM {table}) ids"
        ).first()
        if min_id is None:
            return {}
        return {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.connections,
        }

    def _load(self, table: str, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table), **options)
            .load()
        )

    def _save(self, df: DataFrame, table: str, **options: object) -> None:
        writer = df.write.format("jdbc").mode("overwrite")
        writer.options(
            **self._options(table), **options, numPartitions=self.connections
        ).save()

    def _options(self, table: str) -> dict[str, object]:
        """Build JDBC options. Predicate pushdown is disabled because collations may ignore case, accents or spaces."""
        batch_options = {"batchsize": self.batch_rows, "fetchsize": self.batch_rows}
        return {
            **batch_options,
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "pushDownPredicate": False,
        }

    def _name(self, name: str) -> str:
        return {**_DEFAULT_TABLE_NAMES, **self.names}.get(name, name)

    def _transaction(self) -> AbstractContextManager[Connection]:
        return transaction(self.spark, self.url, self.properties)


def _get_columns_of_type(df: DataFrame, data_type: DataType) -> list[str]:
    return [column.name for column in df.schema if column.dataType == data_type]
