"""Utilities for reading named tables and enforcing their schemas."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.schemas import SCHEMAS


class TableSource(Protocol):
    """Interface for reading tables by name from a Parquet directory, a store or a relational database."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each table as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def read_tables(spark: SparkSession, base_path: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from one directory, in the given order."""
    return [read_table(spark, base_path, name) for name in names]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, reorder and cast columns to match the named table's schema."""
    return df.select(SCHEMAS[name].names).to(SCHEMAS[name])


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
