"""Parquet sinks with exactly-once micro-batch writes.

Each write attempt uses its own directory, which is considered committed only once it contains Spark's ``_SUCCESS``
marker. A batch replayed after a crash is skipped if its marker exists. Nothing is renamed, overwritten or deleted, so
the guarantee also holds on object stores, and a job can always read a table's snapshot from before the current batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.runtime import glob_paths
from waymark.schemas import FLAG, LONG, build_schema
from waymark.sources.tables import create_empty_table

# Tiered compaction: every 16 batches are also written as one part, every 16 such parts as a larger one, and so on.
# This limits the number of parts that readers have to open.
_PARTS_PER_MERGE = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Compacted parts are sorted by ``order``, so filters on those columns skip most files."""

    spark: SparkSession
    folder: str
    schema: StructType
    order: Sequence[str] = ()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently. Must be called for every batch, including empty ones."""
        self._write_once(
            range(batch_id, batch_id + 1), df.select(self.schema.names).to(self.schema)
        )
        target_part = _get_parts_before(batch_id + 1)[-1]
        if len(target_part) > 1:
            source_parts = [
                part
                for part in _get_parts_through(batch_id)
                if part.start >= target_part.start
            ]
            compacted_df = self._compacted(self._read_parts(source_parts), target_part)
            sort_cols = self.order or self.schema.names[:1]
            self._write_once(
                target_part,
                compacted_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                    *sort_cols
                ),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the batches with an ID less than ``before``, or all committed batches by default."""
        if before is not None:
            return self._read_parts(_get_parts_before(before))
        markers = glob_paths(self.spark, f"{self.folder}/batches-*/*/_SUCCESS")
        parts = [
            range(*map(int, marker.split("/")[-3].split("-")[1:])) for marker in markers
        ]
        return self._read_parts(
            _get_parts_through(max(part[-1] for part in parts)) if parts else []
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._read_parts([range(batch_id, batch_id + 1)])

    def _compacted(self, df: DataFrame, part: range) -> DataFrame:
        return df

    def _write_once(self, part: range, df: DataFrame) -> None:
        if not self._complete_attempts(part):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                f"{self.folder}/batches-{part.start}-{part.stop}/{uuid4().hex}"
            )

    def _read_parts(self, parts: Sequence[range]) -> DataFrame:
        if not parts:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(min(self._complete_attempts(part)) for part in parts)
        )

    def _complete_attempts(self, part: range) -> list[str]:
        markers = glob_paths(
            self.spark, f"{self.folder}/batches-{part.start}-{part.stop}/*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in markers]


@dataclass(frozen=True)
class _ChangeLog(AppendTable):
    """A log of row versions. Compaction keeps the latest per key, and retains tombstones only if older parts exist."""

    keys: Sequence[str] = ()

    def _compacted(self, df: DataFrame, part: range) -> DataFrame:
        return _get_latest_records(df, self.keys).where(
            ~F.col("is_deleted") | F.lit(part.start > 0)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows; reads return the latest version."""

    spark: SparkSession
    folder: str
    keys: StructType
    values: StructType
    order: Sequence[str] = ()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        self._changes().append(
            batch_id,
            df.withColumns({"batch_id": F.lit(batch_id), "is_deleted": F.lit(False)}),
        )

    def revise(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``: upsert new or changed rows and delete missing keys."""
        key_cols = self.keys.names
        value_struct = F.struct(*self.values.names)
        joined_df = old_df.select(*key_cols, value_struct.alias("old")).join(
            new_df.select(*key_cols, value_struct.alias("new")), key_cols, "full"
        )
        changes_df = joined_df.where(
            ~F.col("old").eqNullSafe(F.col("new"))
        ).withColumns(
            {
                "row": F.coalesce("new", "old"),
                "batch_id": F.lit(batch_id),
                "is_deleted": F.isnull("new"),
            }
        )
        self._changes().append(batch_id, changes_df.select("*", "row.*"))

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, or the latest snapshot by default.

        ``among`` filters rows with a semi join on a subset of the key columns. ``since`` is a predicate pushed down to
        the Parquet reader; if it is true for one version of a row, it must be true for all later versions.
        """
        changes_df = self._changes().read(before)
        if since is not None:
            changes_df = changes_df.where(since)
        if among is not None:
            changes_df = changes_df.join(among.distinct(), among.columns, "left_semi")
        latest_df = _get_latest_records(changes_df, self.keys.names).where(
            ~F.col("is_deleted")
        )
        return latest_df.select(*self.keys.names, *self.values.names)

    def _changes(self) -> AppendTable:
        schema = StructType(
            [*self.keys, *self.values, *build_schema(batch_id=LONG, is_deleted=FLAG)]
        )
        return _ChangeLog(
            self.spark,
            self.folder,
            schema,
            self.order or self.keys.names,
            self.keys.names,
        )


def _get_latest_records(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("batch_id"))
    )
    return (
        changes_df.withColumn("age", version_rank).where(F.col("age") == 1).drop("age")
    )


def _get_parts_before(batch_id: int) -> list[range]:
    """Return the minimal list of parts (batch ID ranges) that covers all batches before ``batch_id``."""
    parts, stop = [], batch_id
    while stop > 0:
        size = 1
        while stop % (size * _PARTS_PER_MERGE) == 0:
            size *= _PARTS_PER_MERGE
        parts.append(range(stop - size, stop))
        stop -= size
    return parts[::-1]


def _get_parts_through(batch_id: int) -> list[range]:
    """Return the parts up to and including ``batch_id``, excluding that batch's compaction, which may be incomplete."""
    return [*_get_parts_before(batch_id), range(batch_id, batch_id + 1)]
