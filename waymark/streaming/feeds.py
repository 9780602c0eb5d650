"""Parquet file stream sources, and a helper to replay stored tables through a streaming job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.clock import epoch_seconds
from waymark.runtime import new_scratch_path
from waymark.schemas import SCHEMAS
from waymark.sources.tables import TableSource, conform_to_schema
from waymark.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamInput:
    """A landing directory that receives Parquet files for one of the tables in ``SCHEMAS``."""

    spark: SparkSession
    folder: str
    table: str

    def stream(self, max_files_per_batch: int = 10_000) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        conform_to_schema(df, self.table).write.mode("append").parquet(self.folder)


def replay(
    job: StreamJob, source: TableSource, *table_names: str, num_chunks: int = 3
) -> None:
    """Backfill a new job from stored tables, in arrival order.

    The job stops after each chunk and resumes from its checkpoint for the next, as a scheduled job would.
    """
    stream_inputs = [
        StreamInput(job.spark, new_scratch_path(job.spark, "inbox"), name)
        for name in table_names
    ]
    for chunk_dfs in zip(
        *(
            _split_by_arrival_order(source.read(name), num_chunks)
            for name in table_names
        )
    ):
        for stream_input, chunk_df in zip(stream_inputs, chunk_dfs):
            stream_input.deliver(chunk_df)
        job.start(
            *(stream_input.stream() for stream_input in stream_inputs),
            availableNow=True,
        ).awaitTermination()


def _split_by_arrival_order(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal chunks by ``uploaded_at``, or by ``id`` if that column is absent."""
    arrival_order = (
        epoch_seconds("uploaded_at") if "uploaded_at" in df.columns else F.col("id")
    )
    boundaries = (
        df.agg(
            F.percentile_approx(
                arrival_order, [i / num_chunks for i in range(num_chunks)], 100
            )
        ).first()[0]
        or []
    )
    chunk_index = sum(
        (
            F.when(arrival_order > boundary, 1).otherwise(0)
            for boundary in boundaries[1:]
        ),
        F.lit(0),
    )
    return [df.where(chunk_index == i) for i in range(num_chunks)]
