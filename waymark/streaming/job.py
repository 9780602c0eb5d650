"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waymark.runtime import override_conf
from waymark.streaming.sinks import AppendTable, UpsertTable

STATE_PARTITIONS_CONFIG_KEY = "spark.waymark.statePartitions"

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables share one directory.

    Restarting with the same directory resumes from the checkpoint. The final table contents are independent of
    micro-batch boundaries and restarts.
    """

    output_mode = "append"
    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self, *stream_dfs: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the query, with a trigger such as ``availableNow=True`` or ``processingTime="1 minute"``."""
        writer = (
            self.transform(*stream_dfs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        with override_conf(self.spark, self.query_settings()):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def query_settings(self) -> dict[str, object]:
        """Return Spark config overrides that apply only to this query."""
        return {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    def append_table(
        self, name: str, schema: StructType, order: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, order)

    def upsert_table(
        self,
        name: str,
        key_schema: StructType,
        value_schema: StructType,
        order: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", key_schema, value_schema, order
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            if self.caches_batches:
                batch_df.persist().write.format("noop").mode("append").save()
            self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class StatefulJob(StreamJob):
    """A job that ends in a streaming aggregation, so each micro-batch contains only the updated groups.

    Spark commits state as the batch is computed, so each batch must be materialized exactly once, even if a replay
    has nothing to write.
    """

    output_mode = "update"
    caches_batches = True

    def query_settings(self) -> dict[str, object]:
        """Return the state store and shuffle partition settings.

        Rows can arrive arbitrarily late, so state is never evicted and is stored on disk in RocksDB by default.
        Every state partition is loaded and committed in each batch, so the default is one partition per core.
        """
        num_partitions = (
            self.spark.conf.get(STATE_PARTITIONS_CONFIG_KEY, None)
            or self.spark.sparkContext.defaultParallelism
        )
        state_store_config = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONFIG.items()
        }
        return {**state_store_config, "spark.sql.shuffle.partitions": num_partitions}
