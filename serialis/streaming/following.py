"""Write a stream to a store with exactly-once semantics across restarts and failures."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serialis.operators.keyed import union_all
from serialis.sources.tables import SCHEMAS
from serialis.sources.workspace import releasing_steps, using_settings
from serialis.stores.store import Commit, Snapshot, Store

# Rows may arrive arbitrarily late, so state never expires; RocksDB keeps it off the heap. With
# changelog checkpointing, a batch checkpoints only the keys it updated.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_path``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(input_path))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first occurs.

    ``dropDuplicates`` shuffles every copy of a row to one task, whereas an aggregate combines
    duplicates map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


class StreamingStore(Store, ABC):
    """A store that is updated by a streaming query.

    Each micro-batch is one commit that records its batch ID, and the checkpoint is kept inside the
    store. This makes writes idempotent: a batch that Spark retries is not applied twice.
    """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return union_all(streams)

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write one micro-batch of the prepared stream."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = Snapshot(self).batch_id
        if last_batch_id is None or batch_id > last_batch_id:
            # Spark disables AQE for stateful queries; restore it, as these writes are stateless.
            with using_settings(
                batch_df.sparkSession,
                {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                with releasing_steps(), self.commit(batch_id) as commit:
                    self.apply(batch_df, commit)
        elif batch_id == last_batch_id:
            # The batch is already committed, but streaming state advances only if it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {self.folder.location} is older than the store"
            )

    def follow(
        self, *streams: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or once on available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.folder.path("checkpoint"))
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
        )
        # A query copies the session config at startup. User settings override these defaults.
        spark = streams[0].sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONF.items()
        }
        with using_settings(spark, settings):
            return writer.start()
