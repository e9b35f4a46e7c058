"""Shared streaming infrastructure: file sources, state store settings and fault-tolerant sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadlens.schemas import Schema
from roadlens.session import session_settings
from roadlens.sources.folders import Folder
from roadlens.sources.warehouse import Warehouse

EVENT_TIME = "event_time"
COMPACT_EVERY_BATCHES = 50

_STREAMING = "org.apache.spark.sql.execution.streaming"
# State grows with the output, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disk, the default checkpoint file manager spawns a process per rename; this one is equally atomic there.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class Feeds:
    """Streaming sources for response tables that arrive as Parquet files under ``folder/NAME.parquet``.

    By default there is no watermark, so jobs accept arbitrarily late rows and keep every response ID in
    state. Setting ``max_lateness`` (e.g. ``"14 days"``) adds a watermark that evicts older IDs and unmatched
    rows and drops data arriving later than that. Without a trigger ``interval`` (e.g. ``"5 minutes"``),
    a job processes the available data and stops.
    """

    folder: str
    max_lateness: str | None = None
    interval: str | None = None
    max_files_per_batch: int = 1000

    def path(self, schema: Schema) -> str:
        return f"{self.folder}/{schema.name}.parquet"

    def read(self, warehouse: Warehouse, schema: Schema) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.max_files_per_batch,
        }
        stream_df = (
            warehouse.spark.readStream.schema(schema.ddl)
            .options(**options)
            .parquet(self.path(schema))
        )
        if self.max_lateness is None:
            return stream_df
        # Watermarks need a TIMESTAMP, and a plain cast would interpret the UTC TIMESTAMP_NTZ in the session time zone.
        timestamp = expr(
            "timestamp_seconds(CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))"
        )
        return stream_df.withColumn(EVENT_TIME, timestamp).withWatermark(
            EVENT_TIME, self.max_lateness
        )


def event_time(stream_df: DataFrame) -> list[str]:
    """Return the watermark column name as a list to unpack into ``select``, or an empty list if absent."""
    return [EVENT_TIME] if EVENT_TIME in stream_df.columns else []


def deduplicate_by_key(stream_df: DataFrame, *key: str) -> DataFrame:
    """Deduplicate rows by key within and across micro-batches. Only the key is kept in state."""
    return stream_df.dropDuplicates([*key, *event_time(stream_df)])


@dataclass(frozen=True)
class StreamJob:
    """Incrementally maintains the ``output`` table as ``transform`` applied to all data received on ``inputs``.

    ``transform`` takes one DataFrame per input. Progress and state are checkpointed in the warehouse, so
    a restarted job resumes where it stopped.
    """

    inputs: Sequence[Schema]
    transform: Callable[..., DataFrame]
    output: Schema

    def start(self, feeds: Feeds, warehouse: Warehouse) -> StreamingQuery:
        spark = warehouse.spark
        rows = self.transform(
            *(feeds.read(warehouse, schema) for schema in self.inputs)
        ).select(*self.output.columns)
        checkpoint_path = warehouse.path(f"checkpoints/{self.output.name}")
        trigger = (
            {"processingTime": feeds.interval}
            if feeds.interval
            else {"availableNow": True}
        )
        defaults = STATE_SETTINGS | (
            LOCAL_DISK_SETTINGS if Folder(spark, checkpoint_path).is_local() else {}
        )
        # A query copies the session config when it starts. User settings take precedence over these defaults.
        with session_settings(
            spark,
            {name: spark.conf.get(name, value) for name, value in defaults.items()},
        ):
            return (
                self._sink(rows, warehouse)
                .option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def read(self, warehouse: Warehouse) -> DataFrame:
        raise NotImplementedError

    def compact(self, warehouse: Warehouse) -> None:
        """Compact the output for faster reads. Call only while the job is stopped. No-op for append-only tables."""

    def _sink(self, rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        raise NotImplementedError


class UpsertJob(StreamJob):
    """An update-mode job that upserts each micro-batch's changed rows, using the batch ID as the revision."""

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.upsert_table(self.output).read()

    def compact(self, warehouse: Warehouse) -> None:
        warehouse.upsert_table(self.output).compact()

    def _sink(self, rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        table = warehouse.upsert_table(self.output)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(batch_df, revision=batch_id)
            if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
                table.compact()

        return rows.writeStream.outputMode("update").foreachBatch(upsert_batch)


class AppendJob(StreamJob):
    """An append-mode job that writes each row exactly once through Spark's file sink."""

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.spark.read.schema(self.output.ddl).parquet(
            warehouse.path(self.output.name)
        )

    def _sink(self, rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        return rows.writeStream.format("parquet").option(
            "path", warehouse.path(self.output.name)
        )
