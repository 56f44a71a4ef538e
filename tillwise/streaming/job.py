"""Base classes and helpers for streaming jobs: query startup, checkpoint recovery and state management."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.folders import Folder
from tillwise.sources.stored import KeyedTable

# Late data must always be counted, so no watermark may evict state. RocksDB keeps that state on disk, off the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that writes to stored tables. Its checkpoint is kept in ``folder``, alongside its output.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every write includes that ID in
    its batch name, so writes that were already committed are skipped.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Only pruning applied here is pushed down to the scan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with ``availableNow`` if none is given."""
        conf = stream_df.sparkSession.conf
        missing_conf = {
            key: value
            for key, value in _STATE_STORE_CONFIG.items()
            if conf.get(key, None) is None
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
        )
        try:
            for key, value in missing_conf.items():
                conf.set(key, value)
            return writer.start()
        finally:
            for key in missing_conf:
                conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()


class UpsertJob(StreamJob):
    """A stateful streaming job that upserts changed rows into a single table."""

    output_mode = "update"

    def __init__(self, folder: Folder, key: Sequence[str], schema: str):
        super().__init__(folder)
        self.table = KeyedTable(folder, key, schema)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write a micro-batch that has not yet been committed to the table."""
        self.table.upsert(batch_df, batch_name)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.table.holds(batch_name):
            # Spark commits the state for a replayed micro-batch only if the batch is fully evaluated.
            batch_df.count()
        else:
            self.apply(batch_df, batch_name)

    def read(self) -> DataFrame:
        return self.table.read()


def deduplicate_locally(stream_df: DataFrame, roll_up: str | None = None) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle, before ``dropDuplicates``.

    Streaming deduplication has no map-side step. Adding one avoids shuffling every line item of a basket and
    overloading a single task with identical rows. If ``roll_up`` names a column, the rows are also emitted with
    that column set to null and deduplicated again.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = deduplicate(pa.table(batch))
            yield from table.to_batches()
            if roll_up:
                column_index = table.column_names.index(roll_up)
                nulls = pa.nulls(len(table), table[roll_up].type)
                yield from deduplicate(
                    table.set_column(column_index, roll_up, nulls)
                ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema.toNullable())
