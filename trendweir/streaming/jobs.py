"""Streaming job execution: checkpoints, triggers and exactly-once table writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendweir.sources import filesystem
from trendweir.sources.scratch import scratch_scope
from trendweir.sources.warehouse import Warehouse

# Takes a micro-batch and its name. Returns False if that batch is already committed.
Sink = Callable[[DataFrame, str], bool]

# Streams that accept arbitrarily late messages never evict state, so it outgrows the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes micro-batches to a sink, resuming from its checkpoint.

    With a trigger `interval` such as '1 minute' the query runs until stopped; without one it ends
    after processing all available data. A sink error fails the query before the batch is committed,
    so a restart replays the same batch under the same name. State is stored in RocksDB unless the
    session configures a state store provider.
    """
    spark = stream_df.sparkSession
    parent_path = checkpoint_path.rstrip("/").rpartition("/")[0]
    if parent_path and filesystem.exists(spark, f"{parent_path}/offsets"):
        raise ValueError(
            f"{checkpoint_path} lies inside the checkpoint of another stream"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so prefix the query ID to keep names unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            if not sink(batch_df, f"{query_id}-{batch_id}"):
                # Force evaluation of the skipped batch, since Spark saves state as a side effect.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        _with_cloned_session(stream_df)
        .writeStream.outputMode(output_mode)
        .trigger(**trigger)
    )
    return (
        writer.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming transformation and its target warehouse table."""

    table: str
    transform: Callable[..., DataFrame]
    keys: tuple[str, ...] = ()

    output_mode = "append"

    @abstractmethod
    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        """Write one transformed micro-batch. Return False if it is already committed."""

    def start(
        self,
        source_df: DataFrame,
        warehouse: Warehouse,
        checkpoint_root: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the job with its own checkpoint directory under `checkpoint_root`."""
        sink = partial(self.store, warehouse)
        checkpoint_path = f"{checkpoint_root}/{self.table}"
        return run_stream(
            self.transform(source_df), sink, checkpoint_path, interval, self.output_mode
        )

    def run(
        self,
        source_df: DataFrame,
        warehouse: Warehouse,
        checkpoint_root: str,
        interval: str | None = None,
    ) -> None:
        """Start the job and block until it finishes, is stopped or fails."""
        self.start(source_df, warehouse, checkpoint_root, interval).awaitTermination()
        spark = source_df.sparkSession
        if not filesystem.glob_paths(
            spark, f"{checkpoint_root}/{self.table}/commits/*"
        ):
            # No messages have arrived yet. Write an empty batch so the table exists for readers.
            empty_df = spark.createDataFrame([], self.transform(source_df).schema)
            self.store(warehouse, empty_df, "empty")

    def result(self, warehouse: Warehouse) -> DataFrame:
        """Read the current rows of the target table."""
        return warehouse.read(self.table, self.keys)


class AppendJob(StreamJob):
    """A streaming job that appends its output to the target table."""

    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        return warehouse.append(self.table, batch_df, batch)

    def keeping(self, *columns: str) -> Self:
        """Return a copy of the job that passes the given message columns through to the table."""
        return replace(self, transform=partial(self.transform, keep=columns))


class UpdateJob(StreamJob):
    """A streaming aggregation with Spark-managed state that upserts only the changed groups."""

    output_mode = "update"

    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        return warehouse.upsert(self.table, batch_df, self.keys, batch)


def _with_cloned_session(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a clone of its session, leaving the caller's configuration unchanged."""
    spark = stream_df.sparkSession
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for key, value in (_ROCKSDB_STATE_STORE_CONFIG | spark.conf.getAll).items():
        if key not in inherited_conf or (
            inherited_conf[key] != value and cloned_session.conf.isModifiable(key)
        ):
            cloned_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
