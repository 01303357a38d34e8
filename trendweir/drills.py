"""Recovery drills: run jobs against a warehouse with injected faults and report its final state.

Drills run in scratch directories, so a team can simulate an outage on its own data and cluster
without touching production tables.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from enum import Enum, auto
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from trendweir.plans import collection, compaction, refresh
from trendweir.plans.collector_files import route_files
from trendweir.plans.feeds import TRENDING_JOB
from trendweir.sources.archive import (
    split_into_time_batches,
    read_spread,
    read_table,
    stream_table,
)
from trendweir.sources.lake import RECORD_SCHEMAS, TRENDING, VIDEOS
from trendweir.sources.topics import FolderBroker
from trendweir.sources.warehouse import FolderWarehouse
from trendweir.sources.workspace import Workspace
from trendweir.streaming.jobs import AppendJob, StreamJob
from trendweir.streaming.loads import ENGAGEMENT_LOAD, TRENDING_LOAD

log = logging.getLogger(__name__)


class Outage(RuntimeError):
    """A simulated failure injected by a drill."""

    @classmethod
    def amid(cls, df: DataFrame) -> DataFrame:
        """Return `df` with an extra partition whose task fails during the write."""
        failure = raise_error(f"{cls.__name__}: drill: the write breaks off")
        failing_df = df.sparkSession.range(1, numPartitions=1).filter(failure.isNull())
        return df.union(
            failing_df.select(*(lit(None).cast(field.dataType) for field in df.schema))
        )


class Fault(Enum):
    """The point in a write at which a fault is injected."""

    BEFORE_WRITE = auto()
    MID_WRITE = auto()
    AFTER_WRITE = auto()


class UnreliableWarehouse(FolderWarehouse):
    """A warehouse that fails the first write to the given table."""

    def __init__(
        self, warehouse: FolderWarehouse, table: str, failure_mode: Fault
    ) -> None:
        super().__init__(warehouse.spark, warehouse.path)
        self._pending = {table: failure_mode}

    def replace(self, table: str, df: DataFrame) -> None:
        with self._at_risk(table, df) as output_df:
            super().replace(table, output_df)

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        with self._at_risk(table, df) as output_df:
            return super().append(table, output_df, batch)

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], batch: str
    ) -> bool:
        with self._at_risk(table, df) as output_df:
            return super().upsert(table, output_df, keys, batch)

    @contextmanager
    def _at_risk(self, table: str, df: DataFrame) -> Iterator[DataFrame]:
        failure_mode = self._pending.pop(table, None)
        if failure_mode is Fault.BEFORE_WRITE:
            raise Outage(f"drill: {table} cannot be written")
        yield Outage.amid(df) if failure_mode is Fault.MID_WRITE else df
        if failure_mode is Fault.AFTER_WRITE:
            raise Outage(f"drill: the write to {table} is not acknowledged")


class InterruptedBroker(FolderBroker):
    """A broker that fails every publish mid-write."""

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        super().publish(Outage.amid(messages_df), batch)


def warehouse_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Run the three batch jobs with one injected load failure and return row counts per table."""
    workspace = Workspace.scratch(spark)
    refresh.restore_inputs(archive, workspace)
    warehouse = UnreliableWarehouse(
        workspace.warehouse, TRENDING_JOB.table, Fault.MID_WRITE
    )
    jobs = refresh.build_warehouse_jobs(
        spark, workspace.lake, workspace.export, warehouse, multiline=True
    )
    refresh.refresh(spark, jobs, workspace.lake, run_id="drill")

    row_counts = (
        warehouse.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in refresh.TABLES
    )
    return reduce(DataFrame.unionByName, row_counts)


def shared_lake_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Route, ingest, compact and republish on a shared lake, then reconcile daily record counts.

    The first publish of the videos feed fails mid-write, and its consumer runs before the retry.
    """
    workspace = Workspace.scratch(spark)
    lake = workspace.lake
    read_archived = partial(read_spread, spark, archive)
    route_files(
        read_archived("collector_files"), lake, broker=None, feeds=list(RECORD_SCHEMAS)
    )
    collection.ingest_search_videos(
        read_archived("search_responses"), read_archived("video_responses"), lake
    )
    collection.ingest_trending_videos(read_archived("trending_responses"), lake)
    collection.ingest_posts(read_archived("post_responses"), lake)

    def republish_and_consume(feed: str) -> DataFrame:
        compaction.compact(spark, lake, feed)
        records_df = compaction.read_compacted_records(spark, lake, feed)
        publish = partial(
            collection.publish_feed, records_df, feed, RECORD_SCHEMAS[feed], batch=feed
        )
        consumer = AppendJob(feed, lambda df: df.select("key"))

        def consume() -> None:
            consumer.run(
                workspace.broker.read_topic(feed),
                workspace.warehouse,
                workspace.checkpoints,
            )

        if feed == VIDEOS:
            _expect_outage(
                partial(
                    publish, InterruptedBroker(spark, workspace.broker.messages.path)
                )
            )
            consume()
        publish(workspace.broker)
        consume()
        return consumer.result(workspace.warehouse).withColumn("feed", lit(feed))

    messages_df = reduce(
        DataFrame.unionByName, map(republish_and_consume, RECORD_SCHEMAS)
    )
    return compaction.build_lake_inventory(spark, lake, messages_df)


def stream_restart_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Run both streaming loads through every failure mode and reconcile counts per partition."""
    workspace = Workspace.scratch(spark)
    loads = {
        VIDEOS: (ENGAGEMENT_LOAD, "video_messages"),
        TRENDING: (TRENDING_LOAD, "trending_messages"),
    }

    def audit_topic(topic: str) -> DataFrame:
        job, table = loads[topic]
        messages_df = read_table(spark, archive, table)
        _load_with_injected_faults(
            job.keeping("topic_partition"), messages_df, table, workspace
        )
        return _reconcile_partitions(
            topic, messages_df, job.result(workspace.warehouse)
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(audit_topic), topic)
            for topic in loads
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def _load_with_injected_faults(
    job: StreamJob, messages_df: DataFrame, table: str, workspace: Workspace
) -> None:
    def append_to_source(df: DataFrame) -> None:
        df.write.parquet(f"{workspace.root}/{table}.parquet", mode="append")

    def run_job(warehouse: FolderWarehouse) -> None:
        stream_df = stream_table(workspace.spark, workspace.root, table)
        job.run(stream_df, warehouse, workspace.checkpoints)

    first_batch_df, second_batch_df = split_into_time_batches(
        messages_df, "sent_at", count=2
    ).values()
    append_to_source(first_batch_df)
    run_job(workspace.warehouse)

    # Fail the second batch before the write, mid-write, and after the write but before the commit.
    append_to_source(second_batch_df)
    for failure_mode in Fault:
        _expect_outage(
            partial(
                run_job,
                UnreliableWarehouse(workspace.warehouse, job.table, failure_mode),
            )
        )

    # The first restart replays that batch; the second finds no new data.
    run_job(workspace.warehouse)
    run_job(workspace.warehouse)


def _expect_outage(run: Callable[[], None]) -> None:
    try:
        run()
    except PySparkException as error:
        # The injected exception comes back from the JVM only as text, so match on the message.
        if not (cause := re.search(f"{Outage.__name__}: (.*)", str(error))):
            raise
        log.warning("the job stopped and is restarted (%s)", cause[1])
    else:
        log.warning(
            "the job had nothing to write, so the drill's failure did not occur"
        )


def _reconcile_partitions(
    topic: str, messages_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    sent_counts_df = messages_df.groupBy("topic_partition").agg(
        count("*").alias("messages")
    )
    loaded_totals_df = loaded_df.groupBy("topic_partition").agg(
        count("*").alias("rows_loaded"), F.sum("views").alias("total_views")
    )
    return (
        sent_counts_df.join(loaded_totals_df, "topic_partition", "left")
        .fillna(0)
        .select(
            lit(topic).alias("topic"),
            "topic_partition",
            "messages",
            "rows_loaded",
            (col("messages") - col("rows_loaded")).alias("rows_dropped"),
            "total_views",
        )
    )
