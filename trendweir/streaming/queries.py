"""Backfills of the streaming jobs.

Each function streams archived messages through a job, in a scratch workspace, and returns the
job's output table once all messages have been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trendweir.sources.archive import read_spread, stream_table
from trendweir.sources.workspace import Workspace
from trendweir.streaming import aggregates, enrichment, loads, spells
from trendweir.streaming.jobs import StreamJob

_TOPIC_TABLES = ("video_messages", "trending_messages")


def video_engagement_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return every complete video message with its likes-per-view ratio."""
    return _run_to_completion(loads.ENGAGEMENT_LOAD, spark, archive, "video_messages")


def trending_feed_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return every complete trending message with its category label."""
    return _run_to_completion(loads.TRENDING_LOAD, spark, archive, "trending_messages")


def quarantine_video_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the video topic's dead-letter records with their rejection reasons."""
    rejected_df = _run_to_completion(
        loads.VIDEO_QUARANTINE, spark, archive, "video_messages"
    )
    value_bytes = length("value").alias("value_bytes")
    return rejected_df.select("message_id", "reason", "field_name", value_bytes)


def replay_video_topic_wide(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild the engagement table with 64-bit counters by replaying the whole video topic."""
    warehouse = Workspace.scratch(spark).warehouse
    loads.backfill_engagement(read_spread(spark, archive, "video_messages"), warehouse)
    return warehouse.read(loads.BACKFILL_TABLE)


def merge_video_streams(spark: SparkSession, archive: str) -> DataFrame:
    """Return each video's current state, merged from the video and trending topics."""
    return _run_to_completion(aggregates.CURRENT_VIDEOS, spark, archive, *_TOPIC_TABLES)


def author_totals_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return running totals per author from the video topic."""
    return _run_to_completion(
        aggregates.AUTHOR_TOTALS, spark, archive, "video_messages"
    )


def category_window_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate chart appearances and engagement per category over sliding 24-hour windows."""
    return _run_to_completion(
        aggregates.CATEGORY_WINDOWS, spark, archive, "trending_messages"
    )


def video_dedup_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the video topic, dropping resent and unchanged records."""
    return _run_to_completion(
        aggregates.DISTINCT_VIDEOS, spark, archive, "video_messages"
    )


def view_milestone_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return when each video was first seen to pass each view milestone (1,000, 10,000, etc.)."""
    return _run_to_completion(
        aggregates.VIEW_MILESTONES, spark, archive, "video_messages"
    )


def collector_health_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily counts of records, empty responses and failures per feed."""
    return _run_to_completion(
        aggregates.COLLECTOR_HEALTH, spark, archive, "collector_files"
    )


def trending_session_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Return each video's trending sessions, the periods during which it stayed on any chart."""
    return _run_to_completion(
        spells.TRENDING_SESSIONS, spark, archive, "trending_messages"
    )


def search_trending_join_stream(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each trending message with the author and view growth from the video topic."""
    return _run_to_completion(
        enrichment.TRENDING_ENRICHMENT, spark, archive, *_TOPIC_TABLES
    )


def _run_to_completion(
    job: StreamJob, spark: SparkSession, archive: str, *tables: str
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    source_df = aggregates.combine_sources(
        [stream_table(spark, archive, name) for name in tables]
    )
    job.run(source_df, workspace.warehouse, workspace.checkpoints)
    return job.result(workspace.warehouse)
