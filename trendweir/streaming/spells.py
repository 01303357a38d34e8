"""Incremental sessionization of the trending topic into periods when a video stays on any chart.

Spark's session windows need a watermark, which drops late messages and withholds open sessions.
Sessions can be merged as intervals, so this job uses the output table as its state instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from trendweir.functions.times import DAY, to_micros, micros_between, time_bucket
from trendweir.operators.joins import LookupTable
from trendweir.operators.records import parse_messages, parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import TRENDING_PAYLOAD
from trendweir.sources.scratch import materialize
from trendweir.sources.tables import build_changeset
from trendweir.sources.warehouse import Warehouse, require_folder
from trendweir.streaming.jobs import StreamJob

# An inactivity gap longer than this ends a session.
MAX_SESSION_GAP = DAY


def chart_sightings(messages: DataFrame) -> DataFrame:
    """Convert each trending message with a non-null video ID into a single-message session."""
    parsed_df = parse_counters(parse_messages(messages, TRENDING_PAYLOAD))
    return filter_not_null(parsed_df, ["video_id"]).select(
        "video_id",
        col("sent_at").alias("started_at"),
        col("sent_at").alias("ended_at"),
        lit(1).cast("long").alias("messages"),
        col("views").alias("peak_views"),
    )


def build_daily_sessions(events_df: DataFrame) -> DataFrame:
    """Build one session per video and day, as gaps within a day never exceed MAX_SESSION_GAP."""
    return _aggregate_sessions(
        events_df.withColumn("spell", time_bucket(col("started_at"), MAX_SESSION_GAP))
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each video's sessions that overlap or are at most MAX_SESSION_GAP apart.

    A video has at most one stored and one daily session per day, which bounds the window size.
    """
    video_window = Window.partitionBy("video_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(max_previous_end, col("started_at")) > to_micros(
        MAX_SESSION_GAP
    )
    flagged_df = sessions_df.withColumn("is_break", exceeds_gap)
    return _aggregate_sessions(
        flagged_df.withColumn("spell", count_if("is_break").over(video_window))
    )


class SessionizationJob(StreamJob):
    """Recomputes and upserts the sessions of the videos in each micro-batch."""

    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        table = require_folder(warehouse).keyed(self.table, self.keys)
        if table.batch_count():
            new_df = materialize(build_daily_sessions(batch_df))
            existing_df = table.read(
                only=LookupTable(new_df.select("video_id").distinct(), ["video_id"])
            )
            changes_df = build_changeset(
                existing_df.select(*self.keys),
                merge_sessions(new_df.unionByName(existing_df)),
            )
        else:
            changes_df = merge_sessions(build_daily_sessions(batch_df))
        return warehouse.upsert(self.table, changes_df, self.keys, batch)


def _aggregate_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    sessions_df = partial_sessions_df.groupBy("video_id", "spell").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        F.max("peak_views").alias("peak_views"),
    )
    return sessions_df.drop("spell")


TRENDING_SESSIONS = SessionizationJob(
    "trending_spells", chart_sightings, ("video_id", "started_at")
)
