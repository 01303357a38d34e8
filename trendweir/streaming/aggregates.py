"""Stateful streaming aggregations backed by Spark's state store.

All aggregates here are order-independent, so late messages are fully accounted for. Partial
aggregation before the shuffle limits skew: a hot video key yields one row per task per batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    inline_outer,
    lit,
    struct,
    when,
    window,
    zeroifnull,
)

from trendweir.functions.json_text import array_objects
from trendweir.functions.numbers import safe_divide, widen_integer
from trendweir.functions.times import utc_day
from trendweir.operators.records import parse_messages, parse_counters
from trendweir.operators.rows import expand_struct, filter_not_null
from trendweir.plans.feeds import label_categories
from trendweir.schemas import COUNTERS, TRENDING_PAYLOAD, VIDEO_PAYLOAD, string_struct
from trendweir.sources.lake import TRENDING, VIDEOS
from trendweir.sources.tables import DELETED_COLUMN
from trendweir.streaming.jobs import AppendJob, UpdateJob

MILESTONES = tuple(10**power for power in range(3, 10))


def union_topics(videos_df: DataFrame, trending_df: DataFrame) -> DataFrame:
    """Union the video and trending messages, adding a `topic` column to identify the source."""
    return videos_df.withColumn("topic", lit(VIDEOS)).unionByName(
        trending_df.withColumn("topic", lit(TRENDING)), allowMissingColumns=True
    )


def combine_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Return a job's single source, or combine its two sources with `union_topics`."""
    return union_topics(*sources) if len(sources) == 2 else sources[0]


def current_videos(messages: DataFrame) -> DataFrame:
    """Return the latest state of each video from the output of `union_topics`.

    The author comes from the latest video message and the category from the latest trending
    message, since each topic provides only one of the two fields.
    """
    payload_schema = string_struct(*VIDEO_PAYLOAD.names, *TRENDING_PAYLOAD.names)
    records_df = parse_counters(parse_messages(messages, payload_schema))
    is_trending = col("topic") == TRENDING
    message = struct(
        "sent_at",
        is_trending.alias("is_trending"),
        "message_id",
        "topic",
        *payload_schema.names[1:],
    )
    by_video = filter_not_null(records_df, ["video_id", "views"]).groupBy("video_id")
    state_df = by_video.agg(
        F.max(when(~is_trending, message)).alias("searched"),
        F.max(when(is_trending, message)).alias("charted"),
        count("*").alias("messages"),
    )
    return state_df.withColumn("last", greatest("searched", "charted")).select(
        "video_id",
        "last.title",
        "searched.author",
        col("charted.category").alias("category_id"),
        *(f"last.{name}" for name in COUNTERS),
        col("last.sent_at").alias("updated_at"),
        "last.topic",
        "messages",
    )


def running_author_totals(messages: DataFrame) -> DataFrame:
    """Aggregate complete video messages by author. Resent messages are not deduplicated."""
    parsed_df = parse_messages(messages, VIDEO_PAYLOAD)
    records_df = parse_counters(
        filter_not_null(parsed_df, ["title", "author", *COUNTERS])
    )
    return records_df.groupBy("author").agg(
        count("*").alias("messages"),
        F.sum("views").alias("total_views"),
        avg("likes").alias("avg_likes"),
        F.sum("comments").alias("total_comments"),
        F.max("sent_at").alias("last_sent_at"),
    )


def category_windows(messages: DataFrame) -> DataFrame:
    """Aggregate trending engagement by category over 24-hour windows that slide every 6 hours."""
    records_df = parse_counters(parse_messages(messages, TRENDING_PAYLOAD))
    labelled_df = label_categories(
        filter_not_null(records_df, ["category", "views", "likes"])
    )
    windows_df = labelled_df.groupBy(
        window("sent_at", "24 hours", "6 hours"), "category"
    ).agg(
        count("*").alias("messages"),
        F.max("views").alias("max_views"),
        safe_divide(
            F.sum(widen_integer(col("likes"))), F.sum(widen_integer(col("views")))
        ).alias("engagement_rate"),
    )
    return windows_df.select(
        col("window.start").alias("window_start"), *windows_df.columns[1:]
    )


def view_milestones(messages: DataFrame) -> DataFrame:
    """Return the earliest message in which each video reaches each view milestone.

    A milestone already reached in a video's first message is not an observed crossing. A late
    message can reveal this after an alert has been stored, so such rows are emitted as tombstones.
    """
    records_df = parse_counters(parse_messages(messages, VIDEO_PAYLOAD))
    reading = struct("sent_at", "message_id", "views")
    crossings = [
        struct(
            lit(milestone).cast("long").alias("milestone"),
            F.min(when(col("views") >= milestone, reading)).alias("passage"),
        )
        for milestone in MILESTONES
    ]
    by_video = filter_not_null(records_df, ["video_id", "views"]).groupBy("video_id")
    state_df = by_video.agg(
        F.min(reading).alias("debut"), array(*crossings).alias("passages")
    )
    crossings_df = state_df.select("video_id", "debut", inline_outer("passages"))
    return filter_not_null(crossings_df, ["passage"]).select(
        "video_id",
        "milestone",
        col("passage.sent_at").alias("reached_at"),
        "passage.views",
        (col("passage") == col("debut")).alias(DELETED_COLUMN),
    )


def collector_health(files: DataFrame) -> DataFrame:
    """Count total files, invalid files, empty responses and records per feed and day."""
    size_struct = struct(array_size(array_objects(col("body"))).alias("elements"))
    element_counts_df = expand_struct(files.withColumn("sized", size_struct), "sized")
    is_valid = col("elements").isNotNull()
    return element_counts_df.groupBy(
        "feed", utc_day(col("landed_at")).alias("landed_day")
    ).agg(
        count("*").alias("files"),
        count_if(~is_valid).alias("bad_files"),
        count_if(col("elements") == 0).alias("empty_files"),
        zeroifnull(F.sum("elements")).alias("records"),
        F.max(when(is_valid, col("landed_at"))).alias("last_good_at"),
    )


def first_sightings(messages: DataFrame) -> DataFrame:
    """Deduplicate complete video records, emitting each in the micro-batch where it first appears.

    A streaming `dropDuplicates` would shuffle every duplicate of a record to one task, so this uses
    partial aggregation instead. `current_timestamp` is the batch timestamp, which is stable across
    replays, so a record is new as long as it has been seen at only one batch timestamp.
    """
    records_df = parse_counters(parse_messages(messages, VIDEO_PAYLOAD))
    complete_df = filter_not_null(records_df, VIDEO_PAYLOAD.names)
    by_record = complete_df.withColumn("seen", current_timestamp()).groupBy(
        *VIDEO_PAYLOAD.names
    )
    is_new = F.min("seen") == F.max("seen")
    return by_record.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")


class DeduplicationJob(AppendJob):
    """Appends the rows that an aggregation emits in update output mode."""

    output_mode = "update"


CURRENT_VIDEOS = UpdateJob("video_state", current_videos, ("video_id",))
AUTHOR_TOTALS = UpdateJob("live_author_totals", running_author_totals, ("author",))
CATEGORY_WINDOWS = UpdateJob(
    "category_windows", category_windows, ("window_start", "category")
)
VIEW_MILESTONES = UpdateJob(
    "view_milestones", view_milestones, ("video_id", "milestone")
)
COLLECTOR_HEALTH = UpdateJob(
    "collector_health", collector_health, ("feed", "landed_day")
)
DISTINCT_VIDEOS = DeduplicationJob("distinct_video_records", first_sightings)
