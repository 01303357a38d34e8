"""Enrich trending messages with the author and view growth derived from a recent video message.

Spark's stream-stream join returns every match in the time range, and outer joins require a
watermark. Instead, this job stores the readings from both topics partitioned by day, and for each
micro-batch recomputes an as-of join over only the videos and days that the batch can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from trendweir.functions.numbers import valid_count
from trendweir.functions.times import DAY, to_micros
from trendweir.operators.joins import as_of_join, lookup_join
from trendweir.operators.records import parse_messages
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import string_struct
from trendweir.sources.lake import TRENDING, VIDEOS
from trendweir.sources.warehouse import Warehouse, require_folder
from trendweir.streaming.jobs import StreamJob

# As-of join tolerance. Older video messages are too stale to describe a video when it trends.
MAX_READING_AGE = DAY


def topic_readings(messages: DataFrame) -> DataFrame:
    """Parse the output of `union_topics`, keeping rows with a video ID and a valid view count."""
    parsed_df = parse_messages(messages, string_struct("video_id", "author", "views"))
    readings_df = parsed_df.withColumn("views", valid_count(col("views")))
    valid_df = filter_not_null(readings_df, ["video_id", "views"])
    return valid_df.select(
        "topic", "message_id", "sent_at", "video_id", "author", "views"
    )


def join_readings_as_of(trending_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """As-of join each trending reading to its video's latest reading in the preceding 24 hours."""
    history_df = videos_df.select(
        "video_id", "sent_at", "message_id", "author", "views"
    )
    events_df = trending_df.drop("topic", "author")
    return as_of_join(
        events_df, history_df, ["video_id"], "sent_at", MAX_READING_AGE
    ).select(
        "message_id",
        "video_id",
        "views",
        col("match.message_id").alias("matched_message_id"),
        "match.author",
        (col("views") - col("match.views")).alias("view_gain"),
    )


class EnrichmentJob(StreamJob):
    """Enriches new trending messages and reprocesses those affected by late video messages."""

    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        readings_table = require_folder(warehouse).timeline(
            f"{self.table}_readings", "sent_at"
        )
        readings_table.append(batch_df, batch)
        if readings_table.batch_count() == 1:
            affected_df = candidates_df = readings_table.read()
        else:
            in_range_df = readings_table.around(
                batch, MAX_READING_AGE.days, MAX_READING_AGE.days
            )
            affected_df, candidates_df = _find_affected_readings(
                in_range_df, readings_table.read([batch])
            )
        topic = col("topic")
        enriched_df = join_readings_as_of(
            affected_df.filter(topic == TRENDING), candidates_df.filter(topic == VIDEOS)
        )
        return warehouse.upsert(self.table, enriched_df, self.keys, batch)


def _find_affected_readings(
    stored_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored readings whose match may have changed, and their candidate matches."""
    time_ranges_df = new_df.groupBy("video_id").agg(
        F.min("sent_at").alias("first_new"), F.max("sent_at").alias("last_new")
    )
    joined_df = lookup_join(stored_df, time_ranges_df, ["video_id"], "inner")

    def filter_readings_since(start: Column) -> DataFrame:
        is_in_range = col("sent_at").between(
            start, _shift_timestamp(col("last_new"), MAX_READING_AGE)
        )
        return joined_df.filter(is_in_range).select(*stored_df.columns)

    return filter_readings_since(col("first_new")), filter_readings_since(
        _shift_timestamp(col("first_new"), -MAX_READING_AGE)
    )


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


TRENDING_ENRICHMENT = EnrichmentJob(
    "enriched_trending", topic_readings, ("message_id",)
)
