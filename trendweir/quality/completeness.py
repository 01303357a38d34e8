"""Completeness checks for missing and late-arriving data."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, lit, when

from trendweir.functions.numbers import valid_count
from trendweir.functions.times import (
    hours_between,
    to_micros,
    micros_between,
    time_bucket,
    utc_day,
)
from trendweir.operators.quantiles import compute_quantiles, value_counts
from trendweir.operators.records import parse_messages
from trendweir.operators.responses import extract_search_hits
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import string_struct

POLL_INTERVAL = timedelta(hours=12)


def reconcile(lake_records: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the (video_id, views) pairs whose row counts differ between the lake and the topic."""

    def select_keys_with_source(df: DataFrame, from_lake: bool) -> DataFrame:
        views = valid_count(col("views").cast("string")).alias("views")
        return df.select("video_id", views, lit(from_lake).alias("from_lake"))

    topic_records = parse_messages(messages, string_struct("video_id", "views"))
    combined = select_keys_with_source(lake_records, True).unionByName(
        select_keys_with_source(topic_records, False)
    )
    counts = (
        filter_not_null(combined, ["video_id", "views"])
        .groupBy("video_id", "views")
        .agg(
            count_if("from_lake").alias("lake_records"),
            count_if(~col("from_lake")).alias("topic_messages"),
        )
    )
    lake_count = col("lake_records")
    topic_count = col("topic_messages")
    status = when(topic_count == 0, "lake_only").when(lake_count == 0, "topic_only")
    return counts.filter(lake_count != topic_count).withColumn(
        "status", status.otherwise("count_differs")
    )


def find_missing_details(searches: DataFrame, details: DataFrame) -> DataFrame:
    """Return the search hits that have no video details in the same run, with the reason."""
    returned_videos = details.select(
        "run_id", explode("items.id").alias("video_id")
    ).distinct()
    runs_with_response = details.select(
        "run_id", lit("not_returned").alias("reason")
    ).distinct()
    unmatched_hits = extract_search_hits(searches).join(
        returned_videos, ["run_id", "video_id"], "left_anti"
    )
    hits_with_reason = unmatched_hits.join(runs_with_response, "run_id", "left").fillna(
        {"reason": "no_response"}
    )
    return hits_with_reason.select(
        "run_id", "video_id", "search_term", "first_slot", "reason"
    )


def find_polling_gaps(
    trending: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find gaps longer than 1.5 polling intervals between consecutive polls of a chart.

    Such a gap cannot fit inside one interval, so only each time bucket's first and last poll are
    needed. By default, this leaves two rows per chart per day regardless of polling frequency.
    """
    buckets = trending.groupBy(
        "chart_id", time_bucket(col("fetched_at"), interval)
    ).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("last_poll"))
    previous_poll = lag("last_poll").over(
        Window.partitionBy("chart_id").orderBy("gap_end")
    )
    gaps = buckets.select("chart_id", previous_poll.alias("gap_start"), "gap_end")
    start, end = col("gap_start"), col("gap_end")
    elapsed_intervals = micros_between(start, end) / to_micros(interval)
    return gaps.filter(elapsed_intervals > 1.5).select(
        "*",
        hours_between(start, end).alias("gap_hours"),
        (F.round(elapsed_intervals) - 1).cast("int").alias("missed_polls"),
    )


def compute_ingestion_latency(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute median, p95 and max batch ingestion latency in seconds, per feed and fetch day.

    Use this to decide how long to wait for late data before treating a day's metrics as final.
    """
    latency = (micros_between(col("fetched_at"), col("landed_at")) / 1e6).alias("delay")
    fetch_day = utc_day(col("fetched_at")).alias("fetch_day")
    feed_latencies = (
        records.select(lit(feed).alias("feed"), "batch_id", fetch_day, latency)
        for feed, records in feeds.items()
    )
    batches = reduce(DataFrame.unionByName, feed_latencies).distinct()
    group_keys = ["feed", "fetch_day"]
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1}
    latency_stats = compute_quantiles(
        value_counts(batches, group_keys, "delay"), group_keys, quantiles
    )
    return latency_stats.withColumnRenamed("observations", "batches")
