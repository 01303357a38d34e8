"""Reports on the videos returned by searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    length,
    lit,
    rpad,
    sequence,
    when,
)

from trendweir.functions.numbers import safe_divide, widen_integer
from trendweir.functions.text import words
from trendweir.functions.times import utc_day
from trendweir.operators.aggregates import get_latest_records
from trendweir.operators.quantiles import compute_quantiles, value_counts, weighted_mean
from trendweir.operators.records import parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import FETCH_ORDER

# A word is frequent if its relative frequency is at least 1 / MIN_FREQUENCY_DENOMINATOR.
MIN_FREQUENCY_DENOMINATOR = 500


def compute_daily_views(videos: DataFrame) -> DataFrame:
    """Compute each video's end-of-day views and daily gain, from its first fetch to its last.

    Days without a fetch are forward-filled. Fetches are first deduplicated to one per day, so each
    window partition is bounded by the number of days.
    """
    valid_videos = filter_not_null(parse_counters(videos), ["video_id", "views"])
    with_day = valid_videos.withColumn("day", utc_day(col("fetched_at")))
    video_window = Window.partitionBy("video_id").orderBy("day")
    fill_end_day = coalesce(date_sub(lead("day").over(video_window), 1), "day")
    snapshots = get_latest_records(
        with_day, ["video_id", "day"], FETCH_ORDER
    ).withColumns(
        {
            "gain": col("views") - lag("views").over(video_window),
            "last_covered": fill_end_day,
        }
    )
    is_observed = col("fetch_day") == col("day")
    return snapshots.withColumn(
        "fetch_day", explode(sequence("day", "last_covered"))
    ).select(
        "video_id",
        "fetch_day",
        is_observed.alias("observed"),
        "views",
        when(is_observed, col("gain")).otherwise(0).alias("view_gain"),
    )


def compute_engagement_by_bucket(videos: DataFrame) -> DataFrame:
    """Compute likes per view by order of magnitude of views, using each video's latest fetch."""
    valid_videos = filter_not_null(parse_counters(videos), ["video_id", "likes"])
    latest = get_latest_records(
        valid_videos.filter(col("views") > 0), ["video_id"], FETCH_ORDER
    )
    num_digits = length(col("views").cast("string"))
    with_rate = latest.withColumns(
        {
            "views_from": rpad(lit("1"), num_digits, lit("0")).cast("long"),
            "rate": safe_divide(col("likes"), col("views")),
        }
    )
    sum_exprs = [
        F.sum(widen_integer(col(name))).alias(name) for name in ("likes", "views")
    ]
    rate_counts = value_counts(with_rate, ["views_from"], "rate", *sum_exprs)
    means = rate_counts.groupBy("views_from").agg(
        F.sum("frequency").alias("videos"),
        weighted_mean().alias("mean_rate"),
        safe_divide(F.sum("likes"), F.sum("views")).alias("pooled_rate"),
    )
    quantiles = compute_quantiles(
        rate_counts, ["views_from"], {"median_rate": 0.5, "p90_rate": 0.9}
    )
    return means.join(quantiles.drop("observations"), "views_from")


def find_frequent_words(
    videos: DataFrame, denominator: int = MIN_FREQUENCY_DENOMINATOR
) -> DataFrame:
    """Return title words with a frequency of at least 1 / `denominator`, and the total word count.

    Map-side aggregation means that each task shuffles only its distinct words. This makes exact
    counts cheap enough that no sketch is needed.
    """
    occurrences = videos.select(explode(words(col("title"))).alias("word"))
    counts = occurrences.groupBy("word").agg(count("*").alias("approx_count"))
    with_total = counts.withColumn(
        "total_words", counts.agg(F.sum("approx_count")).scalar()
    )
    return with_total.filter(col("approx_count") * denominator >= col("total_words"))
