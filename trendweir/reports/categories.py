"""Reports on trending videos by category.

A video appears in many charts and polls, so each report deduplicates its records first.
Unknown category ids are grouped under a null label.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    struct,
    weekday,
    when,
    zeroifnull,
)

from trendweir.functions.numbers import safe_divide
from trendweir.functions.text import words
from trendweir.functions.times import (
    hours_between,
    parse_iso_time,
    utc_day,
    utc_hour,
    week_start,
)
from trendweir.operators.aggregates import (
    get_earliest_records,
    get_latest_records,
    top_n_per_group,
)
from trendweir.operators.folds import max_fold
from trendweir.operators.joins import null_safe_join
from trendweir.operators.quantiles import compute_quantiles, value_counts, weighted_mean
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series, apply_over_time
from trendweir.plans.feeds import label_categories
from trendweir.schemas import COUNTERS, FETCH_ORDER
from trendweir.sources.scratch import materialize

# Minimum support: with fewer videos, a word's association with a category is just noise.
MIN_KEYWORD_VIDEOS = 3


def summary(trending: DataFrame) -> DataFrame:
    """Aggregate video, view and engagement metrics per category from each video's latest record."""
    non_null = filter_not_null(trending, ["video_id", "category", *COUNTERS])
    latest = get_latest_records(
        non_null.filter(least(*COUNTERS) >= 0), ["video_id"], FETCH_ORDER
    )
    sum_exprs = [F.sum(name).alias(name) for name in COUNTERS]
    view_frequencies = value_counts(
        label_categories(latest), ["category"], "views", *sum_exprs
    )
    totals = view_frequencies.groupBy("category").agg(
        F.sum("frequency").alias("videos"),
        *(F.sum(name).alias(f"total_{name}") for name in COUNTERS),
    )
    medians = compute_quantiles(
        view_frequencies, ["category"], {"median_views": 0.5}
    ).drop("observations")
    return null_safe_join(totals, medians, ["category"]).withColumn(
        "engagement_rate", safe_divide(col("total_likes"), col("total_views"))
    )


def weekly_top_videos(trending: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` videos by views per category and week, using the week's latest records."""
    non_null = filter_not_null(trending, ["video_id", "category", "views"])
    weekly = non_null.withColumn("week_start", week_start(utc_day(col("fetched_at"))))
    latest = label_categories(
        get_latest_records(weekly, ["week_start", "video_id"], FETCH_ORDER)
    )
    order_by = [desc("views"), asc("video_id")]
    ranked = top_n_per_group(
        latest, ["week_start", "category"], order_by, n, "video_rank"
    )
    return ranked.select(
        "week_start", "category", "video_rank", "video_id", "title", "views"
    )


def compute_time_to_trend(trending: DataFrame) -> DataFrame:
    """Summarize the hours from publication to first appearance on any chart, per category."""
    published = _with_publish_time(filter_not_null(trending, ["video_id", "category"]))
    hours = hours_between(col("published_at"), col("fetched_at"))
    with_delay = published.withColumn("hours", hours).filter(col("hours") >= 0)
    first_appearances = get_earliest_records(with_delay, ["video_id"], FETCH_ORDER)
    delay_frequencies = value_counts(
        label_categories(first_appearances), ["category"], "hours"
    )
    totals = delay_frequencies.groupBy("category").agg(
        F.sum("frequency").alias("videos"),
        F.sum(when(col("value") <= 24, col("frequency")).otherwise(0)).alias(
            "within_day"
        ),
        weighted_mean().alias("mean_hours"),
    )
    quantiles = compute_quantiles(
        delay_frequencies, ["category"], {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return null_safe_join(totals, quantiles.drop("observations"), ["category"])


def aggregate_by_publish_hour(trending: DataFrame) -> DataFrame:
    """Aggregate trending videos and views by UTC weekday (1 is Monday) and hour of publication.

    The output covers all 168 hours of the week, including those with no videos.
    """
    valid_records = filter_not_null(trending, ["video_id"]).filter(col("views") >= 0)
    latest = get_latest_records(
        _with_publish_time(valid_records), ["video_id"], FETCH_ORDER
    )
    published_at = col("published_at")
    hour_of_week = weekday(utc_day(published_at)) * 24 + utc_hour(published_at)
    hour_spine = trending.sparkSession.range(7 * 24, numPartitions=1).toDF("cell")
    gap_filled = latest.select(hour_of_week.alias("cell"), "views").unionByName(
        hour_spine, allowMissingColumns=True
    )
    return gap_filled.groupBy(
        (col("cell") / 24 + 1).cast("int").alias("publish_weekday"),
        (col("cell") % 24).cast("int").alias("publish_hour"),
    ).agg(
        count("views").alias("videos"),
        zeroifnull(F.sum("views")).alias("total_views"),
        avg("views").alias("avg_views"),
    )


def extract_title_keywords(trending: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most distinctive title words for each labelled category.

    `lift` is the ratio of a word's relative frequency in the category to that in all titles.
    """
    labelled = filter_not_null(
        label_categories(trending), ["video_id", "title", "category"]
    )
    latest = get_latest_records(labelled, ["video_id"], FETCH_ORDER)
    # Add an empty-string sentinel to every title so the same aggregation also counts videos.
    title_words = array_union(words(col("title")), lit([""]))
    word_counts = materialize(
        latest.select("category", explode(title_words).alias("word"))
        .groupBy("category", "word")
        .agg(count("*").alias("videos"))
        .withColumn("all_videos", F.sum("videos").over(Window.partitionBy("word")))
        .withColumn("share", col("videos") / col("all_videos"))
    )
    # Safe to broadcast: at most one row per category label.
    category_shares = word_counts.filter(col("word") == "").select(
        "category", col("share").alias("size")
    )
    candidates = word_counts.filter(
        (col("word") != "") & (col("videos") >= MIN_KEYWORD_VIDEOS)
    )
    order_by = [desc("share"), desc("videos"), asc("word")]
    ranked = top_n_per_group(candidates, ["category"], order_by, n, "word_rank")
    lift = (col("share") / col("size")).alias("lift")
    return ranked.join(broadcast(category_shares), "category").select(
        "category", "word_rank", "word", "videos", "all_videos", lift
    )


def count_category_transitions(trending: DataFrame) -> DataFrame:
    """Count transitions between labelled categories across consecutive fetches of a video."""

    def with_previous_category(records: DataFrame, series: Series) -> DataFrame:
        deduplicated = get_latest_records(
            records, ["video_id", "fetched_at"], ["batch_id", "slot"]
        )
        return series.running(
            deduplicated, before={"last": max_fold(struct("fetched_at", "category"))}
        )

    labelled = filter_not_null(label_categories(trending), ["video_id", "category"])
    old_category = col("last.category")
    new_category = col("category")
    transitions = apply_over_time(
        labelled, ["video_id"], "fetched_at", with_previous_category
    ).filter(old_category != new_category)
    return transitions.groupBy(
        old_category.alias("from_category"), new_category.alias("to_category")
    ).agg(
        count("*").alias("moves"),
        count_distinct("video_id").alias("videos"),
        F.max("fetched_at").alias("last_moved_at"),
    )


def _with_publish_time(trending: DataFrame) -> DataFrame:
    parsed = trending.withColumn("published_at", parse_iso_time(col("published_date")))
    return filter_not_null(parsed, ["published_at"])
