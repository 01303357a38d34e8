"""Author reports. Names are matched exactly; `group_author_aliases` identifies aliases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from trendweir.functions.numbers import log_bucket, safe_divide, widen_integer
from trendweir.functions.times import utc_day
from trendweir.operators.aggregates import get_latest_records
from trendweir.operators.components import connected_components
from trendweir.operators.folds import total
from trendweir.operators.joins import lookup_join
from trendweir.operators.records import parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series
from trendweir.schemas import FETCH_ORDER
from trendweir.sources.scratch import materialize

REACH_WINDOW_DAYS = 7


def rank_authors(videos: DataFrame) -> DataFrame:
    """Rank all authors by their videos' latest view counts and compute their share of views.

    Ranks and cumulative shares are computed once per distinct total, partitioned into log-scale
    buckets, to avoid sorting all authors in a single task.
    """
    valid_videos = filter_not_null(
        parse_counters(videos), ["video_id", "author", "views"]
    )
    by_author = get_latest_records(valid_videos, ["video_id"], FETCH_ORDER).groupBy(
        "author"
    )
    author_totals = materialize(
        by_author.agg(count("*").alias("videos"), F.sum("views").alias("total_views"))
    )
    distinct_totals = author_totals.groupBy("total_views").agg(
        count("*").alias("authors"),
        F.sum(widen_integer(col("total_views"))).alias("views"),
    )
    series = Series([], ["total_views"], log_bucket(col("total_views"), 2**10))
    running_totals = series.running(
        distinct_totals,
        before={"views_below": total(col("views"))},
        after={
            "views_above": total(col("views")),
            "authors_above": total(col("authors")),
        },
    )
    cumulative_views = col("views_above") + col("views")
    grand_total = cumulative_views + col("views_below")
    rankings = running_totals.select(
        "total_views",
        (col("authors_above") + 1).alias("view_rank"),
        safe_divide(col("total_views"), grand_total).alias("view_share"),
        safe_divide(cumulative_views, grand_total).alias("cumulative_share"),
    )
    return lookup_join(author_totals, rankings, ["total_views"])


def compute_rolling_reach(videos: DataFrame) -> DataFrame:
    """Count each author's distinct videos fetched per day and over a rolling seven-day window.

    A video enters the window when it is fetched and exits seven days after its last fetch. A
    running sum of these events gives exact distinct counts without exploding each observation
    into every window that contains it. Both window specs have at most one row per calendar day
    in each partition.
    """
    observations = filter_not_null(videos, ["author", "video_id"]).select(
        "author", "video_id", utc_day(col("fetched_at")).alias("day")
    )
    video_window = Window.partitionBy("author", "video_id").orderBy("day")
    intervals = observations.distinct().select(
        "author",
        "day",
        lag("day").over(video_window).isNull().alias("is_new"),
        least(lead("day").over(video_window), date_add("day", REACH_WINDOW_DAYS)).alias(
            "until"
        ),
    )

    def build_event(day_column: str, delta: int, is_new: Column) -> Column:
        return struct(
            col(day_column).alias("fetch_day"),
            lit(delta).alias("change"),
            is_new.alias("is_new"),
        )

    events = array(
        build_event("day", 1, col("is_new")), build_event("until", -1, lit(False))
    )
    daily_counts = (
        intervals.select("author", inline(events))
        .groupBy("author", "fetch_day")
        .agg(
            count_if(col("change") > 0).alias("videos_today"),
            F.sum("change").alias("change"),
            count_if("is_new").alias("new_videos"),
        )
    )
    rolling_count = F.sum("change").over(
        Window.partitionBy("author").orderBy("fetch_day")
    )
    return daily_counts.select(
        "author",
        "fetch_day",
        "videos_today",
        rolling_count.alias("videos_7d"),
        "new_videos",
    ).filter(col("videos_today") > 0)


def compute_trending_rates(videos: DataFrame, trending: DataFrame) -> DataFrame:
    """Compute each author's share of videos that trended, distinct chart count and best slot."""
    latest_videos = get_latest_records(
        filter_not_null(videos, ["video_id", "author"]), ["video_id"], FETCH_ORDER
    )
    chart_slots = trending.groupBy("video_id", "chart_id").agg(
        F.min("slot").alias("best_slot")
    )
    best_slots = chart_slots.groupBy("video_id").agg(
        F.min("best_slot").alias("best_slot")
    )
    author_videos = materialize(
        latest_videos.select("video_id", "author").join(best_slots, "video_id", "left")
    )

    author_stats = author_videos.groupBy("author").agg(
        count("*").alias("videos"),
        count("best_slot").alias("trended_videos"),
        F.min("best_slot").alias("best_slot"),
    )
    trended_videos = filter_not_null(author_videos, ["best_slot"]).select(
        "video_id", "author"
    )
    chart_counts = (
        lookup_join(chart_slots, trended_videos, ["video_id"], "inner")
        .groupBy("author")
        .agg(count_distinct("chart_id").alias("charts"))
    )
    return author_stats.join(chart_counts, "author", "left").select(
        "author",
        "videos",
        "trended_videos",
        safe_divide(col("trended_videos"), col("videos")).alias("trending_rate"),
        zeroifnull("charts").alias("charts"),
        "best_slot",
    )


def group_author_aliases(videos: DataFrame) -> DataFrame:
    """Group each channel's author names using connected components over shared videos."""
    with_author = videos.filter(col("author") != "")
    author_videos = materialize(
        with_author.groupBy("author", "video_id").agg(
            F.max(struct(*FETCH_ORDER)).alias("last_seen")
        )
    )
    # Linking each name to one anchor per video gives the same components as linking all pairs.
    shared_videos = (
        filter_not_null(author_videos, ["video_id"])
        .groupBy("video_id")
        .agg(F.min("author").alias("anchor"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    with_anchor = lookup_join(author_videos, shared_videos, ["video_id"])
    edges = filter_not_null(with_anchor, ["anchor"]).select("author", "anchor")
    components = connected_components(edges.toDF("source", "target"))

    # A video's author names all share a component, so count it only once, under its anchor.
    is_anchor = coalesce("anchor", "author") == col("author")
    author_stats = with_anchor.groupBy("author").agg(
        count(when(is_anchor, col("video_id"))).alias("videos"),
        F.max("last_seen").alias("last_seen"),
    )
    with_component = author_stats.join(
        components.withColumnRenamed("node", "author"), "author", "left"
    )
    members = materialize(
        with_component.withColumn("component", coalesce("component", "author"))
    )
    groups = members.groupBy("component").agg(
        F.min("author").alias("group_author"),
        count("*").alias("group_size"),
        max_by("author", "last_seen").alias("current_author"),
        F.sum("videos").alias("group_videos"),
    )
    return lookup_join(
        members.select("author", "component"), groups, ["component"]
    ).drop("component")
