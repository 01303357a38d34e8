"""Search term reports, computed directly from the stored API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from trendweir.functions.numbers import valid_count
from trendweir.functions.times import utc_day
from trendweir.operators.aggregates import get_earliest_records, top_n_per_group
from trendweir.operators.responses import flatten_videos, extract_search_hits
from trendweir.operators.rows import filter_not_null
from trendweir.sources.scratch import materialize


def top_authors(searches: DataFrame, details: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top authors by hit count for each search term, with their share of its hits."""
    join_keys = ["run_id", "video_id"]
    videos_with_author = filter_not_null(flatten_videos(details), ["author"])
    authors = videos_with_author.groupBy(*join_keys).agg(
        F.min("author").alias("author")
    )
    author_counts = materialize(
        extract_search_hits(searches)
        .join(authors, join_keys)
        .groupBy("search_term", "author")
        .agg(count("*").alias("hits"), count_distinct("video_id").alias("videos"))
    )
    term_totals = author_counts.groupBy("search_term").agg(
        F.sum("hits").alias("term_hits")
    )
    order_by = [desc("hits"), asc("author")]
    ranked_authors = top_n_per_group(
        author_counts, ["search_term"], order_by, top_n, "author_rank"
    )
    hit_share = (col("hits") / col("term_hits")).alias("hit_share")
    return ranked_authors.join(term_totals, "search_term").select(
        "search_term", "author_rank", "author", "hits", "videos", hit_share
    )


def compute_term_overlap(searches: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair of search terms with a video in common.

    To avoid a self-join on hits, videos are counted by the set of terms that returned them. Each
    set is then exploded into (term, subsequent terms) rows and aggregated again, which also
    distributes a large set across many tasks.
    """
    hits = searches.select("search_term", explode("items.id.videoId").alias("video_id"))
    by_video = filter_not_null(hits, ["video_id"]).groupBy("video_id")
    term_sets = materialize(
        by_video.agg(sort_array(collect_set("search_term")).alias("terms"))
        .groupBy("terms")
        .agg(count("*").alias("videos"))
    )
    exploded_terms = term_sets.select("*", posexplode("terms").alias("index", "term"))
    term_counts = exploded_terms.groupBy("term").agg(F.sum("videos"))

    later_terms = F.slice("terms", col("index") + 2, size("terms")).alias("later_terms")
    pair_counts = (
        exploded_terms.groupBy(col("term").alias("term_a"), later_terms)
        .agg(F.sum("videos").alias("videos"))
        .select("term_a", explode("later_terms").alias("term_b"), "videos")
        .groupBy("term_a", "term_b")
        .agg(F.sum("videos").alias("shared_videos"))
    )
    pairs_with_totals = pair_counts.join(
        term_counts.toDF("term_a", "videos_a"), "term_a"
    ).join(term_counts.toDF("term_b", "videos_b"), "term_b")
    intersection_size = col("shared_videos")
    jaccard = intersection_size / (
        col("videos_a") + col("videos_b") - intersection_size
    )
    return pairs_with_totals.select(
        "term_a",
        "term_b",
        "videos_a",
        "videos_b",
        intersection_size,
        jaccard.alias("overlap"),
    )


def count_new_videos(searches: DataFrame) -> DataFrame:
    """Count distinct videos and first-seen videos per search term and day.

    A new video is attributed only to the first search that returned it, by fetch time, then run ID.
    """
    daily_hits = materialize(
        extract_search_hits(searches)
        .groupBy(
            "video_id", "search_term", utc_day(col("fetched_at")).alias("fetch_day")
        )
        .agg(F.min(struct("fetched_at", "run_id")).alias("first_run"))
    )
    group_keys = ["search_term", "fetch_day"]
    daily_totals = daily_hits.groupBy(*group_keys).agg(count("*").alias("videos"))
    first_hits = get_earliest_records(daily_hits, ["video_id"], ["first_run"]).groupBy(
        *group_keys
    )
    counts = daily_totals.join(
        first_hits.agg(count("*").alias("new_videos")), group_keys, "left"
    )
    return counts.fillna(0).withColumn("new_share", col("new_videos") / col("videos"))


def summarize_search_terms(
    searches: DataFrame, videos: DataFrame, trending: DataFrame, posts: DataFrame
) -> DataFrame:
    """Summarize searches, videos, views, trending videos, posts and post likes per search term.

    `searches` must have a `failed` flag; the other inputs are flat records. Videos and posts are
    deduplicated within each term, keeping their highest view or like count.
    """
    search_stats = searches.groupBy("search_term").agg(
        count("*").alias("searches"), count_if("failed").alias("failed_searches")
    )
    unique_videos = videos.groupBy("search_term", "video_id").agg(
        F.max(valid_count(col("views"))).alias("views")
    )
    trending_ids = trending.select("video_id", lit(True).alias("trended")).distinct()
    video_stats = (
        unique_videos.join(trending_ids, "video_id", "left")
        .groupBy("search_term")
        .agg(
            count("*").alias("videos"),
            count("trended").alias("trended_videos"),
            F.sum("views").alias("total_views"),
        )
    )
    post_stats = (
        filter_not_null(posts, ["created_at", "text"])
        .groupBy("search_term", "created_at", "text")
        .agg(F.max("likes").alias("likes"))
        .groupBy("search_term")
        .agg(count("*").alias("posts"), F.sum("likes").alias("post_likes"))
    )
    return (
        search_stats.join(video_stats, "search_term", "left")
        .join(post_stats, "search_term", "left")
        .fillna(0)
    )
