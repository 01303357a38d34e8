"""Reports on social posts, deduplicated across repeated fetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    unix_date,
    zeroifnull,
)

from trendweir.functions.text import VIDEO_LINK_PREFIX, hashtags, linked_videos
from trendweir.functions.times import utc_day
from trendweir.operators.aggregates import top_n_per_group
from trendweir.operators.joins import lookup_join
from trendweir.operators.records import deduplicate_posts

REPOST_PREFIX = "RT @"


def compute_daily_engagement(responses: DataFrame) -> DataFrame:
    """Aggregate posts, reposts, likes and retweets by search term and UTC creation date."""
    posts = deduplicate_posts(responses, within=["search_term"])
    return posts.groupBy(
        "search_term", utc_day(col("created_at")).alias("post_day")
    ).agg(
        count("*").alias("posts"),
        count_if(col("text").startswith(REPOST_PREFIX)).alias("reposts"),
        F.sum("likes").alias("total_likes"),
        F.sum("retweets").alias("total_retweets"),
        F.max("likes").alias("max_likes"),
    )


def top_hashtags(responses: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` hashtags per day, with their post counts from the previous day."""
    post_hashtags = deduplicate_posts(responses, containing="#").select(
        utc_day(col("created_at")).alias("post_day"),
        explode(hashtags(col("text"))).alias("hashtag"),
    )
    daily_counts = post_hashtags.groupBy("post_day", "hashtag").agg(
        count("*").alias("posts")
    )
    previous_day_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-1, -1)
    )
    with_previous = daily_counts.withColumn(
        "previous_posts", zeroifnull(F.sum("posts").over(previous_day_window))
    )
    order_by = [desc("posts"), asc("hashtag")]
    ranked = top_n_per_group(with_previous, ["post_day"], order_by, n, "tag_rank")
    return ranked.select("post_day", "tag_rank", "hashtag", "posts", "previous_posts")


def count_video_mentions(responses: DataFrame, trending: DataFrame) -> DataFrame:
    """Count the posts linking to each video, in total and before it first trended."""
    mentions = deduplicate_posts(responses, containing=VIDEO_LINK_PREFIX).select(
        "created_at", "likes", explode(linked_videos(col("text"))).alias("video_id")
    )
    mention_counts = mentions.groupBy("video_id", "created_at").agg(
        count("*").alias("posts"), F.sum("likes").alias("likes")
    )
    first_appearances = trending.groupBy("video_id").agg(
        F.min("fetched_at").alias("first_trending_at")
    )
    is_before_trending = (col("created_at") < col("first_trending_at")).cast("int")
    return (
        lookup_join(mention_counts, first_appearances, ["video_id"])
        .groupBy("video_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("likes").alias("total_likes"),
            F.min("created_at").alias("first_post_at"),
            F.min("first_trending_at").alias("first_trending_at"),
            F.sum(is_before_trending * col("posts")).alias("posts_before_trending"),
        )
    )
