"""Entry points that run each report against the tables in an archive."""

from pyspark.sql import DataFrame, SparkSession

from trendweir.reports import (
    authors,
    categories,
    charts,
    listings,
    posts,
    prices,
    searches,
    sketches,
    videos,
)
from trendweir.sources.archive import read_table
from trendweir.sources.scratch import new_scratch_path


def author_leaderboard(spark: SparkSession, archive: str) -> DataFrame:
    """Rank all authors by their videos' latest views, with individual and cumulative shares."""
    return authors.rank_authors(read_table(spark, archive, "videos_raw"))


def author_rolling_reach(spark: SparkSession, archive: str) -> DataFrame:
    """Count each author's distinct videos in search results over a rolling seven-day window."""
    return authors.compute_rolling_reach(read_table(spark, archive, "videos_raw"))


def author_trending_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each author's share of videos that trended, distinct chart count and best slot."""
    return authors.compute_trending_rates(
        read_table(spark, archive, "videos_raw"),
        read_table(spark, archive, "trending_raw"),
    )


def author_alias_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group the author names of channels that were renamed or spelled differently."""
    return authors.group_author_aliases(read_table(spark, archive, "videos_raw"))


def video_daily_views(spark: SparkSession, archive: str) -> DataFrame:
    """Build a gap-filled daily time series of each video's view counts and gains."""
    return videos.compute_daily_views(read_table(spark, archive, "videos_raw"))


def engagement_by_audience_size(spark: SparkSession, archive: str) -> DataFrame:
    """Compute typical likes per view, bucketing videos by order of magnitude of views."""
    return videos.compute_engagement_by_bucket(read_table(spark, archive, "videos_raw"))


def frequent_title_words(spark: SparkSession, archive: str) -> DataFrame:
    """Find words that make up at least 0.2% of all words in search result titles."""
    return videos.find_frequent_words(read_table(spark, archive, "videos_raw"))


def category_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate videos, views, likes, comments and engagement per trending category."""
    return categories.summary(read_table(spark, archive, "trending_raw"))


def top_videos_per_category(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most viewed trending videos per category and week."""
    return categories.weekly_top_videos(read_table(spark, archive, "trending_raw"))


def time_to_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the time from publication to first chart appearance, per category."""
    return categories.compute_time_to_trend(read_table(spark, archive, "trending_raw"))


def publish_hour_heatmap(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate trending videos and views by weekday and hour of publication."""
    return categories.aggregate_by_publish_hour(
        read_table(spark, archive, "trending_raw")
    )


def category_title_keywords(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most distinctive title words for each trending category."""
    return categories.extract_title_keywords(read_table(spark, archive, "trending_raw"))


def category_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Count transitions of trending videos between each pair of categories."""
    return categories.count_category_transitions(
        read_table(spark, archive, "trending_raw")
    )


def trending_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Find each video's streaks of consecutive polls on a chart."""
    return charts.find_streaks(read_table(spark, archive, "trending_raw"))


def chart_survival(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the probability that a video stays on a chart beyond each number of polls."""
    return charts.estimate_survival_curve(read_table(spark, archive, "trending_raw"))


def chart_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Report new entries, re-entries, rank changes and exits between consecutive chart polls."""
    return charts.compute_rank_changes(read_table(spark, archive, "trending_raw"))


def trending_with_author(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each trending record with its point-in-time author from search results."""
    return charts.with_authors_as_of(
        read_table(spark, archive, "trending_raw"),
        read_table(spark, archive, "videos_raw"),
    )


def search_term_top_authors(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten authors with the most results for each search term."""
    return searches.top_authors(
        read_table(spark, archive, "search_responses"),
        read_table(spark, archive, "video_responses"),
    )


def search_term_overlap(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the overlap between search terms' results, which wastes request quota."""
    return searches.compute_term_overlap(read_table(spark, archive, "search_responses"))


def search_term_novelty(spark: SparkSession, archive: str) -> DataFrame:
    """Count new videos per search term and day, to show when a term stops yielding new results."""
    return searches.count_new_videos(read_table(spark, archive, "search_responses"))


def post_daily_engagement(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate daily post volume and engagement per search term."""
    return posts.compute_daily_engagement(read_table(spark, archive, "post_responses"))


def top_hashtags_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten hashtags per day, with their post counts from the previous day."""
    return posts.top_hashtags(read_table(spark, archive, "post_responses"))


def post_video_mentions(spark: SparkSession, archive: str) -> DataFrame:
    """Count the posts linking to each video, in total and before it first trended."""
    return posts.count_video_mentions(
        read_table(spark, archive, "post_responses"),
        read_table(spark, archive, "trending_raw"),
    )


def listing_price_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up listing counts and prices per square metre at location, country and global level."""
    return prices.rollup(read_table(spark, archive, "listings_raw"))


def country_price_quartiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact quartiles of price per square metre by country (robust to outliers)."""
    return prices.compute_price_quartiles(read_table(spark, archive, "listings_raw"))


def price_by_decade_and_size(spark: SparkSession, archive: str) -> DataFrame:
    """Build a pivot table of mean price per square metre by country, decade and size bucket."""
    return prices.pivot_by_decade_and_size(read_table(spark, archive, "listings_raw"))


def price_area_elasticity(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the elasticity of price with respect to area for each country."""
    return prices.fit_area_elasticity(read_table(spark, archive, "listings_raw"))


def listing_price_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find listings with a unit price over four times, or under a quarter of, the local median."""
    return listings.find_price_outliers(read_table(spark, archive, "listings_raw"))


def impute_year_by_location(spark: SparkSession, archive: str) -> DataFrame:
    """Impute missing or invalid construction years with the location, country or global median."""
    return listings.impute_construction_years(
        read_table(spark, archive, "listings_raw")
    )


def comparable_listings(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each advert's price from the five adverts closest in area in the same location."""
    return listings.value_by_comparables(read_table(spark, archive, "listings_raw"))


def advert_price_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Find each advert's price changes and the interval in which each occurred."""
    return listings.find_price_changes(read_table(spark, archive, "listings_raw"))


def relisted_property_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group listings that advertise the same property."""
    return listings.group_duplicate_listings(read_table(spark, archive, "listings_raw"))


def approx_distinct_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct video and author counts per day, per week and overall."""
    path = new_scratch_path(spark, "daily-summaries")
    sketches.write_daily_sketches(read_table(spark, archive, "videos_raw"), path)
    return sketches.estimate_distinct_counts(spark, path)


def approx_view_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and tail quantiles of views per trending category."""
    return sketches.estimate_view_quantiles(read_table(spark, archive, "trending_raw"))
