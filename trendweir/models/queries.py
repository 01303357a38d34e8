"""Queries that train and apply the models on an archive.

Models are saved under `model_path`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from trendweir.models.listing_prices import estimate_prices
from trendweir.models.place_index import compute_price_index
from trendweir.models.post_tone import compute_daily_sentiment
from trendweir.models.post_topics import compute_topic_shares
from trendweir.models.rated_tone import predict_daily_sentiment
from trendweir.models.segments import segment_listings
from trendweir.models.trending_chance import score_videos
from trendweir.models.video_categories import categorise_videos
from trendweir.models.view_forecast import forecast_views
from trendweir.sources.archive import read_table
from trendweir.sources.scratch import new_scratch_path


def place_price_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a price index per location, adjusted for its mix of building ages."""
    return compute_price_index(read_table(spark, archive, "listings_raw"))


def listing_price_model(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Estimate a price for every listing that has an area."""
    return estimate_prices(
        read_table(spark, archive, "listings_raw"), _folder(spark, model_path)
    )


def listing_segments(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Cluster priced listings into six segments by area and price per square metre."""
    return segment_listings(
        read_table(spark, archive, "listings_raw"), _folder(spark, model_path)
    )


def video_category_model(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Predict each video's category from its title."""
    trending = read_table(spark, archive, "trending_raw")
    videos = read_table(spark, archive, "videos_raw")
    return categorise_videos(trending, videos, _folder(spark, model_path))


def trending_chance_model(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Predict the probability that each video found by search appears on a trending chart."""
    videos = read_table(spark, archive, "videos_raw")
    trending = read_table(spark, archive, "trending_raw")
    return score_videos(videos, trending, _folder(spark, model_path))


def view_forecast(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Forecast each video's latest view count, which is held out from training."""
    return forecast_views(
        read_table(spark, archive, "videos_raw"), _folder(spark, model_path)
    )


def post_topics(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Extract topics from the collected posts and compute their daily shares."""
    return compute_topic_shares(
        read_table(spark, archive, "post_responses"), _folder(spark, model_path)
    )


def post_sentiment(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Compute the sentiment of the collected posts per search term and day."""
    return compute_daily_sentiment(
        read_table(spark, archive, "post_responses"), _folder(spark, model_path)
    )


def rated_opinions(
    spark: SparkSession, archive: str, *, model_path: str = ""
) -> DataFrame:
    """Count opinion posts by search term, day and sentiment, as learned from reader ratings."""
    responses = read_table(spark, archive, "opinion_responses")
    ratings = read_table(spark, archive, "post_ratings")
    return predict_daily_sentiment(responses, ratings, _folder(spark, model_path))


def _folder(spark: SparkSession, model_path: str) -> str:
    return model_path or new_scratch_path(spark, "model")
