"""Entry points for running the data quality audits over an archive."""

from pyspark.sql import DataFrame, SparkSession

from trendweir.quality import completeness, profiles, values
from trendweir.schemas import (
    TRENDING_PAYLOAD,
    TRENDING_RECORD,
    VIDEO_PAYLOAD,
    VIDEO_RECORD,
)
from trendweir.sources.archive import read_spread, read_table
from trendweir.sources.lake import TRENDING, VIDEOS

# Raw columns that the ETL jobs depend on.
PROFILED_COLUMNS = {
    "videos_raw": VIDEO_RECORD.names,
    "trending_raw": TRENDING_RECORD.names,
    "listings_raw": [
        "country",
        "apartment_total_area",
        "price_in_usd",
        "building_construction_year",
    ],
}


def raw_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile nulls, placeholders, cardinality and max string length of the ETL input columns."""
    tables = {
        name: read_table(spark, archive, name).select(*columns)
        for name, columns in PROFILED_COLUMNS.items()
    }
    return profiles.profile_columns(tables)


def message_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report the keys and JSON types on both topics, flagging whether each key is in the schema."""
    videos = read_spread(spark, archive, "video_messages")
    trending = read_spread(spark, archive, "trending_messages")
    return profiles.profile_schema_drift(videos, VIDEOS, VIDEO_PAYLOAD).unionByName(
        profiles.profile_schema_drift(trending, TRENDING, TRENDING_PAYLOAD)
    )


def unknown_category_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find unmapped category ids, which are loaded into the warehouse as null labels."""
    return values.find_unknown_categories(read_table(spark, archive, "trending_raw"))


def reconcile_lake_and_topic(spark: SparkSession, archive: str) -> DataFrame:
    """Find trending records whose counts differ between the batch and streaming paths."""
    records = read_table(spark, archive, "trending_raw")
    return completeness.reconcile(
        records, read_spread(spark, archive, "trending_messages")
    )


def search_hits_without_details(spark: SparkSession, archive: str) -> DataFrame:
    """Find search hits whose video details are missing and need to be refetched."""
    return completeness.find_missing_details(
        read_table(spark, archive, "search_responses"),
        read_table(spark, archive, "video_responses"),
    )


def view_count_regressions(spark: SparkSession, archive: str) -> DataFrame:
    """Find fetches where the view count decreased, indicating stale responses or removed views."""
    return values.find_view_count_decreases(read_table(spark, archive, "videos_raw"))


def chart_polling_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of more than 18 hours between consecutive polls of a chart."""
    return completeness.find_polling_gaps(read_table(spark, archive, "trending_raw"))


def listing_area_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find listings whose area the property job parses incorrectly."""
    return values.find_misparsed_areas(read_table(spark, archive, "listings_raw"))


def batch_landing_delays(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily collector-to-lake ingestion latency for video and trending batches."""
    videos = read_table(spark, archive, "videos_raw")
    trending = read_table(spark, archive, "trending_raw")
    return completeness.compute_ingestion_latency({VIDEOS: videos, TRENDING: trending})


def country_spelling_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find misspelled country names, which produce separate rows in the country prices table."""
    return values.find_spelling_variants(
        read_table(spark, archive, "listings_raw"), "country"
    )
