"""Individual ETL steps, run over an archive.

Each function exposes the output of one step, which helps debug unexpected warehouse rows. The
first six compute the warehouse tables directly, bypassing the lake and warehouse. Each of those is
a single lazy plan, except `large_listings`, which computes its median eagerly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trendweir.functions.numbers import to_count, to_number, valid_count
from trendweir.operators import responses
from trendweir.operators.quantiles import exact_quantile, impute_median
from trendweir.operators.records import parse_messages
from trendweir.operators.rows import filter_above
from trendweir.plans import feeds, listings
from trendweir.plans.collection import publish_feed
from trendweir.schemas import TRENDING_RECORD, VIDEO_PAYLOAD
from trendweir.sources import files
from trendweir.sources.archive import read_spread, read_table
from trendweir.sources.lake import TRENDING, VIDEOS
from trendweir.sources.workspace import Workspace
from trendweir.streaming import loads

_YEAR_COLUMN = "building_construction_year"


def author_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute total views, mean likes and total comments per author."""
    return feeds.author_totals(cleaned_videos(spark, archive))


def labelled_trending(spark: SparkSession, archive: str) -> DataFrame:
    """Return complete trending records with category labels."""
    return feeds.label_categories(
        feeds.clean_trending(read_table(spark, archive, "trending_raw"))
    )


def large_listings(spark: SparkSession, archive: str) -> DataFrame:
    """Return listings larger than 100 square metres, with unit prices and imputed years."""
    return listings.large_listings(read_table(spark, archive, "listings_raw"))


def country_prices(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the mean price per square metre of large listings by country."""
    filtered = filter_above(
        typed_listings(spark, archive), "apartment_total_area", listings.MIN_AREA
    )
    return listings.country_prices(filtered)


def video_engagement(spark: SparkSession, archive: str) -> DataFrame:
    """Return complete video messages with likes per view."""
    return loads.video_engagement(read_spread(spark, archive, "video_messages"))


def trending_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Return complete trending messages with category labels."""
    return loads.trending_feed(read_spread(spark, archive, "trending_messages"))


def cleaned_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Return the video records that pass cleaning."""
    return feeds.clean_videos(read_table(spark, archive, "videos_raw"))


def opened_video_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Parse every video message into string columns, without casting or filtering."""
    parsed = parse_messages(
        read_spread(spark, archive, "video_messages"), VIDEO_PAYLOAD
    )
    return parsed.select("message_id", *VIDEO_PAYLOAD.names)


def counter_spellings(spark: SparkSession, archive: str) -> DataFrame:
    """Compare how the batch job, streams and reports parse each distinct raw view count."""
    grouped = read_table(spark, archive, "videos_raw").groupBy("views")
    raw_views = col("views")
    return grouped.agg(count("*").alias("records")).withColumns(
        {
            "in_batch": to_number(raw_views),
            "in_stream": to_count(raw_views),
            "in_reports": valid_count(raw_views),
        }
    )


def typed_listings(spark: SparkSession, archive: str) -> DataFrame:
    """Return all listings with numeric area, year and price per square metre."""
    return listings.parse_listings(read_table(spark, archive, "listings_raw"))


def median_year(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the median construction year used to impute missing values."""
    return exact_quantile(typed_listings(spark, archive), _YEAR_COLUMN)


def filled_years(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listing's construction year, imputing missing values with the global median."""
    return impute_median(
        typed_listings(spark, archive).select("listing_id", _YEAR_COLUMN), _YEAR_COLUMN
    )


def collector_records(spark: SparkSession, archive: str) -> DataFrame:
    """Explode valid collector files into one JSON string per record."""
    records = responses.explode_json_array(
        read_spread(spark, archive, "collector_files"), "body"
    )
    return records.select("file_id", "slot", "feed", "record")


def search_hits(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the distinct videos returned by each search."""
    return responses.extract_search_hits(read_table(spark, archive, "search_responses"))


def video_details(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all archived video detail responses into records."""
    return responses.flatten_videos(read_table(spark, archive, "video_responses"))


def hit_details(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archived video details that match a hit from the same search."""
    return responses.filter_details_by_hits(
        video_details(spark, archive), search_hits(spark, archive)
    )


def chart_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all archived chart responses into typed records."""
    return responses.flatten_trending(read_table(spark, archive, "trending_responses"))


def post_records(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all archived post responses into records."""
    return responses.flatten_posts(read_table(spark, archive, "post_responses"))


def landed_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Write the video records to the raw JSON zone and read them back as a job would."""
    records = read_table(spark, archive, "videos_raw")
    raw_path = Workspace.scratch(spark).lake.raw(VIDEOS)
    files.land_raw(records, raw_path, "archive")
    return files.read_json(spark, raw_path, records.schema)


def exported_listings(spark: SparkSession, archive: str) -> DataFrame:
    """Export the listings to CSV and read them back as the property job would."""
    records = read_table(spark, archive, "listings_raw")
    export_path = Workspace.scratch(spark).export
    files.write_csv(records, export_path)
    return listings.read_export(spark, export_path, multiline=True)


def converted_trending(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the raw trending zone from JSON to Parquet and return the converted records."""
    records = read_table(spark, archive, "trending_raw")
    lake = Workspace.scratch(spark).lake
    files.land_raw(records, lake.raw(TRENDING), "archive")
    target_path = lake.converted(TRENDING)
    files.convert_records(
        spark, lake.raw(TRENDING), target_path, "parquet", records.schema
    )
    return files.read_parquet(spark, target_path)


def republished_trending(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the trending topic from the lake and return the output of its streaming load."""
    workspace = Workspace.scratch(spark)
    records = read_table(spark, archive, "trending_raw")
    publish_feed(records, TRENDING, TRENDING_RECORD, workspace.broker, "refill")
    loads.TRENDING_LOAD.run(
        workspace.broker.read_topic(TRENDING),
        workspace.warehouse,
        workspace.checkpoints,
    )
    return loads.TRENDING_LOAD.result(workspace.warehouse)
