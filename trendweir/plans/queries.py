"""Backfills for the batch jobs.

Each function runs a job end to end over an archive in a scratch workspace and returns the output
that the job wrote.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trendweir import schemas
from trendweir.functions.json_text import parse_record, payload_text
from trendweir.functions.labels import fill_null
from trendweir.operators.rows import rename_columns
from trendweir.plans import (
    collection,
    collector_files,
    compaction,
    listing_import,
    listings,
    refresh,
)
from trendweir.plans.dashboard import DASHBOARD_TABLE, refresh_dashboard
from trendweir.plans.feeds import TRENDING_JOB, VIDEO_JOB, FeedJob
from trendweir.sources.archive import (
    split_into_time_batches,
    read_spread,
    read_table,
    stream_table,
)
from trendweir.sources.files import land_raw, read_json, read_parquet, write_csv
from trendweir.sources.lake import POSTS, TRENDING, VIDEOS
from trendweir.sources.warehouse import Warehouse
from trendweir.sources.workspace import Workspace
from trendweir.streaming.loads import ENGAGEMENT_LOAD, TRENDING_LOAD


def author_totals_load(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the author totals table from raw JSON via the cleaned and aggregated zones."""
    return _backfill(VIDEO_JOB, read_spread(spark, archive, "videos_raw"))


def labelled_trending_load(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the labelled trending table from raw JSON via the cleaned and aggregated zones."""
    return _backfill(TRENDING_JOB, read_spread(spark, archive, "trending_raw"))


def large_listings_load(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the table of listings larger than 100 square metres from a CSV export."""
    return _backfill_listings(spark, archive).read(listings.LARGE_LISTINGS_TABLE)


def country_prices_load(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the mean price per square metre of large listings by country."""
    return _backfill_listings(spark, archive).read(listings.COUNTRY_PRICES_TABLE)


def warehouse_dashboard(spark: SparkSession, archive: str) -> DataFrame:
    """Run the three batch jobs and both streaming loads, then build the dashboard table."""
    workspace = Workspace.scratch(spark)
    warehouse = workspace.warehouse
    refresh.restore_inputs(archive, workspace)
    jobs = refresh.build_warehouse_jobs(
        spark, workspace.lake, workspace.export, warehouse, multiline=True
    )
    for load, source_table in (
        (ENGAGEMENT_LOAD, "video_messages"),
        (TRENDING_LOAD, "trending_messages"),
    ):
        stream = stream_table(spark, archive, source_table)
        jobs[load.table] = {
            "load": partial(load.run, stream, warehouse, workspace.checkpoints)
        }
    refresh.refresh(spark, jobs, workspace.lake, run_id="backfill")
    refresh_dashboard(warehouse)
    return warehouse.read(DASHBOARD_TABLE)


def collect_search_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest archived search and video detail responses and return the raw video records."""
    workspace = Workspace.scratch(spark)
    searches = read_table(spark, archive, "search_responses")
    details = read_spread(spark, archive, "video_responses")
    collection.ingest_search_videos(searches, details, workspace.lake, workspace.broker)
    return _read_collected_records(
        workspace, VIDEOS, schemas.struct(run_id=schemas.LONG), schemas.VIDEO_RECORD
    )


def collect_trending_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest archived chart responses and return the raw trending records."""
    workspace = Workspace.scratch(spark)
    responses = read_spread(spark, archive, "trending_responses")
    collection.ingest_trending_videos(responses, workspace.lake, workspace.broker)
    chart_schema = schemas.struct(chart_id=schemas.LONG)
    return _read_collected_records(
        workspace, TRENDING, chart_schema, schemas.TRENDING_RECORD
    )


def collect_posts(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest archived post search responses and return the raw post records."""
    workspace = Workspace.scratch(spark)
    collection.ingest_posts(
        read_spread(spark, archive, "post_responses"), workspace.lake
    )
    return _read_collected_records(workspace, POSTS, schemas.POST_RECORD)


def route_collector_files(spark: SparkSession, archive: str) -> DataFrame:
    """Route the collector files and return the messages published across all topics."""
    workspace = Workspace.scratch(spark)
    files = read_spread(spark, archive, "collector_files")
    collector_files.route_files(files, workspace.lake, workspace.broker)
    key_schema = schemas.struct(batch_id=schemas.LONG, slot=schemas.INT)
    messages = _parse_keyed_messages(
        workspace.broker.messages.read(),
        key_schema,
        schemas.string_struct("video_id", "likes"),
    )
    # Partition directories do not distinguish empty strings from nulls.
    feed = fill_null(col("topic"), "").alias("feed")
    published = messages.select("key.*", feed, "message", "record.*")
    return rename_columns(published, {"batch_id": "file_id"})


def clean_video_files(spark: SparkSession, archive: str) -> DataFrame:
    """Build the cleaned video zone from the video collector's files."""
    lake = Workspace.scratch(spark).lake
    collector_files.clean_video_output(
        read_spread(spark, archive, "collector_files"), lake
    )
    return read_parquet(spark, lake.cleaned(VIDEOS))


def convert_trending_files(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the trending collector's files to typed Parquet records."""
    lake = Workspace.scratch(spark).lake
    collector_files.convert_trending_output(
        read_spread(spark, archive, "collector_files"), lake
    )
    return read_parquet(spark, lake.converted(TRENDING))


def load_post_files(spark: SparkSession, archive: str) -> DataFrame:
    """Load the posts table from the post collector's files."""
    workspace = Workspace.scratch(spark)
    files = read_spread(spark, archive, "collector_files")
    collector_files.load_post_output(files, workspace.lake, workspace.warehouse)
    return workspace.warehouse.read(collector_files.POSTS_TABLE)


def import_listing_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Import raw CSV lines and report the status of each, including quarantined lines."""
    lake = Workspace.scratch(spark).lake
    listing_import.import_lines(read_spread(spark, archive, "listing_lines"), lake)
    return listing_import.build_import_report(spark, lake)


def compact_raw_zone(spark: SparkSession, archive: str) -> DataFrame:
    """Land the video records in several batches, compact them and return a per-day report."""
    lake = Workspace.scratch(spark).lake
    for batch_name, records in split_into_time_batches(
        read_table(spark, archive, "videos_raw"), "landed_at"
    ).items():
        lake.land(records, VIDEOS, batch_name)
    compaction_counts = compaction.compact(spark, lake, VIDEOS)
    return compaction.build_compaction_report(spark, lake, VIDEOS, compaction_counts)


def publish_lake_records(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the video topic from the lake and read all messages back."""
    broker = Workspace.scratch(spark).broker
    records = read_spread(spark, archive, "videos_raw")
    collection.publish_feed(records, VIDEOS, schemas.VIDEO_RECORD, broker, "refill")
    key_schema = records.select("batch_id", "slot").schema
    messages = _parse_keyed_messages(
        broker.replay_topic(VIDEOS), key_schema, schemas.VIDEO_RECORD
    )
    return messages.select("key.*", "message", "record.*")


def _backfill(job: FeedJob, archived_records: DataFrame) -> DataFrame:
    workspace = Workspace.scratch(archived_records.sparkSession)
    land_raw(
        archived_records.select(*job.schema.names),
        workspace.lake.raw(job.feed),
        "archive",
    )
    job.run(workspace.spark, workspace.lake, workspace.warehouse)
    return workspace.warehouse.read(job.table)


def _backfill_listings(spark: SparkSession, archive: str) -> Warehouse:
    workspace = Workspace.scratch(spark)
    write_csv(read_spread(spark, archive, "listings_raw"), workspace.export)
    listings.load_listings(spark, workspace.export, workspace.warehouse, multiline=True)
    return workspace.warehouse


def _read_collected_records(
    workspace: Workspace, feed: str, *record_schemas: StructType
) -> DataFrame:
    key_schema = schemas.struct(batch_id=schemas.LONG, slot=schemas.INT)
    records = read_json(
        workspace.spark,
        workspace.lake.raw(feed),
        schemas.merge_schemas(key_schema, *record_schemas),
    )
    return rename_columns(records, {"batch_id": "response_id"})


def _parse_keyed_messages(
    messages: DataFrame, key: StructType, record: StructType
) -> DataFrame:
    decoded = messages.withColumn("message", payload_text(col("value")))
    return decoded.withColumns(
        {
            "key": parse_record(payload_text(col("key")), key),
            "record": parse_record(col("message"), record),
        }
    )
