"""Subcommand handlers. Each opens the configured sources and sinks and runs a job."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from trendweir import schemas
from trendweir.catalog import QUERIES
from trendweir.incremental.author_totals import AuthorTotals
from trendweir.incremental.category_days import DailyCategoryStats
from trendweir.incremental.current_rows import CurrentAdverts, CurrentVideos
from trendweir.incremental.title_history import TitleHistory
from trendweir.plans import (
    collection,
    collector_files,
    compaction,
    dashboard,
    feeds,
    listing_import,
    listings,
    refresh,
    saved_responses,
)
from trendweir.plans.saved_responses import RESPONSE_SCHEMAS, SEARCHES
from trendweir.sources import archive
from trendweir.sources.files import convert_records, read_json, read_parquet
from trendweir.sources.lake import POSTS, RAW_SCHEMAS, RECORD_SCHEMAS, TRENDING, VIDEOS
from trendweir.sources.topics import Broker, open_broker
from trendweir.sources.warehouse import Warehouse, open_warehouse, require_folder
from trendweir.streaming import aggregates, enrichment, loads, spells

FEED_JOBS = {job.feed: job for job in (feeds.VIDEO_JOB, feeds.TRENDING_JOB)}

_FILES = "files"
_ARCHIVE_TABLES = {
    VIDEOS: "video_messages",
    TRENDING: "trending_messages",
    _FILES: "collector_files",
}

# Target table name -> (streaming job, source names).
STREAM_JOBS = {
    job.table: (job, sources)
    for job, *sources in (
        (loads.ENGAGEMENT_LOAD, VIDEOS),
        (loads.TRENDING_LOAD, TRENDING),
        (loads.VIDEO_QUARANTINE, VIDEOS),
        (aggregates.CURRENT_VIDEOS, VIDEOS, TRENDING),
        (aggregates.AUTHOR_TOTALS, VIDEOS),
        (aggregates.CATEGORY_WINDOWS, TRENDING),
        (aggregates.DISTINCT_VIDEOS, VIDEOS),
        (aggregates.VIEW_MILESTONES, VIDEOS),
        (aggregates.COLLECTOR_HEALTH, _FILES),
        (spells.TRENDING_SESSIONS, TRENDING),
        (enrichment.TRENDING_ENRICHMENT, VIDEOS, TRENDING),
    )
}

# Incremental table name -> (table class, input batch schema).
MAINTAINED_TABLES = {
    "current_videos": (CurrentVideos, schemas.VIDEOS_RAW),
    "current_author_totals": (AuthorTotals, schemas.VIDEOS_RAW),
    "title_history": (TitleHistory, schemas.VIDEOS_RAW),
    "category_days": (DailyCategoryStats, schemas.TRENDING_RAW),
    "current_adverts": (CurrentAdverts, schemas.LISTINGS_RAW),
}


def batch(spark: SparkSession, options: Namespace) -> None:
    """Clean, transform and load the video or trending records."""
    FEED_JOBS[options.job].run(
        spark, options.lake, _get_warehouse(spark, options), options.stages
    )


def load_listings(spark: SparkSession, options: Namespace) -> None:
    """Load the large listings and their mean prices per country from a CSV export."""
    warehouse = _get_warehouse(spark, options)
    listings.load_listings(
        spark, options.input, warehouse, options.min_area, options.multiline
    )


def load_faulty_export(spark: SparkSession, options: Namespace) -> None:
    """Load a CSV export, quarantine invalid lines, and write an audit covering every line."""
    warehouse = _get_warehouse(spark, options)
    audit_df = listing_import.load_export_with_quarantine(
        spark, options.input, options.quarantine, warehouse, options.min_area
    )
    warehouse.replace(listing_import.EXPORT_AUDIT, audit_df)


def refresh_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard charts from the existing warehouse tables."""
    dashboard.refresh_dashboard(_get_warehouse(spark, options))


def report_responses(spark: SparkSession, options: Namespace) -> None:
    """Ingest all four kinds of saved JSON responses and overwrite the search term report."""
    input_dirs = {kind: getattr(options, kind) for kind in RESPONSE_SCHEMAS}
    saved_responses.report_from_responses(
        spark, input_dirs, options.lake, _get_warehouse(spark, options)
    )


def refresh_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Run any or all of the three batch jobs, with a retry and a checkpoint per stage."""
    if refresh.LISTINGS in options.jobs and not options.listings:
        raise ValueError("the listings job needs --listings")
    jobs = refresh.build_warehouse_jobs(
        spark,
        options.lake,
        options.listings,
        _get_warehouse(spark, options),
        options.multiline,
    )
    selected_jobs = {name: jobs[name] for name in options.jobs}
    refresh.refresh(spark, selected_jobs, options.lake, options.run_id)


def collect_videos(spark: SparkSession, options: Namespace) -> None:
    """Ingest stored video details for search hits into the lake and publish them to the topic."""
    searches_df = _read_responses(spark, options, options.searches, SEARCHES)
    details_df = _read_responses(spark, options, options.input, VIDEOS)
    collection.ingest_search_videos(
        searches_df, details_df, options.lake, _get_broker(spark, options)
    )


def collect_trending(spark: SparkSession, options: Namespace) -> None:
    """Ingest stored trending responses into the lake and publish their records to the topic."""
    responses_df = _read_responses(spark, options, options.input, TRENDING)
    collection.ingest_trending_videos(
        responses_df, options.lake, _get_broker(spark, options)
    )


def collect_posts(spark: SparkSession, options: Namespace) -> None:
    """Ingest stored post responses into the lake."""
    responses_df = _read_responses(spark, options, options.input, POSTS)
    collection.ingest_posts(responses_df, options.lake)


def route_files(spark: SparkSession, options: Namespace) -> None:
    """Store new collector files in the raw zones and publish their records."""
    collector_files.route_files(
        _read_collector_files(spark, options), options.lake, _get_broker(spark, options)
    )


def clean_video_files(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the cleaned video zone from collector files."""
    collector_files.clean_video_output(
        _read_collector_files(spark, options), options.lake
    )


def convert_trending_files(spark: SparkSession, options: Namespace) -> None:
    """Convert the trending collector's files to typed records."""
    collector_files.convert_trending_output(
        _read_collector_files(spark, options), options.lake, options.format
    )


def load_post_files(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the posts table from collector files."""
    warehouse = _get_warehouse(spark, options)
    collector_files.load_post_output(
        _read_collector_files(spark, options), options.lake, warehouse
    )


def import_listing_lines(spark: SparkSession, options: Namespace) -> None:
    """Validate a table of raw property CSV lines and quarantine invalid lines."""
    lines_df = read_parquet(spark, options.input, schemas.LISTING_LINES)
    listing_import.import_lines(lines_df, options.lake)


def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a feed's raw JSON zone to another file format."""
    lake, feed = options.lake, options.feed
    convert_records(
        spark, lake.raw(feed), lake.converted(feed), options.format, RAW_SCHEMAS[feed]
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a feed's raw zone into daily Parquet partitions."""
    compaction.compact(spark, options.lake, options.feed, options.days)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Backfill a feed's topic from its raw zone."""
    feed = options.feed
    broker = _get_broker(spark, options)
    raw_df = read_json(spark, options.lake.raw(feed), RAW_SCHEMAS[feed])
    collection.publish_feed(
        raw_df, feed, RECORD_SCHEMAS[feed], broker, f"{feed}-{options.batch}"
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a warehouse table from topics or an archive."""
    job, source_names = STREAM_JOBS[options.table]
    if options.archive:
        limit = options.batch_limit or archive.FILES_PER_BATCH
        streams = [
            archive.stream_table(spark, options.archive, _ARCHIVE_TABLES[name], limit)
            for name in source_names
        ]
    elif _FILES in source_names:
        raise ValueError("collector files are on no topic; use --archive")
    else:
        streams = [
            _get_broker(spark, options).read_topic(name, options.batch_limit)
            for name in source_names
        ]
    source_df = aggregates.combine_sources(streams)
    job.run(
        source_df, _get_warehouse(spark, options), options.checkpoints, options.interval
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the engagement table with 64-bit counters by replaying the entire video topic."""
    if options.archive:
        messages_df = archive.read_table(
            spark, options.archive, _ARCHIVE_TABLES[VIDEOS]
        )
    else:
        messages_df = _get_broker(spark, options).replay_topic(VIDEOS)
    loads.backfill_engagement(messages_df, _get_warehouse(spark, options))


def apply(spark: SparkSession, options: Namespace) -> None:
    """Merge one Parquet batch into an incrementally maintained table."""
    table_cls, schema = MAINTAINED_TABLES[options.table]
    table = table_cls(require_folder(_get_warehouse(spark, options)))
    table.apply(read_parquet(spark, options.input, schema), options.delivery)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, model, backfill or recovery drill on an archive or a compacted lake."""
    query_fn = QUERIES[options.name]
    kwargs = {"model_path": options.model_path} if options.model_path else {}
    if kwargs and "model_path" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{options.name} saves no model")
    result_df = query_fn(spark, options.archive or options.lake.archive, **kwargs)
    if options.warehouse:
        _get_warehouse(spark, options).replace(options.name, result_df)
    else:
        result_df.show()


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return open_warehouse(
        spark, options.warehouse, options.credentials.get("warehouse")
    )


def _get_broker(spark: SparkSession, options: Namespace) -> Broker:
    return open_broker(spark, options.broker, options.credentials.get("kafka"))


def _read_responses(
    spark: SparkSession, options: Namespace, path: str, kind: str
) -> DataFrame:
    if options.json:
        return saved_responses.import_responses(spark, path, kind, options.lake)
    return read_parquet(spark, path, RESPONSE_SCHEMAS[kind])


def _read_collector_files(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.drop_folder:
        return collector_files.read_collector_files(spark, options.input)
    return read_parquet(spark, options.input, schemas.COLLECTOR_FILES)
