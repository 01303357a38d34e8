"""Ingest saved API responses into the lake and build the search term report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trendweir import schemas
from trendweir.plans import collection
from trendweir.plans.ledger import process_once
from trendweir.reports.searches import summarize_search_terms
from trendweir.sources.files import read_json, write_parquet
from trendweir.sources.lake import POSTS, RAW_SCHEMAS, RESPONSE, TRENDING, VIDEOS, Lake
from trendweir.sources.responses import read_responses
from trendweir.sources.scratch import materialize, scratch_scope
from trendweir.sources.tables import AppendOnlyTable
from trendweir.sources.warehouse import Warehouse

TERM_REPORT = "search_terms"

SEARCHES = "searches"
RESPONSE_SCHEMAS = {
    SEARCHES: schemas.SEARCH_RESPONSES,
    VIDEOS: schemas.VIDEO_RESPONSES,
    TRENDING: schemas.TRENDING_RESPONSES,
    POSTS: schemas.POST_RESPONSES,
}


def import_responses(
    spark: SparkSession, path: str, kind: str, lake: Lake
) -> DataFrame:
    """Read responses of one kind, quarantine invalid documents and deduplicate by response id.

    An error object that identifies its request is kept as a response with a null result list,
    unless the same request also has a successful response.
    """
    schema = RESPONSE_SCHEMAS[kind]
    id_column, *value_columns = schema.names
    documents = materialize(read_responses(spark, path, schema))
    invalid_documents = documents.filter(col("fault").isNotNull()).select(
        "file", "fault", "document"
    )
    write_parquet(invalid_documents, lake.quarantine(f"{kind}_responses"))
    keyed_documents = documents.dropna(subset=[id_column, "fetched_at"])
    preferred_response = F.max(
        struct(col("fault").isNull().alias("answered"), *value_columns)
    ).alias("best")
    deduplicated = (
        keyed_documents.groupBy(id_column)
        .agg(preferred_response)
        .select(id_column, "best.*")
    )
    return materialize(deduplicated.drop("answered"))


def report_from_responses(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    lake: Lake,
    warehouse: Warehouse,
) -> None:
    """Ingest new responses from one directory per kind and overwrite the search term report.

    The report covers all responses ingested so far, so processed input files can be removed.
    """
    with scratch_scope(spark):
        responses = {
            kind: import_responses(spark, path, kind, lake)
            for kind, path in input_paths.items()
        }
        collection.ingest_search_videos(responses[SEARCHES], responses[VIDEOS], lake)
        collection.ingest_trending_videos(responses[TRENDING], lake)
        collection.ingest_posts(responses[POSTS], lake)
        video_searches, post_searches = (
            _update_search_log(responses[kind], kind, lake)
            for kind in (SEARCHES, POSTS)
        )
        raw_feeds = (
            read_json(spark, lake.raw(feed), RAW_SCHEMAS[feed]).filter(
                col("origin") == RESPONSE
            )
            for feed in (VIDEOS, TRENDING, POSTS)
        )
        warehouse.replace(
            TERM_REPORT,
            summarize_search_terms(video_searches.union(post_searches), *raw_feeds),
        )


def _update_search_log(responses: DataFrame, kind: str, lake: Lake) -> DataFrame:
    """Log new searches, since failed and empty ones produce no records, and return the full log."""
    id_column, *_, results_column = responses.columns
    search_log = AppendOnlyTable(responses.sparkSession, lake.cleaned(f"{kind}_log"))
    outcomes = responses.select(
        id_column, "search_term", col(results_column).isNull().alias("failed")
    )
    process_once(outcomes, id_column, lake, f"log-{kind}", search_log.append)
    return search_log.read().drop(id_column)
