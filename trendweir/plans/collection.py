"""Ingestion jobs: flatten stored API responses and write the records to the lake and a topic.

Each response becomes one lake batch, with its `response_id` as `batch_id` and its fetch time as
the landing time. Each response is processed once, so a job can be retried or run against a growing
table of responses. Without a broker, nothing is published.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trendweir.operators.responses import (
    filter_details_by_hits,
    flatten_posts,
    flatten_trending,
    flatten_videos,
    extract_search_hits,
)
from trendweir.operators.rows import rename_columns
from trendweir.plans.ledger import process_once
from trendweir.schemas import POST_RECORD, TRENDING_RECORD, VIDEO_RECORD
from trendweir.sources.lake import POSTS, RECORD_KEY, RESPONSE, TRENDING, VIDEOS, Lake
from trendweir.sources.scratch import cached
from trendweir.sources.topics import Broker, publish_records


def ingest_search_videos(
    searches: DataFrame, details: DataFrame, lake: Lake, broker: Broker | None = None
) -> None:
    """Ingest the details of the videos that each search returned.

    A search must be stored before the detail responses for its hits.
    """

    def flatten(responses: DataFrame) -> DataFrame:
        return filter_details_by_hits(
            flatten_videos(responses), extract_search_hits(searches), ["search_term"]
        )

    _ingest_responses(details, flatten, VIDEOS, VIDEO_RECORD, lake, broker)


def ingest_trending_videos(
    responses: DataFrame, lake: Lake, broker: Broker | None = None
) -> None:
    """Ingest the videos from stored trending chart responses."""
    _ingest_responses(
        responses, flatten_trending, TRENDING, TRENDING_RECORD, lake, broker
    )


def ingest_posts(
    responses: DataFrame, lake: Lake, broker: Broker | None = None
) -> None:
    """Ingest the posts from stored search responses."""
    _ingest_responses(responses, flatten_posts, POSTS, POST_RECORD, lake, broker)


def publish_feed(
    records: DataFrame, feed: str, payload: StructType, broker: Broker, batch: str
) -> None:
    """Publish lake records to their feed's topic, one message each, e.g. for a backfill.

    The message key consists of the `RECORD_KEY` columns present in `records`.
    """
    key_cols = [name for name in RECORD_KEY if name in records.columns]
    publish_records(
        records.select(*key_cols, *payload.names), broker, feed, batch, key_cols
    )


def _ingest_responses(
    responses: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    feed: str,
    payload: StructType,
    lake: Lake,
    broker: Broker | None,
) -> None:
    def process_batch(new_responses: DataFrame, batch: str) -> None:
        flattened = rename_columns(flatten(new_responses), {"response_id": "batch_id"})
        metadata_cols = {"origin": lit(RESPONSE), "landed_at": col("fetched_at")}
        with cached(flattened.withColumns(metadata_cols)) as records:
            lake.land(records, feed, batch)
            if broker:
                publish_feed(records, feed, payload, broker, batch)

    process_once(responses, "response_id", lake, f"collect-{feed}", process_batch)
