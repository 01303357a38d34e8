"""Builders for small synthetic archives whose expected results can be computed by hand."""

import json
from datetime import date, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.awkward import write_archive
from tests.support import START, timestamp_at
from trendweir.catalog import QUERIES

_ids = count(1)


def answer(
    spark: SparkSession, folder: Path, query: str, **tables: list[dict]
) -> DataFrame:
    """Run the named query against an archive containing only the given rows."""
    return QUERIES[query](spark, str(write_archive(folder, tables)))


def day(offset_days: int) -> date:
    """Return the date `offset_days` after the test start date, which is a Monday."""
    return START.date() + timedelta(days=offset_days)


def make_fetch_record(video_id: str | None, hours: float = 0, **fields: object) -> dict:
    """Build a video or trending record with a unique, monotonically increasing batch ID."""
    metadata = {
        "batch_id": next(_ids),
        "slot": 1,
        "fetched_at": timestamp_at(hours),
        "landed_at": timestamp_at(hours),
    }
    return metadata | {"chart_id": 1, "video_id": video_id} | fields


def make_chart_polls(*rankings: str) -> list[dict]:
    """Build successive polls of one chart from strings of one-letter video IDs in rank order."""
    return [
        make_fetch_record(video_id, 12 * poll_index, slot=slot)
        for poll_index, ranking in enumerate(rankings)
        for slot, video_id in enumerate(ranking, start=1)
    ]


def message(payload: object, hours: float = 0) -> dict:
    value = json.dumps(payload).encode()
    return {
        "message_id": next(_ids),
        "topic_partition": 0,
        "sent_at": timestamp_at(hours),
        "value": value,
    }


def search(run_id: int, term: str, video_ids: str, hours: float = 0) -> dict:
    """Build a search response with one video per letter. A dash produces a null element."""
    items = [
        None if video_id == "-" else {"id": {"videoId": video_id}}
        for video_id in video_ids
    ]
    return {
        "run_id": run_id,
        "fetched_at": timestamp_at(hours),
        "search_term": term,
        "items": items,
    }


def make_details_response(run_id: int, **authors: str | None) -> dict:
    items = [
        {"id": video_id, "snippet": {"channelTitle": name}}
        for video_id, name in authors.items()
    ]
    return {
        "response_id": next(_ids),
        "run_id": run_id,
        "fetched_at": timestamp_at(),
        "items": items,
    }


def post(text: str, hours: float = 0, term: str = "t", **metrics: int) -> dict:
    """Build a response containing a single post."""
    data = [
        {"created_at": timestamp_at(hours), "text": text, "public_metrics": metrics}
    ]
    return {
        "response_id": next(_ids),
        "fetched_at": timestamp_at(),
        "search_term": term,
        "data": data,
    }


def listing(
    id_: int,
    area: object = 1,
    price: float | None = None,
    year: float | None = None,
    **fields,
) -> dict:
    return {
        "listing_id": id_,
        "scraped_at": timestamp_at(),
        "country": "A",
        "apartment_total_area": f"{area} m²",
        "price_in_usd": price,
        "building_construction_year": year,
    } | fields
