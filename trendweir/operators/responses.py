"""Flatten stored API responses and collector files into individual records.

A record's `slot` is its 1-based position in the source array. Null elements produce no record but
still occupy a position. The response's other columns are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, posexplode_outer

from trendweir.functions.json_text import array_objects
from trendweir.functions.labels import HIDDEN_COUNTER, fill_null
from trendweir.functions.numbers import to_integer
from trendweir.functions.times import format_time
from trendweir.operators.joins import lookup_join

# Maps each counter column to its field name in the API response.
_STATISTICS_FIELDS = {
    "views": "viewCount",
    "likes": "likeCount",
    "comments": "commentCount",
}


def explode_items(df: DataFrame, items: Column, output_col: str = "item") -> DataFrame:
    """Explode an array into one row per non-null element, with its `slot`."""
    exploded = df.select("*", posexplode_outer(items).alias("slot", output_col))
    return exploded.filter(col(output_col).isNotNull()).withColumn(
        "slot", col("slot") + 1
    )


def explode_json_array(files: DataFrame, column: str) -> DataFrame:
    """Explode a JSON array string into one JSON string (`record`) per object.

    Anything but a single complete array yields no rows, even for records before a truncation.
    """
    return explode_items(files, array_objects(col(column)), "record").drop(column)


def extract_search_hits(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct `video_id` in its results, with its `first_slot`."""
    with_ids = searches.withColumn("items", col("items.id.videoId"))
    hits = explode_items(with_ids, col("items"), "video_id")
    first_hits = hits.filter(col("slot") == array_position("items", col("video_id")))
    return first_hits.drop("items").withColumnRenamed("slot", "first_slot")


def filter_details_by_hits(
    details: DataFrame, hits: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the detail records whose video was returned by the search in the same run.

    `extra_cols` lists columns to add from `hits`, which must have one row per search and video.
    """
    keys = ["run_id", "video_id"]
    return lookup_join(
        details,
        hits.select(*keys, *extra_cols),
        keys,
        "inner" if extra_cols else "left_semi",
    )


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Flatten responses into video records. Counters stay strings; hidden ones become 'N/A'."""
    fields = {
        "video_id": col("item.id"),
        "title": col("item.snippet.title"),
        "author": col("item.snippet.channelTitle"),
        **{
            name: fill_null(_statistic(name), HIDDEN_COUNTER)
            for name in _STATISTICS_FIELDS
        },
    }
    return _flatten(responses, "items", fields)


def flatten_trending(responses: DataFrame) -> DataFrame:
    """Flatten responses into trending records. Counters are numeric: 0 if hidden, null if invalid."""
    fields = {
        "video_id": col("item.id"),
        "title": col("item.snippet.title"),
        "category": col("item.snippet.categoryId"),
        **{
            name: to_integer(fill_null(_statistic(name), "0"))
            for name in _STATISTICS_FIELDS
        },
        "published_date": col("item.snippet.publishedAt"),
    }
    return _flatten(responses, "items", fields)


def flatten_posts(responses: DataFrame) -> DataFrame:
    """Flatten responses into post records with UTC time strings. Missing counters stay null."""
    fields = {
        "created_at": format_time(col("item.created_at")),
        "text": col("item.text"),
        "likes": col("item.public_metrics.like_count"),
        "retweets": col("item.public_metrics.retweet_count"),
    }
    return _flatten(responses, "data", fields)


def _statistic(counter: str) -> Column:
    return col("item.statistics")[_STATISTICS_FIELDS[counter]]


def _flatten(responses: DataFrame, column: str, fields: dict[str, Column]) -> DataFrame:
    return (
        explode_items(responses, col(column)).withColumns(fields).drop(column, "item")
    )
