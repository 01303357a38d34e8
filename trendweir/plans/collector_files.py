"""Jobs that process collector output files, given as rows of file_id, feed, landed_at and body.

A file is valid if its body is one complete JSON array. Any other file is quarantined in full,
because records recovered from a truncated file would be indistinguishable from a full response.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from trendweir.functions.json_text import array_objects, parse_record, payload_text
from trendweir.functions.times import parse_time
from trendweir.operators.responses import explode_items
from trendweir.operators.rows import expand_struct
from trendweir.plans.feeds import clean_videos
from trendweir.plans.ledger import process_once
from trendweir.schemas import POST_RECORD, TEXT, TRENDING_RECORD, VIDEO_RECORD
from trendweir.sources.files import overwrite_files, write_parquet
from trendweir.sources.lake import FILE, POSTS, RECORD_KEY, TRENDING, VIDEOS, Lake
from trendweir.sources.scratch import cached
from trendweir.sources.tables import AppendOnlyTable
from trendweir.sources.topics import MESSAGE_COLUMNS, Broker
from trendweir.sources.warehouse import Warehouse

POSTS_TABLE = "posts"
INVALID_POSTS = "post_records"
UNROUTED_FILES = "unrouted_files"


def read_collector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a drop folder laid out as FEED/NAME.json. A file's path serves as its `file_id`."""
    return spark.read.load(f"{path}/*/*.json", format="binaryFile").select(
        col("path").alias("file_id"),
        element_at(split("path", "/"), -2).alias("feed"),
        col("modificationTime").alias("landed_at"),
        payload_text(col("content")).alias("body"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Add `records`, a valid file's objects as JSON strings. Only invalid files keep their body."""
    parsed = files.withColumn("records", array_objects(col("body")))
    return parsed.withColumn("body", when(col("records").isNull(), col("body")))


def filter_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the invalid files from the output of `parse_files`."""
    return parsed.filter(col("records").isNull()).drop("records")


def extract_file_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Explode the records from `parse_files` and apply `schema`, keeping file_id and slot."""
    records = explode_items(parsed, col("records"), "record")
    typed = records.select(
        "file_id", "slot", parse_record(col("record"), schema).alias("record")
    )
    return expand_struct(typed, "record")


def route_files(
    files: DataFrame,
    lake: Lake,
    broker: Broker | None,
    feeds: Sequence[str] | None = None,
) -> None:
    """Land the records of each new valid file in its feed's raw zone, and publish them.

    Each file becomes one lake batch, with its `file_id` (hashed if it is a path) as `batch_id`.
    If `feeds` is given, files from any other feed are quarantined along with the invalid ones.
    """
    quarantine_table = AppendOnlyTable(
        files.sparkSession, lake.quarantine(UNROUTED_FILES)
    )
    is_path = files.schema["file_id"].dataType == TEXT
    batch_id = xxhash64("file_id") if is_path else col("file_id")
    is_expected = lit(True) if feeds is None else col("feed").isin(*feeds)

    def process_batch(new_files: DataFrame, batch: str) -> None:
        with cached(parse_files(new_files.filter(is_expected))) as parsed:
            records = explode_items(parsed, col("records"), "record").select(
                "feed",
                "record",
                lit(FILE).alias("origin"),
                batch_id.alias("batch_id"),
                "slot",
                col("landed_at").alias("fetched_at"),
                "landed_at",
                lit(None).cast("long").alias("run_id"),
                lit(None).cast("string").alias("search_term"),
            )
            lake.land_json(records, batch)
            if broker:
                key = to_json(struct(*RECORD_KEY))
                broker.publish(
                    records.select("feed", key, "record").toDF(*MESSAGE_COLUMNS), batch
                )
            quarantine_table.append(
                filter_invalid_files(parsed).unionByName(
                    new_files.filter(~is_expected)
                ),
                batch,
            )

    process_once(files, "file_id", lake, "route", process_batch)


def clean_video_output(files: DataFrame, lake: Lake) -> None:
    """Overwrite the cleaned video zone from the video collector's files."""
    with _open_feed_records(files, VIDEOS, VIDEO_RECORD, lake) as records:
        write_parquet(clean_videos(records), lake.cleaned(VIDEOS))


def convert_trending_output(
    files: DataFrame, lake: Lake, file_format: str = "parquet"
) -> None:
    """Convert the trending collector's files to typed records, including incomplete records."""
    with _open_feed_records(files, TRENDING, TRENDING_RECORD, lake) as records:
        overwrite_files(records, lake.converted(TRENDING), file_format)


def load_post_output(files: DataFrame, lake: Lake, warehouse: Warehouse) -> None:
    """Overwrite the posts table with deduplicated posts, keeping the maximum of each counter.

    Records with null text or without a valid creation time are quarantined.
    """
    created_at = parse_time(col("created_at"))
    is_valid = created_at.isNotNull() & col("text").isNotNull()
    with _open_feed_records(files, POSTS, POST_RECORD, lake) as records:
        write_parquet(records.filter(~is_valid), lake.quarantine(INVALID_POSTS))
        grouped = records.filter(is_valid).groupBy(
            created_at.alias("created_at"), "text"
        )
        posts = grouped.agg(
            F.max("likes").alias("likes"),
            F.max("retweets").alias("retweets"),
            count("*").alias("copies"),
        )
        warehouse.replace(POSTS_TABLE, posts)


@contextmanager
def _open_feed_records(
    files: DataFrame, feed: str, schema: StructType, lake: Lake
) -> Iterator[DataFrame]:
    """Parse a feed's files once, quarantine the invalid ones and yield the records of the rest."""
    with cached(parse_files(files.filter(col("feed") == feed))) as parsed:
        write_parquet(filter_invalid_files(parsed), lake.quarantine(f"{feed}_files"))
        yield extract_file_records(parsed, schema)
