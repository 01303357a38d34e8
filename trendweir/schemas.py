"""Explicit schemas for all job inputs, to avoid the cost of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_struct(*names: str) -> StructType:
    """Build a struct of string fields, ignoring duplicate names."""
    return struct(**dict.fromkeys(names, TEXT))


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into a single struct."""
    return StructType([field for schema in schemas for field in schema])


# Flat records, as emitted by the collectors.
VIDEO_RECORD = string_struct(
    "video_id", "title", "author", "views", "likes", "comments"
)
TRENDING_RECORD = struct(
    video_id=TEXT,
    title=TEXT,
    category=TEXT,
    views=LONG,
    likes=LONG,
    comments=LONG,
    published_date=TEXT,
)
POST_RECORD = struct(created_at=TEXT, text=TEXT, likes=LONG, retweets=LONG)

COUNTERS = ("views", "likes", "comments")

# Ingestion metadata for lake records. Rows with the same batch_id and slot are duplicates.
ORIGIN = struct(batch_id=LONG, slot=INT, fetched_at=TIME, landed_at=TIME)

# Sort keys that order lake records from oldest to newest. Only duplicates can tie.
FETCH_ORDER = ("fetched_at", "batch_id", "slot")

VIDEOS_RAW = merge_schemas(ORIGIN, VIDEO_RECORD)
TRENDING_RAW = merge_schemas(ORIGIN, struct(chart_id=LONG), TRENDING_RECORD)
POSTS_RAW = merge_schemas(ORIGIN, POST_RECORD)

# Lineage of a landed record: whether its batch_id refers to a collector file or an API response,
# and which search produced it.
PROVENANCE = struct(origin=TEXT, run_id=LONG, search_term=TEXT)

# A topic message and its two payload types. Producers send numbers and strings interchangeably,
# so every payload field is read as a string and cast afterwards.
MESSAGE = struct(message_id=LONG, topic_partition=INT, sent_at=TIME, value=BinaryType())
VIDEO_PAYLOAD = string_struct(*VIDEO_RECORD.names)
TRENDING_PAYLOAD = string_struct(*TRENDING_RECORD.names)

# Stored API responses, pruned to the fields that the jobs use.
_VIDEO_ITEMS = ArrayType(
    struct(
        id=TEXT,
        snippet=string_struct("title", "channelTitle", "categoryId", "publishedAt"),
        statistics=string_struct("viewCount", "likeCount", "commentCount"),
    )
)
_SEARCH_ITEMS = ArrayType(struct(id=string_struct("videoId")))
_POST_ITEMS = ArrayType(
    struct(
        created_at=TIME,
        text=TEXT,
        public_metrics=struct(like_count=LONG, retweet_count=LONG),
    )
)
SEARCH_RESPONSES = struct(
    run_id=LONG, fetched_at=TIME, search_term=TEXT, items=_SEARCH_ITEMS
)
VIDEO_RESPONSES = struct(
    response_id=LONG, run_id=LONG, fetched_at=TIME, items=_VIDEO_ITEMS
)
TRENDING_RESPONSES = struct(
    response_id=LONG, chart_id=LONG, fetched_at=TIME, items=_VIDEO_ITEMS
)
POST_RESPONSES = struct(
    response_id=LONG, fetched_at=TIME, search_term=TEXT, data=_POST_ITEMS
)
POST_RATINGS = struct(rating_id=LONG, text=TEXT, tone=TEXT)

COLLECTOR_FILES = struct(file_id=LONG, feed=TEXT, landed_at=TIME, body=TEXT)

LISTINGS_RAW = struct(
    listing_id=LONG,
    scraped_at=TIME,
    url=TEXT,
    image=TEXT,
    title=TEXT,
    country=TEXT,
    location=TEXT,
    apartment_rooms=INT,
    apartment_total_area=TEXT,
    price_in_usd=DOUBLE,
    building_construction_year=DOUBLE,
)
LISTING_LINES = struct(line_id=LONG, csv_line=TEXT)

# Sort keys that order a listing's records from oldest to newest.
SCRAPE_ORDER = ("scraped_at", "listing_id")
