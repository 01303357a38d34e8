"""Shared parsing and cleaning logic, so that all jobs interpret the raw data consistently."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when, zeroifnull
from pyspark.sql.types import StructType

from trendweir.functions.json_text import parse_message, payload_text
from trendweir.functions.numbers import (
    first_number,
    is_positive_finite,
    to_whole,
    unit_price,
    valid_count,
)
from trendweir.operators.folds import Fold
from trendweir.operators.rows import expand_struct, filter_not_null
from trendweir.operators.windows import Series, apply_over_time
from trendweir.schemas import COUNTERS

# Construction years outside this range are typos or placeholders.
FIRST_YEAR, LAST_YEAR = 1800, 2030

# The same location name can occur in several countries.
LOCATION_KEYS = ("country", "location")


def parse_messages(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add each message's payload fields as string columns. All are null if it is malformed."""
    parsed = parse_message(payload_text(col("value")), payload_schema)
    return expand_struct(messages.withColumn("payload", parsed), "payload")


def parse_counters(records: DataFrame) -> DataFrame:
    """Parse views, likes and comments as numbers. Anything but a plain count becomes null."""
    return records.withColumns({name: valid_count(col(name)) for name in COUNTERS})


def get_view_snapshots(videos: DataFrame, **folds: Mapping[str, Fold]) -> DataFrame:
    """Return one row per video and fetch time, with the maximum valid `views` at that time.

    The `before` and `after` folds add aggregates over the video's earlier and later snapshots.
    """

    def build_snapshots(df: DataFrame, series: Series) -> DataFrame:
        snapshots = df.groupBy("video_id", "fetched_at").agg(
            F.max("views").alias("views")
        )
        return series.running(snapshots, **folds)

    valid_videos = filter_not_null(parse_counters(videos), ["video_id", "views"])
    return apply_over_time(valid_videos, ["video_id"], "fetched_at", build_snapshots)


def deduplicate_posts(
    responses: DataFrame, within: Sequence[str] = (), containing: str = ""
) -> DataFrame:
    """Deduplicate posts, globally or per `within` group, keeping the maximum of each counter.

    Posts have no id, so creation time and text form the deduplication key. A counter that is
    always null becomes 0. Posts whose text lacks `containing` are filtered out before the shuffle.
    """
    posts = filter_not_null(
        responses.select(*within, inline("data")), ["created_at", "text"]
    )
    matching_posts = posts.filter(col("text").contains(containing))
    return matching_posts.groupBy(*within, "created_at", "text").agg(
        zeroifnull(F.max("public_metrics.like_count")).alias("likes"),
        zeroifnull(F.max("public_metrics.retweet_count")).alias("retweets"),
    )


def with_unit_prices(listings: DataFrame) -> DataFrame:
    """Add `area`, and `price_per_sqm` where both area and price are positive and finite."""
    area, price = col("area"), col("price_in_usd")
    is_valid = is_positive_finite(area) & is_positive_finite(price)
    # Expand the area from a struct so that it is parsed once, not again in every filter on it.
    area_struct = struct(first_number(col("apartment_total_area")).alias("area"))
    with_area = expand_struct(listings.withColumn("measured", area_struct), "measured")
    return with_area.withColumn(
        "price_per_sqm", when(is_valid, unit_price(price, area))
    )


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Keep the listings with a valid area and price, adding `area` and `price_per_sqm`."""
    with_price = listings.filter(is_positive_finite(col("price_in_usd")))
    return filter_not_null(with_unit_prices(with_price), ["price_per_sqm"])


def valid_construction_year() -> Column:
    """Return a listing's construction year if it is in the valid range, otherwise null."""
    year = to_whole(col("building_construction_year"))
    return when(year.between(FIRST_YEAR, LAST_YEAR), year)


def valid_construction_decade() -> Column:
    """Return `valid_construction_year` rounded down to the start of its decade."""
    return valid_construction_year() - valid_construction_year() % 10
