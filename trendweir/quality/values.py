"""Data quality checks for invalid values that the load jobs do not reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    struct,
    timestamp_micros,
    translate,
    trim,
    unix_micros,
    when,
)

from trendweir.functions.labels import CATEGORY_LABELS
from trendweir.functions.numbers import first_number
from trendweir.functions.text import first_match
from trendweir.operators.aggregates import top_n_per_group
from trendweir.operators.folds import max_fold
from trendweir.operators.records import get_view_snapshots
from trendweir.operators.rows import filter_not_null
from trendweir.plans.listings import MIN_AREA

SQUARE_METRES_PER_SQUARE_FOOT = 0.09290304

# Digits with optional thousands separators (space or no-break space) and decimals ('.' or ',').
_NUMBER_PATTERN = r"[0-9]++(?:[ \xA0][0-9]{3}(?![0-9]))*+(?:[.,][0-9]++)?"


def find_unknown_categories(trending: DataFrame) -> DataFrame:
    """Find unmapped category ids and count their videos that have a known id in another record."""
    is_known = col("category").isin(list(CATEGORY_LABELS))
    recoverable = trending.filter(is_known).select(
        "video_id", lit(True).alias("recoverable")
    )
    unknown_counts = (
        trending.filter(~is_known)
        .groupBy(col("category").alias("category_id"), "video_id")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return (
        unknown_counts.join(recoverable.distinct(), "video_id", "left")
        .groupBy("category_id")
        .agg(
            F.sum("records").alias("records"),
            count("video_id").alias("videos"),
            count("recoverable").alias("recoverable_videos"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )


def find_view_count_decreases(videos: DataFrame) -> DataFrame:
    """Find snapshots in which a video's cumulative view count is below its previous maximum."""
    # Negate the timestamp so that ties on views resolve to the earliest snapshot.
    peak_key = struct("views", (-unix_micros("fetched_at")).alias("earliness"))
    snapshots = get_view_snapshots(videos, before={"peak": max_fold(peak_key)})
    return snapshots.filter(col("views") < col("peak.views")).select(
        "video_id",
        "fetched_at",
        "views",
        col("peak.views").alias("earlier_peak"),
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        (col("peak.views") - col("views")).alias("shortfall"),
    )


def parse_area_sqm(text: Column) -> Column:
    """Parse an area into square metres, handling thousands separators, decimals and units."""
    number_text = translate(
        first_match(text, _NUMBER_PATTERN, group=0), ", \N{NO-BREAK SPACE}", "."
    )
    unit_factor = when(text.rlike("(?i)ft"), SQUARE_METRES_PER_SQUARE_FOOT).otherwise(
        1.0
    )
    return number_text.try_cast("double") * unit_factor


def find_misparsed_areas(listings: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Find areas that `first_number` misparses, flagging errors that cross `min_area`."""
    area_text = col("apartment_total_area")
    # Most values have no separator or square-foot unit, so filter them out before parsing.
    areas = listings.filter(area_text.rlike(r"[0-9][ \xA0.,][0-9]|(?i)ft")).select(
        "listing_id",
        area_text.alias("area_text"),
        first_number(area_text).alias("simple_area"),
        parse_area_sqm(area_text).alias("full_area"),
    )
    simple_area = col("simple_area")
    full_area = col("full_area")
    crosses_threshold = (simple_area > min_area) != (full_area > min_area)
    return areas.filter(simple_area != full_area).withColumn(
        "changes_side", crosses_threshold
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find case and whitespace variants, pairing each with its most frequent spelling.

    The jobs compare strings exactly, so each variant splits a group in the warehouse.
    """
    normalized = lower(trim(regexp_replace("spelling", r"\s+", " ")))
    by_spelling = filter_not_null(df, [column]).groupBy(col(column).alias("spelling"))
    spellings = by_spelling.agg(count("*").alias("records")).withColumn(
        "plain", normalized
    )
    most_frequent = top_n_per_group(
        spellings, ["plain"], [desc("records"), asc("spelling")], 1, "rank"
    )
    canonical = most_frequent.select(
        "plain",
        col("spelling").alias("usual_spelling"),
        col("records").alias("usual_records"),
    )
    return (
        spellings.join(canonical, "plain")
        .filter("spelling != usual_spelling")
        .drop("plain")
    )
