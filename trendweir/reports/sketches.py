"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from trendweir.functions.times import utc_day, week_start
from trendweir.operators.aggregates import rollup_by_levels
from trendweir.operators.rows import filter_not_null
from trendweir.plans.feeds import label_categories
from trendweir.schemas import DATE, LONG, struct
from trendweir.sources.files import read_parquet, overwrite_partitions

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size takes about 400 KB and has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_000

_SKETCH_SCHEMA = struct(
    fetch_day=DATE, records=LONG, videos=BinaryType(), authors=BinaryType()
)


def write_daily_sketches(videos: DataFrame, path: str) -> None:
    """Write daily HyperLogLog sketches of video IDs and authors.

    The input must contain complete days, as their partitions are overwritten. Other days are kept.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, REGISTER_BITS)

    daily_sketches = videos.groupBy(utc_day(col("fetched_at")).alias("fetch_day")).agg(
        count("*").alias("records"),
        build_hll_sketch("video_id").alias("videos"),
        build_hll_sketch("author").alias("authors"),
    )
    overwrite_partitions(daily_sketches, path, ["fetch_day"])


def estimate_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct videos and authors per day, per week and overall from stored sketches."""
    daily_sketches = read_parquet(spark, path, _SKETCH_SCHEMA)
    with_week = daily_sketches.withColumn("week", week_start(col("fetch_day")))
    measures = {
        "records": zeroifnull(F.sum("records")),
        "approx_videos": hll_sketch_estimate(hll_union_agg("videos")),
        "approx_authors": hll_sketch_estimate(hll_union_agg("authors")),
    }
    rollup = rollup_by_levels(with_week, {"week": "week", "day": "fetch_day"}, measures)
    return rollup.select(
        "grain", coalesce("fetch_day", "week").alias("period_start"), *measures
    )


def estimate_view_quantiles(trending: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 views per category across all trending records."""
    percentiles = (50, 90, 99)
    sketch = kll_sketch_agg_bigint("views", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    labelled = label_categories(filter_not_null(trending, ["category", "views"]))
    return labelled.groupBy("category").agg(
        count("*").alias("records"),
        *(estimates[index].alias(f"p{p}_views") for index, p in enumerate(percentiles)),
        F.max("views").alias("max_views"),
    )
