"""Reports on property prices. Repeated adverts are not deduplicated."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    exp,
    log,
    var_pop,
    when,
)

from trendweir.functions.numbers import safe_divide
from trendweir.operators.aggregates import rollup_by_levels
from trendweir.operators.joins import lookup_join
from trendweir.operators.quantiles import compute_quantiles, value_counts, weighted_mean
from trendweir.operators.records import (
    LOCATION_KEYS,
    valid_construction_decade,
    filter_priced_listings,
    with_unit_prices,
)

# Size buckets and their boundaries in square metres. Upper bounds are inclusive.
SIZE_BUCKETS = ("small", "medium", "large", "very_large")
SIZE_BUCKET_BOUNDS = (0, 50, 100, 200, math.inf)

MIN_LISTINGS_FOR_FIT = 30


def rollup(listings: DataFrame) -> DataFrame:
    """Roll up listing counts and prices per square metre at location, country and global level."""
    is_priced = col("price_per_sqm").isNotNull()
    total_price, total_area = (
        F.sum(when(is_priced, col(name))) for name in ("price_in_usd", "area")
    )
    measures = {
        "listings": count("listing_id"),
        "adverts": count_distinct("url"),
        "priced_listings": count("price_per_sqm"),
        "avg_price_per_sqm": avg("price_per_sqm"),
        "pooled_price_per_sqm": safe_divide(total_price, total_area),
    }
    return rollup_by_levels(
        with_unit_prices(listings), {name: name for name in LOCATION_KEYS}, measures
    )


def compute_price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute exact quartiles and the interquartile mean of price per square metre by country."""
    price_frequencies = value_counts(
        filter_priced_listings(listings), ["country"], "price_per_sqm"
    )
    quartiles = compute_quantiles(
        price_frequencies, ["country"], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    quartiles = quartiles.withColumnRenamed("observations", "listings")
    is_within_iqr = col("value").between(col("q1"), col("q3"))
    iqr_prices = lookup_join(price_frequencies, quartiles, ["country"]).filter(
        is_within_iqr
    )
    return iqr_prices.groupBy(*quartiles.columns).agg(weighted_mean().alias("iqr_mean"))


def pivot_by_decade_and_size(listings: DataFrame) -> DataFrame:
    """Pivot mean price per square metre by size bucket for each country and construction decade."""
    area = col("area")
    mean_exprs = [
        avg(when((area > low) & (area <= high), col("price_per_sqm"))).alias(
            f"price_{name}"
        )
        for name, (low, high) in zip(
            SIZE_BUCKETS, pairwise(SIZE_BUCKET_BOUNDS), strict=True
        )
    ]
    grouped = filter_priced_listings(listings).groupBy(
        "country", valid_construction_decade().alias("decade")
    )
    return grouped.agg(count("*").alias("listings"), *mean_exprs)


def fit_area_elasticity(listings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log price on log area for each country.

    An elasticity of 1 means that price per square metre does not depend on size. Countries with
    too few listings, or with no variance in area or price, are excluded.
    """
    log_price = log("price_in_usd")
    log_area = log("area")
    has_variance = (F.min("area") < F.max("area")) & (
        F.min("price_in_usd") < F.max("price_in_usd")
    )
    country_stats = (
        filter_priced_listings(listings)
        .groupBy("country")
        .agg(
            count("*").alias("listings"),
            has_variance.alias("varies"),
            avg(log_area).alias("mean_x"),
            avg(log_price).alias("mean_y"),
            var_pop(log_area).alias("variance_x"),
            var_pop(log_price).alias("variance_y"),
            covar_pop(log_area, log_price).alias("covariance"),
        )
    )
    slope = safe_divide(col("covariance"), col("variance_x"))
    return country_stats.filter(
        col("varies") & (col("listings") >= MIN_LISTINGS_FOR_FIT)
    ).select(
        "country",
        "listings",
        slope.alias("elasticity"),
        exp(col("mean_y") + slope * (math.log(100) - col("mean_x"))).alias(
            "price_at_100"
        ),
        (slope * safe_divide(col("covariance"), col("variance_y"))).alias("r_squared"),
    )
