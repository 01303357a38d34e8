"""Price index by location, adjusted for differences in building age distribution.

The model is log(price per square metre) = location effect + age bucket effect, fitted by least
squares. There are many locations but only 25 age buckets. Eliminating the location fixed effects
from the normal equations leaves a 25x25 system that Spark builds in one aggregation, so the
solution is exact and needs no iteration.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    map_from_entries,
    struct,
    zeroifnull,
)

from trendweir.operators.records import (
    FIRST_YEAR,
    LAST_YEAR,
    LOCATION_KEYS,
    valid_construction_decade,
    filter_priced_listings,
)
from trendweir.operators.rows import filter_not_null
from trendweir.sources.scratch import materialize

# One bucket per decade, plus a final bucket for unknown years.
NUM_AGE_BUCKETS = (LAST_YEAR - FIRST_YEAR) // 10 + 2


def compute_price_index(listings: DataFrame) -> DataFrame:
    """Compute each location's raw and age-adjusted geometric mean price per square metre."""
    age_bucket = coalesce(
        ((valid_construction_decade() - FIRST_YEAR) / 10).cast("int"),
        lit(NUM_AGE_BUCKETS - 1),
    )
    location_age_stats = materialize(
        filter_not_null(filter_priced_listings(listings), LOCATION_KEYS)
        .groupBy(*LOCATION_KEYS, age_bucket.alias("age_class"))
        .agg(
            count("*").alias("listings"), F.sum(log("price_per_sqm")).alias("log_total")
        )
    )
    age_effect = lit(_solve_age_effects(location_age_stats).tolist())[col("age_class")]
    listing_count = F.sum("listings")
    log_total = F.sum("log_total")
    age_effect_total = F.sum(age_effect * col("listings"))
    return location_age_stats.groupBy(*LOCATION_KEYS).agg(
        listing_count.alias("listings"),
        exp(log_total / listing_count).alias("raw_price_per_sqm"),
        exp((log_total - age_effect_total) / listing_count).alias(
            "adjusted_price_per_sqm"
        ),
    )


def _solve_age_effects(location_age_stats: DataFrame) -> np.ndarray:
    counts = np.zeros(NUM_AGE_BUCKETS)
    residual_sums = np.zeros(NUM_AGE_BUCKETS)
    cooccurrence = np.zeros((NUM_AGE_BUCKETS, NUM_AGE_BUCKETS))
    for equation in _normal_equations(location_age_stats).collect():
        counts[equation.age_class] = equation.listings
        residual_sums[equation.age_class] = equation.excess
        cooccurrence[equation.age_class] = equation.company

    # The equations identify only differences between buckets connected through shared locations.
    # Add one constraint per connected component so its effects have a listing-weighted mean of 0.
    connected = np.linalg.matrix_power(
        (cooccurrence > 0) | np.eye(NUM_AGE_BUCKETS, dtype=bool), NUM_AGE_BUCKETS
    )
    weights = np.maximum(counts, 1)
    constraints = connected * weights / (connected @ weights)[:, None]
    normal_matrix = (np.diag(counts) - cooccurrence) / weights[:, None]
    return np.linalg.solve(normal_matrix + constraints, residual_sums / weights)


def _normal_equations(location_age_stats: DataFrame) -> DataFrame:
    """Aggregate the terms of the normal equations, one row per age bucket.

    Each row has the listing count, the sum of log price residuals from location means (`excess`),
    and the weighted co-occurrence with each age bucket across locations (`company`).
    """
    location_window = Window.partitionBy(*LOCATION_KEYS)
    listing_count = col("listings")
    counts_by_age = map_from_entries(
        collect_list(struct("age_class", "listings")).over(location_window)
    )
    with_shares = location_age_stats.withColumns(
        {
            "share": listing_count / F.sum(listing_count).over(location_window),
            "place_total": F.sum("log_total").over(location_window),
            "mix": counts_by_age,
        }
    )
    share = col("share")
    cooccurrence = [
        F.sum(share * zeroifnull(col("mix")[bucket]))
        for bucket in range(NUM_AGE_BUCKETS)
    ]
    return with_shares.groupBy("age_class").agg(
        F.sum(listing_count).alias("listings"),
        F.sum(col("log_total") - share * col("place_total")).alias("excess"),
        array(*cooccurrence).alias("company"),
    )
