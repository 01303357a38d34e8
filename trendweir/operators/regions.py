"""Medians per location, per country and overall, so that sparse locations have a fallback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from trendweir.operators.joins import lookup_join
from trendweir.operators.quantiles import compute_quantiles, value_counts
from trendweir.operators.records import LOCATION_KEYS
from trendweir.operators.rows import filter_not_null
from trendweir.sources.scratch import materialize


def compute_regional_medians(
    df: DataFrame, column: str, overall: bool = True
) -> DataFrame:
    """Compute a column's exact `median` and `observations` per `level`: location, country, all."""
    country = col("country")
    location = col("location")
    null_string = lit(None).cast("string")
    regions = [
        when(
            country.isNotNull() & location.isNotNull(),
            _region_key("location", country, location),
        ),
        when(country.isNotNull(), _region_key("country", country, null_string)),
    ]
    if overall:
        regions.append(_region_key("all", null_string, null_string))
    keys = ["level", *LOCATION_KEYS]
    values = filter_not_null(df.select(column, inline(array(*regions))), ["level"])
    return materialize(
        compute_quantiles(value_counts(values, keys, column), keys, {"median": 0.5})
    )


def with_regional_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Add the structs `in_location`, `in_country` and `in_all`, each null if no median matches."""

    def select_level(level: str, *keys: str) -> DataFrame:
        stats = struct("level", "median", "observations").alias(f"in_{level}")
        return medians.filter(col("level") == level).select(*keys, stats)

    with_location = lookup_join(
        df, select_level("location", *LOCATION_KEYS), LOCATION_KEYS
    )
    with_country = lookup_join(
        with_location, select_level("country", "country"), ["country"]
    )
    return with_country.withColumn("in_all", select_level("all").scalar())


def _region_key(level: str, country: Column, location: Column) -> Column:
    return struct(
        lit(level).alias("level"), country.alias("country"), location.alias("location")
    )
