"""Estimate listing prices from location, area, room count and building age.

The model has two parts. A lookup table holds the median log price per square metre of each
location; it grows with the number of locations, so it is kept as a DataFrame. A small linear
regression on area, rooms and age then predicts the residual from the location's price level.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from trendweir.functions.numbers import clamp, is_positive_finite
from trendweir.models.evaluation import is_holdout, save_metrics
from trendweir.operators.records import (
    LOCATION_KEYS,
    valid_construction_year,
    with_unit_prices,
)
from trendweir.operators.regions import compute_regional_medians, with_regional_medians
from trendweir.operators.rows import filter_not_null
from trendweir.sources.files import read_parquet, write_parquet
from trendweir.sources.scratch import materialize

# A region's median has weight n / (n + SHRINKAGE); the remainder goes to its parent region.
SHRINKAGE = 1.0

# Log residuals from the location's price level are clipped to this to limit outlier influence.
MAX_DEVIATION = math.log(4)

# Prevents overflow and underflow when exponentiating a predicted log price.
_MAX_LOG_PRICE = 700


@dataclass(frozen=True)
class PriceModel:
    """Regional price levels and a per-listing adjustment (intercept and feature coefficients)."""

    levels: DataFrame
    adjustment: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on rows from `prepare_listing_features` that have a price."""
        log_prices = train_df.withColumn("log_price", log("price_per_sqm"))
        levels = compute_regional_medians(log_prices, "log_price")
        label = clamp(col("log_price") - col("level"), -MAX_DEVIATION, MAX_DEVIATION)
        features = array_to_vector(array(*_feature_columns())).alias("features")
        residuals = materialize(
            _with_price_level(log_prices, levels).select(label.alias("label"), features)
        )
        if residuals.isEmpty():
            return cls(levels, [0.0] * (1 + len(_feature_columns())))
        lr_model = LinearRegression(solver="normal", regParam=1e-3).fit(residuals)
        return cls(
            levels, [lr_model.intercept, *lr_model.coefficients.toArray().tolist()]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        adjustment = read_parquet(spark, f"{path}/adjustment").first()[0]
        return cls(read_parquet(spark, f"{path}/levels"), adjustment)

    def save(self, path: str) -> None:
        """Write the model to a directory."""
        write_parquet(self.levels, f"{path}/levels")
        single_row = self.levels.sparkSession.range(1, numPartitions=1)
        write_parquet(
            single_row.select(lit(self.adjustment).alias("adjustment")),
            f"{path}/adjustment",
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price`, and `baseline_price` from the global median per square metre."""
        intercept, *coefs = self.adjustment
        adjustment = (
            sum(
                feature * coef
                for feature, coef in zip(_feature_columns(), coefs, strict=True)
            )
            + intercept
        )
        adjusted = _with_price_level(listings, self.levels).withColumn(
            "level", col("level") + adjustment
        )

        def to_price(level: Column) -> Column:
            return exp(clamp(level + log("area"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE))

        return adjusted.select(
            *listings.columns,
            to_price(col("level")).alias("predicted_price"),
            to_price(zeroifnull("in_all.median")).alias("baseline_price"),
        )


def prepare_listing_features(listings: DataFrame) -> DataFrame:
    """Filter to listings with a positive, finite area and select the model's input columns."""
    valid_listings = with_unit_prices(listings).filter(is_positive_finite(col("area")))
    return valid_listings.select(
        "listing_id",
        *LOCATION_KEYS,
        "area",
        "apartment_rooms",
        valid_construction_year().alias("year"),
        "price_in_usd",
        "price_per_sqm",
        xxhash64(coalesce("url", col("listing_id").cast("string"))).alias("advert"),
    )


def estimate_prices(listings: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, score listings with the saved copy, and report holdout error."""
    features = materialize(prepare_listing_features(listings))
    features = features.withColumn("held_out", is_holdout(features, col("advert")))
    PriceModel.fit(
        filter_not_null(features, ["price_per_sqm"]).filter("NOT held_out")
    ).save(model_path)
    predictions = PriceModel.load(listings.sparkSession, model_path).predict(features)
    save_metrics(_median_errors(predictions), model_path)
    return predictions.select(
        "listing_id", "price_in_usd", "held_out", "predicted_price"
    )


def _with_price_level(df: DataFrame, levels: DataFrame) -> DataFrame:
    level = zeroifnull("in_all.median")
    for region in (col("in_country"), col("in_location")):
        weight = region["observations"] / (region["observations"] + SHRINKAGE)
        level = coalesce(weight * region["median"] + (1 - weight) * level, level)
    return with_regional_medians(df, levels).withColumn("level", level)


def _feature_columns() -> list[Column]:
    log_rooms = log(clamp(col("apartment_rooms"), 1, 20))
    scaled_year = (col("year") - 2000) / 50
    features = [
        log(clamp(col("area"), 10, 2000)),
        log_rooms,
        log_rooms.isNull(),
        scaled_year,
        scaled_year * scaled_year,
        scaled_year.isNull(),
    ]
    return [zeroifnull(feature.cast("double")) for feature in features]


def _median_errors(predictions: DataFrame) -> DataFrame:
    holdout_df = filter_not_null(predictions, ["price_per_sqm"]).filter("held_out")

    def median_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(log(prediction_col) - log("price_in_usd")), 0.5)

    return holdout_df.agg(
        count("*").alias("held_out_listings"),
        median_error("predicted_price").alias("median_log_error"),
        median_error("baseline_price").alias("baseline_median_log_error"),
    )
