"""K-means segmentation of property listings by area and price per square metre."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
)

from trendweir.operators.records import filter_priced_listings
from trendweir.sources.files import write_parquet
from trendweir.sources.scratch import materialize

NUM_SEGMENTS = 6

# K-means can converge to a poor local optimum. Retry with a new seed if a cluster is empty or
# more than this fraction of the variance is unexplained.
ACCEPTANCE_THRESHOLD = 0.35
MAX_INITIALIZATIONS = 5

# K-means scans its input many times, so it is first fitted on listings binned into a grid with
# this many cells per standard deviation. Only the final iterations run on the full dataset.
GRID_CELLS = 100

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

_FEATURE_COLUMNS = ("area", "price_per_sqm")


def segment_listings(
    listings: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a `segment` to each priced listing, and save each segment's centroid and size."""
    priced_df = materialize(
        filter_priced_listings(listings).select("listing_id", *_FEATURE_COLUMNS)
    )
    if features := _standardize_features(priced_df):
        cell = array(
            *(rint(feature * GRID_CELLS) / GRID_CELLS for feature in features)
        ).alias("cell")
        grid = (
            priced_df.groupBy(cell)
            .count()
            .withColumn("features", array_to_vector(col("cell")))
        )
        model = _fit_best_kmeans(
            materialize(grid), num_segments, variance=priced_df.count() * len(features)
        )
        assigned = _run_kmeans(
            priced_df,
            features,
            [centroid.tolist() for centroid in model.clusterCenters()],
        )
    else:
        assigned = priced_df.withColumn("segment", lit(0))

    centroids = assigned.groupBy("segment").agg(
        count("*").alias("listings"),
        *(exp(avg(log(name))).alias(name) for name in _FEATURE_COLUMNS),
    )
    write_parquet(centroids, f"{model_path}/segments")
    return assigned


def _standardize_features(df: DataFrame) -> list[Column]:
    """Return the log of each non-constant feature, scaled to zero mean and unit variance."""
    moments = [
        struct(avg(log(name)), stddev_pop(log(name))) for name in _FEATURE_COLUMNS
    ]
    return [
        (log(name) - mean) / stddev
        for name, (mean, stddev) in zip(
            _FEATURE_COLUMNS, df.agg(*moments).first(), strict=True
        )
        if stddev
    ]


def _run_kmeans(
    df: DataFrame, features: list[Column], centroids: list[list[float]]
) -> DataFrame:
    """Iterate k-means over all rows until the centroids converge, and add a `segment` column."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coord) ** 2
            for feature, coord in zip(features, centroid, strict=True)
        )

    while True:
        distances = [
            struct(
                squared_distance(centroid).alias("square"), lit(index).alias("segment")
            )
            for index, centroid in enumerate(centroids)
        ]
        assigned = df.withColumn("segment", array_min(array(*distances))["segment"])
        means = dict(
            assigned.groupBy("segment").agg(array(*map(avg, features))).collect()
        )
        new_centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, centroids, new_centroids)) <= TOLERANCE:
            return assigned
        centroids = new_centroids


def _fit_best_kmeans(
    grid: DataFrame, num_segments: int, variance: float
) -> KMeansModel:
    def get_empty_count_and_cost(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    kmeans = KMeans(k=num_segments, maxIter=100, tol=TOLERANCE, weightCol="count")
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(kmeans.setSeed(seed).fit(grid))
        if get_empty_count_and_cost(models[-1]) <= (0, ACCEPTANCE_THRESHOLD * variance):
            break
    return min(models, key=get_empty_count_and_cost)
