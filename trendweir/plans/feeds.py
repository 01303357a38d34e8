"""Video and trending ETL jobs: clean the raw zone, transform it and load the warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trendweir.functions.labels import category_label
from trendweir.functions.numbers import to_number
from trendweir.operators.aggregates import aggregate_by_group
from trendweir.operators.rows import drop_incomplete, select_columns
from trendweir.schemas import COUNTERS, TRENDING_RECORD, VIDEO_RECORD
from trendweir.sources.files import read_json, read_parquet, write_parquet
from trendweir.sources.lake import TRENDING, VIDEOS, Lake
from trendweir.sources.warehouse import Warehouse

STAGES = ("clean", "transform", "load")


def clean_videos(raw: DataFrame) -> DataFrame:
    """Drop the id column and any incomplete video records. Duplicates are kept."""
    return drop_incomplete(select_columns(raw, ["title", "author", *COUNTERS]))


def author_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate all cleaned records into total views, mean likes and total comments per author.

    Non-numeric counters, such as 'N/A', are ignored. The record's other counters are still used.
    """
    views, likes, comments = (to_number(col(name)) for name in COUNTERS)
    totals = aggregate_by_group(
        cleaned,
        ["author"],
        sums={"total_views": views, "total_comments": comments},
        means={"avg_likes": likes},
    )
    return totals.select("author", "total_views", "avg_likes", "total_comments")


def clean_trending(raw: DataFrame) -> DataFrame:
    """Drop the id column and any incomplete trending records. Duplicates are kept."""
    return drop_incomplete(
        select_columns(raw, ["title", "category", *COUNTERS, "published_date"])
    )


def label_categories(records: DataFrame) -> DataFrame:
    """Map category ids to labels. Rows with an unknown id are kept with a null category."""
    return records.withColumn("category", category_label(col("category")))


@dataclass(frozen=True)
class FeedJob:
    """A three-stage ETL job. Each stage overwrites its output, so reruns are idempotent."""

    feed: str
    schema: StructType
    clean: Callable[[DataFrame], DataFrame]
    transform: Callable[[DataFrame], DataFrame]
    table: str

    def run(
        self,
        spark: SparkSession,
        lake: Lake,
        warehouse: Warehouse,
        stages: Sequence[str] = STAGES,
    ) -> None:
        """Run the selected stages in pipeline order: clean, transform, load."""
        if unknown_stages := sorted(set(stages) - set(STAGES)):
            raise ValueError(f"unknown stages {unknown_stages}; choose from {STAGES}")
        cleaned_path = lake.cleaned(self.feed)
        aggregated_path = lake.aggregated(self.feed)
        if "clean" in stages:
            write_parquet(
                self.clean(read_json(spark, lake.raw(self.feed), self.schema)),
                cleaned_path,
            )
        if "transform" in stages:
            write_parquet(
                self.transform(read_parquet(spark, cleaned_path)), aggregated_path
            )
        if "load" in stages:
            warehouse.replace(self.table, read_parquet(spark, aggregated_path))


VIDEO_JOB = FeedJob(VIDEOS, VIDEO_RECORD, clean_videos, author_totals, "author_totals")
TRENDING_JOB = FeedJob(
    TRENDING, TRENDING_RECORD, clean_trending, label_categories, "labelled_trending"
)
