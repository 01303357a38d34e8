"""Backfills for the incremental tables.

Each function splits an archived table into batches, applies them in order to an empty table in
a scratch workspace, and returns the final table.
"""

from pyspark.sql import DataFrame, SparkSession

from trendweir.incremental.author_totals import AuthorTotals
from trendweir.incremental.category_days import DailyCategoryStats
from trendweir.incremental.current_rows import CurrentAdverts, CurrentVideos
from trendweir.incremental.title_history import TitleHistory
from trendweir.sources.archive import split_into_time_batches, read_table
from trendweir.sources.workspace import Workspace


def current_videos_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Return one current row per video."""
    table = CurrentVideos(Workspace.scratch(spark).warehouse)
    return table.catch_up(
        split_into_time_batches(read_table(spark, archive, "videos_raw"), "landed_at")
    )


def author_totals_incremental(spark: SparkSession, archive: str) -> DataFrame:
    """Return author totals, counting each video once regardless of how often it was fetched."""
    table = AuthorTotals(Workspace.scratch(spark).warehouse)
    return table.catch_up(
        split_into_time_batches(read_table(spark, archive, "videos_raw"), "landed_at")
    )


def category_daily_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Return each category's daily share of chart entries."""
    table = DailyCategoryStats(Workspace.scratch(spark).warehouse)
    return table.catch_up(
        split_into_time_batches(read_table(spark, archive, "trending_raw"), "landed_at")
    )


def video_title_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return each video's title history with validity intervals."""
    table = TitleHistory(Workspace.scratch(spark).warehouse)
    return table.catch_up(
        split_into_time_batches(read_table(spark, archive, "videos_raw"), "landed_at")
    )


def current_adverts_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Return one current row per advert, with its price change since it was first seen."""
    table = CurrentAdverts(Workspace.scratch(spark).warehouse)
    return table.catch_up(
        split_into_time_batches(
            read_table(spark, archive, "listings_raw"), "scraped_at"
        )
    )
