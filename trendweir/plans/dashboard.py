"""The dashboard's bar charts, built from the tables that the batch and streaming loads maintain."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit

from trendweir.functions.labels import lookup
from trendweir.functions.numbers import widen_integer
from trendweir.operators.aggregates import top_n_per_group
from trendweir.plans.feeds import TRENDING_JOB, VIDEO_JOB
from trendweir.plans.listings import COUNTRY_PRICES_TABLE, LARGE_LISTINGS_TABLE
from trendweir.sources.scratch import materialize
from trendweir.sources.warehouse import Warehouse
from trendweir.streaming.loads import ENGAGEMENT_LOAD, TRENDING_LOAD

DASHBOARD_TABLE = "dashboard"
BARS_PER_PANEL = 10


def refresh_dashboard(warehouse: Warehouse, bars: int = BARS_PER_PANEL) -> None:
    """Overwrite the dashboard table with each panel's top bars, without reloading source tables.

    Labels without a finite value are excluded. Each bar also includes its panel's number of
    eligible labels and the row count of the panel's source table.
    """
    is_finite = F.abs("value") < float("inf")
    metrics = count_if(is_finite).alias("panel_labels"), F.sum("rows").alias(
        "table_rows"
    )
    observations = {name: Observation() for name in _panel_specs()}
    panels = (
        _aggregate_panel(name, warehouse.read(table), label_col, value).observe(
            observations[name], *metrics
        )
        for name, (table, label_col, value) in _panel_specs().items()
    )
    # The metrics are collected by the tasks that write the labels. With no shuffle in between,
    # Spark does not double-count retried tasks.
    values = materialize(reduce(DataFrame.unionByName, panels))

    def get_panel_metric(metric: str) -> Column:
        by_panel = {
            name: observation.get[metric] for name, observation in observations.items()
        }
        return lookup(col("panel"), by_panel).cast("long").alias(metric)

    order = [desc("value"), asc_nulls_last("label")]
    top_bars = top_n_per_group(
        values.filter(is_finite), ["panel"], order, bars, "bar_rank"
    )
    columns = (
        "panel",
        "bar_rank",
        "label",
        "value",
        get_panel_metric("panel_labels"),
        get_panel_metric("table_rows"),
    )
    warehouse.replace(DASHBOARD_TABLE, top_bars.select(*columns))


def _panel_specs() -> dict[str, tuple[str, str, Column]]:
    """Return each panel's source table, label column and aggregate expression."""
    return {
        "author_views": (VIDEO_JOB.table, "author", F.sum("total_views")),
        "category_views": (
            TRENDING_JOB.table,
            "category",
            F.sum(widen_integer(col("views"))),
        ),
        "listing_years": (
            LARGE_LISTINGS_TABLE,
            "building_construction_year",
            count("*"),
        ),
        "country_prices": (COUNTRY_PRICES_TABLE, "country", F.max("avg_price_per_sqm")),
        "video_engagement": (
            ENGAGEMENT_LOAD.table,
            "video_id",
            F.max("engagement_rate"),
        ),
        "live_categories": (TRENDING_LOAD.table, "category", count("*")),
    }


def _aggregate_panel(
    name: str, df: DataFrame, label_col: str, value: Column
) -> DataFrame:
    return df.groupBy(col(label_col).cast("string").alias("label")).agg(
        lit(name).alias("panel"),
        value.cast("double").alias("value"),
        count("*").alias("rows"),
    )
