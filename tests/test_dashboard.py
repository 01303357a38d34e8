"""Tests for the dashboard table, built from synthetic warehouse data."""

import math
from unittest.mock import patch

import pytest

from tests.support import assert_rows_equal, create_df, get_physical_plan
from trendweir.plans.dashboard import DASHBOARD_TABLE, refresh_dashboard

BATCH_TABLE_SCHEMAS = {
    "author_totals": "author string, total_views double",
    "labelled_trending": "category string, views long",
    "large_listings": "building_construction_year int",
    "country_prices": "country string, avg_price_per_sqm double",
}
STREAM_TABLE_SCHEMAS = {
    "video_engagement": "video_id string, engagement_rate double",
    "trending_feed": "category string",
}


@pytest.fixture
def warehouse_of(spark, space):
    def populate_warehouse(**tables):
        for table, schema in BATCH_TABLE_SCHEMAS.items():
            space.warehouse.replace(
                table, create_df(spark, schema, tables.get(table, []))
            )
        for table, schema in STREAM_TABLE_SCHEMAS.items():
            space.warehouse.append(
                table, create_df(spark, schema, tables.get(table, [])), "first"
            )
        return space.warehouse

    return populate_warehouse


def test_panel_counts_include_duplicate_rows_and_unplotted_labels(warehouse_of):
    warehouse = warehouse_of(
        author_totals=[("b", 2.0), ("", 2.0), ("a", 1.0), ("c", None), ("d", math.inf)],
        labelled_trending=[(None, 3), (None, 3), ("Music", 6)],
        large_listings=[(1990,), (None,), (None,)],
        country_prices=[("A", math.nan), (None, -math.inf)],
        video_engagement=[("v", 0.5), ("v", 0.5), ("v", None), ("w", None)],
    )
    refresh_dashboard(warehouse, bars=2)
    expected = [
        ("author_views", 1, "", 2.0, 3, 5),
        ("author_views", 2, "b", 2.0, 3, 5),
        ("category_views", 1, "Music", 6.0, 2, 3),
        ("category_views", 2, None, 6.0, 2, 3),
        ("listing_years", 1, None, 2.0, 2, 3),
        ("listing_years", 2, "1990", 1.0, 2, 3),
        ("video_engagement", 1, "v", 0.5, 1, 4),
    ]
    assert_rows_equal(warehouse.read(DASHBOARD_TABLE), expected)


def test_empty_tables_produce_empty_dashboard_with_same_schema(warehouse_of):
    warehouse = warehouse_of()
    refresh_dashboard(warehouse)
    dashboard_df = warehouse.read(DASHBOARD_TABLE)
    assert dashboard_df.isEmpty()
    assert dashboard_df.dtypes[-2:] == [
        ("panel_labels", "bigint"),
        ("table_rows", "bigint"),
    ]


def test_stored_labels_are_scanned_once(warehouse_of):
    warehouse = warehouse_of(trending_feed=[("Music",)])
    with patch.object(warehouse, "replace") as mock_replace:
        refresh_dashboard(warehouse)
    physical_plan = get_physical_plan(mock_replace.call_args.args[1])
    assert physical_plan.count("FileScan") == 1
    assert "Join" not in physical_plan
