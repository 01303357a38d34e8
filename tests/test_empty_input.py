"""Jobs with empty input still produce readable tables, including any fixed output rows."""

import pytest

from tests.awkward import write_archive
from trendweir.catalog import QUERIES, discover_queries
from trendweir.models import queries as models

EXPECTED_ROWS = {
    "author_totals_load": 0,
    "collect_search_videos": 0,
    "route_collector_files": 0,
    "compact_raw_zone": 0,
    "republished_trending": 0,
    "category_daily_refresh": 0,
    "author_alias_groups": 0,
    **dict.fromkeys(discover_queries(models), 0),
    "median_year": 1,
    "listing_price_rollup": 1,
    "approx_distinct_videos": 1,
    "warehouse_refresh": 4,
    "raw_column_profile": 17,
    "publish_hour_heatmap": 168,
}


@pytest.mark.parametrize(("name", "count"), EXPECTED_ROWS.items())
def test_row_count_with_empty_input(spark, tmp_path, name, count):
    assert (
        len(QUERIES[name](spark, str(write_archive(tmp_path, {}))).collect()) == count
    )
