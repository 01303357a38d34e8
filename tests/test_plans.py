"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from trendweir.catalog import QUERIES


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("labelled_trending", 0),
        ("video_engagement", 0),
        ("trending_feed", 0),
        ("search_hits", 0),
        ("listing_area_audit", 0),
        ("author_totals", 1),
        ("reconcile_lake_and_topic", 1),
        ("view_count_regressions", 1),
        ("trending_streaks", 1),
        ("chart_movers", 1),
        ("price_area_elasticity", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_runs_in_jvm(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = next(
        line for line in plan_of("author_totals").splitlines() if "FileScan" in line
    )
    assert "PushedFilters: [IsNotNull(title), IsNotNull(author)" in scan
    assert "video_id" not in scan


@pytest.mark.parametrize(
    "name", ["video_engagement", "trending_feed", "collector_records"]
)
def test_filters_do_not_reparse_json(plan_of, name):
    from_json_lines = [
        line for line in plan_of(name).splitlines() if "from_json" in line
    ]
    assert len(from_json_lines) == 1
    assert re.search(r"\b(Project|Generate) ", from_json_lines[0])


def test_top_n_applies_partial_limit_before_each_shuffle(plan_of):
    assert plan_of("top_videos_per_category").count(", Partial") == 2
