"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, rows
from trendweir.functions.labels import CATEGORY_LABELS
from trendweir.reports import queries, sketches
from trendweir.sources.archive import read_table


@pytest.fixture(params=["sample", "awkward"])
def archive(request, data_dir, awkward):
    return str(awkward if request.param == "awkward" else data_dir / "sf0.1")


@pytest.mark.usefixtures("foreign_session")
def test_distinct_counts_are_within_five_percent(spark, archive):
    records_by_period = defaultdict(list)
    videos_df = read_table(spark, archive, "videos_raw").select(
        "fetched_at", "video_id", "author"
    )
    for fetched_at, *record in rows(videos_df):
        day = fetched_at.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            records_by_period[period].append(record)

    estimates = rows(queries.approx_distinct_videos(spark, archive))
    assert len(estimates) == len(records_by_period)
    for grain, start, record_count, *counts in estimates:
        assert record_count == len(records_by_period[grain, start])
        for estimate, values in zip(
            counts, zip(*records_by_period[grain, start], strict=True), strict=True
        ):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_incremental_daily_sketches_match_full_computation(spark, awkward, tmp_path):
    videos_df = read_table(spark, str(awkward), "videos_raw")
    is_before_cutoff = col("fetched_at") < "2025-03-06 00:00:00Z"
    for date_filter in (is_before_cutoff, ~is_before_cutoff, is_before_cutoff):
        sketches.write_daily_sketches(videos_df.filter(date_filter), str(tmp_path))
    expected_df = queries.approx_distinct_videos(spark, str(awkward))
    assert_rows_equal(
        sketches.estimate_distinct_counts(spark, str(tmp_path)), expected_df
    )


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, archive):
    views_by_category = defaultdict(list)
    trending_df = (
        read_table(spark, archive, "trending_raw").select("category", "views").dropna()
    )
    for category, views in rows(trending_df):
        views_by_category[CATEGORY_LABELS.get(category)].append(views)

    estimates = rows(queries.approx_view_quantiles(spark, archive))
    assert len(estimates) == len(views_by_category)
    for label, count, *quantiles, max_views in estimates:
        values = sorted(views_by_category[label])
        assert (count, max_views) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
