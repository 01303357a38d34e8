"""Tests for the reusable operators, checked against brute-force implementations."""

import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    rows,
    settings,
)
from trendweir.operators import aggregates, folds, joins, quantiles, skew, windows
from trendweir.operators.components import connected_components
from trendweir.operators.rows import (
    filter_above,
    drop_incomplete,
    expand_struct,
    select_columns,
    rename_columns,
    filter_not_null,
)

NAN = float("nan")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_drop_incomplete_removes_rows_with_null_or_nan(spark):
    df = create_df(
        spark, "t string, x double", [("N/A", 0.0), ("", 1.0), (None, 2.0), ("a", NAN)]
    )
    assert_rows_equal(drop_incomplete(df), [("N/A", 0.0), ("", 1.0)])
    assert_rows_equal(
        drop_incomplete(select_columns(df, ["t"])), [("N/A",), ("",), ("a",)]
    )
    assert filter_not_null(df, ["x"]).count() == 4


def test_filter_above_excludes_threshold(spark):
    assert rows(
        filter_above(create_df(spark, "x int", [(100,), (101,), (None,)]), "x", 100)
    ) == [(101,)]


def test_rename_columns_raises_on_missing_column(spark):
    df = create_df(spark, "a int, b int", [])
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(ValueError, match="missing"):
        rename_columns(df, {"c": "d"})


def test_null_struct_expands_to_null_fields(spark):
    df = create_df(spark, "id int, s struct<a: int>", [(1, {"a": 5}), (2, None)])
    assert rows(expand_struct(df, "s")) == [(1, 5), (2, None)]


def test_mean_by_group_keeps_null_keys_and_all_null_groups(spark):
    df = create_df(
        spark, "k string, x double", [("a", 1.0), ("a", 2.0), (None, 4.0), ("b", None)]
    )
    means_df = aggregates.mean_by_group(df, ["k"], "x", "mean")
    assert_rows_equal(means_df, [("a", 1.5), (None, 4.0), ("b", None)])


def test_latest_records_are_selected_before_shuffle(spark):
    df = spark.range(100).withColumn("k", col("id") % 2)
    assert rows(aggregates.get_latest_records(df, ["k"], ["id"])) == [(98, 0), (99, 1)]
    assert rows(aggregates.get_earliest_records(df, ["k"], ["id"])) == [(0, 0), (1, 1)]
    assert "row_number(), 1, Partial" in get_physical_plan(
        aggregates.get_latest_records(df, ["k"], ["id"])
    )


@pytest.mark.parametrize("values_per_task", [quantiles.VALUES_PER_TASK, 20])
def test_quantiles_match_exact_nearest_rank(spark, values_per_task):
    rng = Random(3)
    groups = {
        "spread": [
            rng.lognormvariate(0, 3) * rng.choice([1, -1, 0]) for _ in range(990)
        ],
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(701)],
        "tied": [float(rng.randrange(3)) for _ in range(70)],
        "endless": [-math.inf, 0.0, math.inf, math.inf],
        None: [5.0],
    }
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.7, "top": 1}
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None, NAN]
    ]
    counts_df = quantiles.value_counts(
        create_df(spark, "k string, x double", records), ["k"], "x"
    )

    def exact_quantile(values, probability):
        return sorted(values)[math.ceil(Fraction(str(probability)) * len(values)) - 1]

    expected = [
        (
            key,
            len(values),
            *(
                exact_quantile(values, probability)
                for probability in probabilities.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        quantiles.compute_quantiles(counts_df, ["k"], probabilities, values_per_task),
        expected,
    )


def test_impute_median_uses_lower_median(spark):
    years_df = create_df(
        spark, "year int", [(1990,), (2000,), (2011,), (2020,), (None,)]
    )
    expected = [(1990,), (2000,), (2000,), (2011,), (2020,)]
    assert rows(quantiles.impute_median(years_df, "year")) == expected
    assert rows(quantiles.impute_median(years_df.filter("year IS NULL"), "year")) == [
        (None,)
    ]


@pytest.mark.parametrize("slice_size", [None, 1, 7, 1000])
def test_running_aggregates_are_independent_of_slice_size(spark, slice_size):
    rng = Random(5)
    records = [
        (rng.choice(["hot", "hot", "a", None]), step, rng.choice([None, *range(50)]))
        for step in range(120)
    ]
    slice_id = slice_size and floor(col("step") / slice_size)
    result_df = windows.Series(["k"], ["step"], slice_id).running(
        create_df(spark, "k string, step int, x int", records),
        before={"sum": folds.total(col("x")), "peak": folds.max_fold(col("x"))},
        after={"least": folds.min_fold(col("x"))},
    )

    def brute_force(key, step, x):
        non_null = [
            (s, value) for k, s, value in records if k == key and value is not None
        ]
        preceding = [value for s, value in non_null if s < step]
        following = [value for s, value in non_null if s > step]
        return (
            key,
            step,
            x,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_rows_equal(result_df, [brute_force(*record) for record in records])


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, how):
    keys = ["hot"] * 60 + [None] * 30 + ["unknown"] * 20 + [f"k{n}" for n in range(40)]
    df = create_df(spark, "id int, k string", list(enumerate(keys)))
    lookup_df = create_df(
        spark, "k string, x int", [("hot", 1), (None, 2), ("k3", 3), ("unused", 4)]
    )
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["k"], how),
        joins.null_safe_join(df, lookup_df, ["k"], how),
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(5000).withColumn("x", xxhash64("id"))
    for threshold, expected in {"1MB": True, "10k": False, "-1": False}.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert joins.LookupTable(df, ["id"]).is_small is expected


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(30_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"),
        timestamp_seconds(col("id") * 60).alias("time"),
    )
    assert len(skew.find_hot_keys(skewed_df, ["k"])) == 1

    def add_running_count(df, series):
        return series.running(df, before={"n": folds.total(lit(1))})

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(
            skewed_df, skewed_df.groupBy("k").agg(F.count("*").alias("n")), ["k"]
        )
        for result_df in (
            joined_df,
            windows.apply_over_time(skewed_df, ["k"], "time", add_running_count),
        ):
            tagged_df = result_df.filter("n >= 0").withColumn(
                "task", spark_partition_id()
            )
            assert (
                tagged_df.groupBy("task", "k").count().agg(F.max("count")).first()[0]
                < 4_000
            )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("max_age", [None, timedelta(hours=3)])
def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark, max_age):
    rng = Random(9)

    def generate_records(count):
        keys = ["hot"] * 30 + [None, *map(str, range(40))]
        return [
            (rng.choice(keys), timestamp_at(rng.randrange(12)), n) for n in range(count)
        ]

    events = generate_records(150)
    history = generate_records(150)

    def brute_force(key, time, event_id):
        earliest = time - (max_age or timedelta(days=1))
        candidates = [
            (t, n) for k, t, n in history if key and k == key and earliest <= t <= time
        ]
        return event_id, max(candidates)[1] if candidates else None

    result_df = joins.as_of_join(
        create_df(spark, "k string, time timestamp, id int", events),
        create_df(spark, "k string, time timestamp, entry int", history),
        ["k"],
        "time",
        max_age,
    )
    assert_rows_equal(
        result_df.select("id", "match.entry"), [brute_force(*row) for row in events]
    )


@pytest.mark.parametrize("edges_per_chunk", [10_000, 40])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_per_chunk):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(200)]
    cycle = [("", "é"), ("é", ""), ("é", "x"), ("x", "")]
    edges = [*chain, *star, *cycle, ("alone", "alone")]
    Random(2).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        edges_df = create_df(spark, "source string, target string", edges)
        labels = rows(connected_components(edges_df, edges_per_chunk))

    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (cycle, star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())
    assert len(labels) == sum(map(len, expected))
