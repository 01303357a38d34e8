"""Test that k-d tree search exactly matches brute-force nearest-neighbour search."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows_equal, create_df
from trendweir.llm import kd_tree
from trendweir.llm.kd_search import build_index, find_nearest_neighbours

SCORE_FUNCTIONS = {
    "inner_product": lambda left, right: sum(
        a * b for a, b in zip(left, right, strict=True)
    ),
    "euclidean": lambda left, right: -sum(
        (a - b) ** 2 for a, b in zip(left, right, strict=True)
    ),
}


def create_vectors_df(spark, element_type, rows):
    return create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)


def brute_force_knn(rows, queries, k, metric):
    results = []
    for query_id, query in queries:
        scored = [
            (id_, SCORE_FUNCTIONS[metric](query, vector))
            for id_, vector in rows
            if id_ != query_id
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, start=1)]
    return results


@pytest.mark.parametrize(
    ("metric", "kind", "dimensions", "scale"),
    [
        ("inner_product", "long", 3, 1),
        ("inner_product", "long", 40, 10**8),
        ("euclidean", "double", 4, 0.25),
    ],
)
def test_nearest_neighbours_match_brute_force(spark, metric, kind, dimensions, scale):
    points = np.random.default_rng(15).integers(-3, 4, (900, dimensions)) * scale
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(
        create_vectors_df(spark, kind, rows), shard_rows=45, leaf_rows=4
    )
    neighbours_df = find_nearest_neighbours(
        index, create_vectors_df(spark, kind, rows[::20]), 7, metric, block_queries=20
    )
    assert_rows_equal(neighbours_df, brute_force_knn(rows, rows[::20], 7, metric))


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, -1.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, "double", valid_rows + invalid_rows)
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id IN (1, 5, 7)")
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)])


def test_integer_scores_saturate_on_long_overflow(spark):
    vectors_df = create_vectors_df(
        spark, "long", [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [3])]
    )
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 4, 3 * 2**40), (1, 3, 3, 1 - 2**63)]
    assert_rows_equal(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id = 1")
        ),
        expected,
    )


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, "long", [(1, [1]), (2, [2])])
    empty_df = create_vectors_df(spark, "long", [])
    assert_rows_equal(find_nearest_neighbours(build_index(empty_df), vectors_df), [])
    assert_rows_equal(find_nearest_neighbours(build_index(vectors_df), empty_df), [])


def test_bounding_boxes_and_min_score_prune_most_leaves():
    points = np.random.default_rng(16).normal(size=(8192, 3))
    tree = kd_tree.KdTree.build(np.arange(len(points)), points, 16)

    def count_scanned_leaves(min_score):
        with patch.object(kd_tree, "_scores", wraps=kd_tree._scores) as scores_spy:
            tree.search(
                points[:20], np.arange(20), np.full(20, min_score), 5, "euclidean"
            )
        return sum(len(call.args[0]) for call in scores_spy.call_args_list)

    assert count_scanned_leaves(-1e-4) < count_scanned_leaves(-np.inf) < 20 * 512 / 50
