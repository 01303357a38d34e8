"""Test that histogram thresholds sample the same documents as sorting each source by hash."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, rows
from trendweir.llm.mixing import (
    apply_mix,
    add_copy_counts,
    cyclic_weights,
    measure_documents,
    plan_mix,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(18)
    sources = ["hot"] * 6 + ["a", "B", "é", "", None]
    docs = [
        (n, random_text(rng, rng.randrange(40)), rng.choice(sources))
        for n in range(1500)
    ]
    return [
        *docs,
        *((*doc, "odd") for doc in edge_case_documents()),
        (1, None, "wordless"),
    ]


def reference_copy_counts(doc_stats, target):
    """Return the expected number of copies for each sampling hash in a single source."""
    sizes = Counter()
    for size, sample_hash in doc_stats:
        sizes[sample_hash] += size
    epochs, remaining = divmod(target, sizes.total())
    copies = {}
    for sample_hash in sorted(sizes):
        copies[sample_hash] = int(epochs) + (
            remaining > 0 and 2 * remaining >= sizes[sample_hash]
        )
        remaining -= sizes[sample_hash]
    return copies


def test_targets_match_hand_computed_values(spark):
    sizes = {"a": 10, "b": 100, "c": 30, None: 60}
    docs = [(size, "w " * size, source) for source, size in sizes.items()]
    doc_stats_df = measure_documents(create_df(spark, DOCUMENTS_SCHEMA, docs))
    plan_df = plan_mix(
        doc_stats_df,
        cyclic_weights(doc_stats_df, [3, 1, 2]),
        [0.09, 1.5, 3],
        max_epochs=2,
    )
    # Of 300 words, a and c are capped at 20 and 60. The null source's 3/4 of the rest is capped at 120.
    targets = {0.09: [6, 2, 4, 6], 1.5: [20, 100, 60, 120], 3.0: [20, 200, 60, 120]}
    expected = [
        (budget, source, float(target))
        for budget, source_targets in targets.items()
        for source, target in zip(sizes, source_targets, strict=True)
    ]
    assert_rows_equal(plan_df.select("budget", "source", "target"), expected)


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_mix_matches_sort_based_reference(spark, corpus, bucket_bits, as_if_large):
    doc_stats_df = measure_documents(
        with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, corpus))
    )
    assert_rows_equal(
        doc_stats_df.drop("draw"),
        [(id_, s, len(tokenize_words(text))) for id_, text, s in corpus],
    )
    plan_df = plan_mix(
        doc_stats_df, cyclic_weights(doc_stats_df, [3, 1, 2]), [0.3], 2, bucket_bits
    )
    mixed_rows = add_copy_counts(doc_stats_df, plan_df).filter("size > 0").collect()
    for source, target in {(row.source, row.target) for row in mixed_rows}:
        source_rows = [row for row in mixed_rows if row.source == source]
        expected = reference_copy_counts(
            [(row.size, row.draw) for row in source_rows], target
        )
        assert {row.draw: row.copies for row in source_rows} == expected


def test_smaller_mix_is_subset_of_larger_mix(spark, corpus):
    docs_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, corpus))
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0), ("a", 0.0), ("B", None)]
    )
    plan_df = plan_mix(
        measure_documents(docs_df), weights_df, [0.05, 0.1], max_epochs=3
    )
    small_df, large_df = (
        apply_mix(docs_df, plan_df.filter(col("budget") == b)) for b in (0.05, 0.1)
    )
    assert large_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        large_df
    )
    assert Counter(rows(small_df)) < Counter(rows(large_df))
    assert {row.source for row in large_df.collect()} == {"hot", None}
    assert max(Counter(rows(large_df)).values()) == 2


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    doc_stats_df = measure_documents(docs_df)
    assert_rows_equal(
        apply_mix(docs_df, plan_mix(doc_stats_df, cyclic_weights(doc_stats_df, [1]))),
        [],
    )
