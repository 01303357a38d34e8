"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal
from trendweir.llm import jaccard
from trendweir.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)


def shingles(text, n):
    words = tokenize_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} - {()}


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_clusters(docs, n, threshold):
    shingle_sets = [shingles(text, n) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    link_counts = [0] * len(docs)
    for left, right in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        if min_size >= threshold * max_size - 1 and is_similar(
            shingle_sets[left], shingle_sets[right], threshold
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    component_ids = [
        min({docs[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc[0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, doc in enumerate(docs)
    ]


def make_near_duplicate_corpus():
    """Build near-duplicates of one text (1/3 of rows), an edit chain, a shared passage and exact duplicates."""
    rng = random.Random(2)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain_text = random_text(rng, 100)
    texts = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(100)]
    for _ in range(40):
        texts.append(chain_text := replace_random_words(rng, chain_text, 1))
    texts += [f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(60)]
    texts += [random_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(60)]
    texts += [random_text(rng, 50)] * 20 + [random_text(rng, 50) for _ in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("n", "threshold", "sizes"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"block_bytes": 50_000, "tile_entries": 1500}),
        (1, 0.5, {}),
    ],
)
def test_clusters_match_brute_force(spark, n, threshold, sizes):
    docs = make_near_duplicate_corpus() + edge_case_documents()
    docs_df = with_clashing_columns(create_documents_df(spark, docs))
    clusters_df = cluster_near_duplicates(docs_df, n, threshold, **sizes)
    actual_df = clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_rows_equal(actual_df, brute_force_clusters(docs, n, threshold))


@pytest.mark.parametrize(
    ("n", "threshold", "tile_entries"), [(3, 0.9, 400), (5, 0.8, 1500)]
)
def test_clusters_match_brute_force_without_link_counts(
    spark, n, threshold, tile_entries, as_if_large
):
    docs = make_near_duplicate_corpus() + edge_case_documents()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, docs),
        n,
        threshold,
        tile_entries=tile_entries,
        count_links=False,
    )
    assert "n_links" not in clusters_df.columns
    expected = [row[:3] for row in brute_force_clusters(docs, n, threshold)]
    assert_rows_equal(
        clusters_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_large_cluster_needs_few_probes_per_document(spark, monkeypatch):
    rng = random.Random(3)
    base_text = random_text(rng, 130)
    docs = [(doc_id, replace_random_words(rng, base_text, 1)) for doc_id in range(1000)]
    probe_counts, original_fn = [], jaccard._seats

    def record_probe_count(build_df, probe_df):
        probe_counts.append(probe_df.count())
        return original_fn(build_df, probe_df)

    monkeypatch.setattr(jaccard, "_seats", record_probe_count)
    # This tile size yields 100 blocks; an all-pairs join would replicate each document to half of them.
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, docs), tile_entries=1280, count_links=False
    )
    assert_rows_equal(clusters_df.select("component_id").distinct(), [(0,)])
    assert sum(probe_counts) < 3 * len(docs)


def test_similar_pairs_of_distinct_shingle_sets_are_returned_once(spark, as_if_large):
    docs = make_near_duplicate_corpus()
    id_by_shingles = {
        frozenset(shingles(text, 3)): doc_id for doc_id, text in reversed(docs)
    }
    expected = [
        (
            *sorted([id_by_shingles[left], id_by_shingles[right]]),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(id_by_shingles, 2)
        if is_similar(left, right, 0.85)
    ]
    assert len(expected) > 1000
    assert_rows_equal(
        find_similar_pairs(
            create_documents_df(spark, docs), 3, 0.85, tile_entries=2000
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j k".split()
    docs = [
        (1, " ".join(letters[:9])),
        (2, " ".join(letters[:10])),
        (3, " ".join(letters[2:])),
    ]
    assert_rows_equal(
        find_similar_pairs(create_documents_df(spark, docs), 1, 0.9), [(1, 2, 9, 0.9)]
    )


@pytest.mark.parametrize("skip_connected", [False, True])
def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(
    spark, skip_connected
):
    docs_df = with_clashing_columns(create_documents_df(spark, edge_case_documents()))
    deduped_df = drop_near_duplicates(docs_df, skip_connected=skip_connected)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [
        -5,
        9000,
        9001,
        9002,
        9003,
        9005,
        9006,
        9007,
        9008,
        9009,
        9011,
        9012,
        None,
        None,
    ]
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_has_no_links(spark, docs):
    clusters_df = cluster_near_duplicates(create_documents_df(spark, docs)).drop(
        "text_hash"
    )
    assert_rows_equal(
        clusters_df, [(doc_id, 0, doc_id, 0, doc_id) for doc_id, _ in docs]
    )
