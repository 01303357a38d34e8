"""Tests that anchors match the closed syncmer definition, regardless of surrounding text."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, evaluate, create_df, get_physical_plan
from trendweir.llm.syncmers import (
    closed_syncmers,
    fingerprint_documents,
    fingerprint_text,
    likeness,
    matching_positions,
)


def evaluate_pairs(spark, function, pairs):
    pairs_df = create_df(spark, "left string, right string", pairs)
    result = function(closed_syncmers(col("left")), closed_syncmers(col("right")))
    return [value for (value,) in pairs_df.select(result).collect()]


@pytest.mark.parametrize(("k", "s"), [(6, 2), (12, 5), (3, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    words = (
        random_text(random.Random(12), 3000, vocabulary=3).split()
        + ["z"] * 20
        + list("語文です")
    )
    smers = [words[start : start + s] for start in range(len(words) - s + 1)]
    hashes = evaluate(spark, F.hash, "array<string>", smers)
    expected = [
        start
        for start in range(len(words) - k + 1)
        if min(hashes[start : start + k - s + 1])
        in (hashes[start], hashes[start + k - s])
    ]
    text = " \n".join(words[:-4]) + "語文です"
    (anchors,) = evaluate(
        spark, lambda text: closed_syncmers(text, k, s), "string", [text]
    )
    assert [anchor["position"] for anchor in anchors] == expected
    assert all(second - first <= k - s for first, second in pairwise(expected))

    kmer_hashes = {
        (tuple(words[anchor["position"] :][:k]), anchor["hash"]) for anchor in anchors
    }
    assert (
        len(kmer_hashes)
        == len(dict(kmer_hashes))
        == len(set(dict(kmer_hashes).values()))
    )


def test_shared_passage_matches_at_correct_offset_in_any_context(spark):
    rng = random.Random(13)
    passages = [random_text(rng, 9) for _ in range(50)]
    pairs = [
        ("1 " * 7 + passage + " 2" * 30, "3 " * 100 + passage) for passage in passages
    ]
    for matches in evaluate_pairs(spark, matching_positions, pairs):
        assert {match.right - match.left for match in matches} == {93}


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(14)
    first, second, third = (random_text(rng, 500) for _ in range(3))
    pairs = [(first, first), (first + second, first + third), (first, second)]
    assert evaluate_pairs(spark, likeness, pairs) == pytest.approx(
        [1, 1 / 3, 0], abs=0.04
    )
    short_pairs = [(None, ""), ("", "a"), ("a", "a"), ("a", "b")]
    assert evaluate_pairs(spark, likeness, short_pairs) == [1.0, 0.0, 1.0, 0.0]


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark, tmp_path):
    with_clashing_columns(
        create_documents_df(spark, edge_case_documents())
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs")).withColumn("anchors", lit(1))
    fingerprints_df = fingerprint_documents(docs_df).select(
        "text", fingerprint_text(col("anchors"))
    )
    assert not any(
        node in get_physical_plan(fingerprints_df) for node in ("Python", "Exchange")
    )
    actual = fingerprints_df.collect()
    assert len(actual) == len(edge_case_documents())
    assert len(set(actual)) == len({text for _, text in edge_case_documents()})
    for text, fingerprint in actual:
        assert (
            bool(tokenize_words(text)) == bool(fingerprint)
            and len(fingerprint) % 8 == 0
        )
    assert_rows_equal(fingerprint_documents(create_documents_df(spark, [])), [])
