"""Tests for exact CRF marginals and for classifying lines as junk or prose."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df
from trendweir.llm.arrays import lengths_to_offsets
from trendweir.llm.crf import forward_backward
from trendweir.llm.quality import fit_quality_model, label_lines, score_quality
from trendweir.llm.queries import document_quality

LABELS_SCHEMA = "doc_id long, quality int"


def sentence(chance):
    return f"The {random_text(chance, chance.randrange(8, 20))}."


def junk(chance):
    """Generate a deliberately corrupted line of text."""
    return " ".join(
        word + "$$$" for word in random_text(chance, chance.randrange(8, 20)).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    docs = [
        (doc_id, "\n".join((sentence if doc_id % 3 else junk)(rng) for _ in range(4)))
        for doc_id in range(150)
    ]
    labels = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(150)]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (777, 0),
        (9000, 1),
        (9001, 0),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, docs + docs[:3] + edge_case_documents())
    )
    return fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.floats(-6, 6), max_size=6), max_size=4), st.floats(-3, 3))
def test_marginals_match_brute_force_enumeration(chains, coupling):
    expected_marginals, expected_agreements = [], 0.0
    for chain in chains:
        labellings = list(product([0, 1], repeat=len(chain)))
        agreement_counts = [
            sum(a == b for a, b in pairwise(labels)) for labels in labellings
        ]
        weights = [
            math.exp(np.dot(labels, chain) + coupling * count)
            for labels, count in zip(labellings, agreement_counts, strict=True)
        ]
        expected_marginals += (np.dot(weights, labellings) / sum(weights)).tolist()
        expected_agreements += np.dot(weights, agreement_counts) / sum(weights)

    evidence = np.array([value for chain in chains for value in chain])
    offsets = lengths_to_offsets(
        np.array([len(chain) for chain in chains], dtype=np.int64)
    )
    actual = forward_backward(evidence, coupling, offsets)
    assert actual.good.tolist() == pytest.approx(expected_marginals, abs=1e-9)
    assert actual.agreements == pytest.approx(expected_agreements, abs=1e-9)


def test_held_out_recall_meets_thresholds(spark, data_dir):
    archive = data_dir / "sf0.01"
    labels_df = spark.read.parquet(str(archive / "labels.parquet"))
    held_out_df = (
        document_quality(spark, str(archive))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recall = dict(held_out_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert recall[1] > 0.97 and recall[0] > 0.8


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(11)
    lines = [sentence(rng) for _ in range(3000)] + [junk(rng) for _ in range(3000)]
    text = "\n\n".join(lines)
    row = label_lines(
        score_quality(create_documents_df(spark, [(1, text)]), model), model
    ).first()
    data = text.encode()
    assert [data[line.start : line.end].decode() for line in row.lines] == lines
    assert row.lines[10].good > 0.9 > 0.1 > row.lines[-10].good
    lengths = [line.end - line.start for line in row.lines]
    probabilities = [line.good for line in row.lines]
    assert row.score == pytest.approx(np.average(probabilities, weights=lengths))


def test_scores_all_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        create_documents_df(spark, edge_case_documents())
    ).withColumn("score", lit("x"))
    scored_df = score_quality(docs_df, model)
    assert scored_df.filter(col("score").between(0, 1)).count() == len(
        edge_case_documents()
    )
    blank_scores_df = scored_df.filter(col("doc_id").between(9000, 9002)).select(
        "score"
    )
    assert_rows_equal(blank_scores_df, [(0.0,)] * 3)


def test_model_fitted_without_labels_gives_text_a_neutral_score(spark, model):
    docs_df = create_documents_df(spark, [(1, "Some text.\nMore."), (2, None)])
    untrained_model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        score_quality(docs_df, untrained_model).select("doc_id", "score"),
        [(1, 0.5), (2, 0.0)],
    )
    assert_rows_equal(score_quality(create_documents_df(spark, []), model), [])
