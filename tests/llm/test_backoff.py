"""Test n-gram backoff scoring against a Counter-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, get_physical_plan
from trendweir.llm.arrays import lengths_to_offsets
from trendweir.llm.backoff import count_ngrams, score_documents
from trendweir.llm.count_tables import encode_varints, decode_varints


def ngrams(text, order):
    words = tokenize_words(text)
    all_ngrams = (
        words[i - n : i]
        for n in range(order + 1)
        for i in range(max(n, 1), len(words) + 1)
    )
    return Counter(map(tuple, all_ngrams))


def reference_score(doc_id, text, counts, doc_counts, order):
    words = tokenize_words(text)
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        factor = 1.0
        while ngram and counts[ngram] == doc_counts[ngram]:
            ngram, factor = ngram[1:], 0.4 * factor
        ngram_count = counts[ngram] - doc_counts[ngram] if ngram else 1
        log_score += math.log10(
            factor * ngram_count / max(counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
        )
        n_backoffs += factor < 1
    return (
        doc_id,
        len(words),
        n_backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def reference_ngram_counts(docs, order):
    counts = Counter()
    for _, text in set(docs):
        counts.update(ngrams(text, order))
    return counts


def make_corpus(seed):
    rng = random.Random(seed)
    return [
        (doc_id, random_text(rng, rng.randrange(60), vocabulary=12))
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 2**22), (5, 30_000), (1, 100_000)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    docs = make_corpus(4) + edge_case_documents()
    counts = reference_ngram_counts(docs, order)
    expected = [
        reference_score(*doc, counts, ngrams(doc[1], order), order) for doc in docs
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, docs))
    assert_rows_equal(
        score_documents(docs_df, order=order, block_bytes=block_bytes), expected
    )


@pytest.mark.parametrize("training", [make_corpus(5), []])
def test_scores_with_model_trained_on_separate_corpus(spark, training):
    docs = make_corpus(6) + [(100, "never seen words")]
    model = count_ngrams(create_documents_df(spark, training), block_bytes=3000)
    expected = [
        reference_score(*doc, reference_ngram_counts(training, 3), Counter(), 3)
        for doc in docs
    ]
    assert_rows_equal(
        score_documents(create_documents_df(spark, docs), model), expected
    )


def test_score_matches_hand_computed_value(spark):
    model = count_ngrams(create_documents_df(spark, [(1, "a b c"), (2, "a b d b")]))
    # S(a) = 2/7, S(b | a) = 2/2, S(a | a b) = 0.4^2 * 2/7, S(z | b a) = 0.4^3 * 1/7.
    expected_score = (2 / 7) * (0.4**2 * 2 / 7) * (0.4**3 / 7)
    scores_df = score_documents(create_documents_df(spark, [(3, "A b a z")]), model)
    assert_rows_equal(
        scores_df, [(3, 4, 2, math.log10(expected_score), expected_score**-0.25)]
    )


def test_empty_input_returns_no_scores(spark):
    assert_rows_equal(score_documents(create_documents_df(spark, [])), [])


def test_texts_and_ngrams_are_each_shuffled_once(spark, data_dir):
    scores_df = score_documents(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    )
    scores_df.collect()
    assert (
        get_physical_plan(scores_df).split("Initial Plan")[0].count("ReusedExchange")
        == 2
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))),
    st.integers(1, 50),
)
def test_varint_encoding_round_trips(base_rows, repeats):
    rows = [row * repeats for row in base_rows]
    values = np.array([value for row in rows for value in row], dtype=np.int64)
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], dtype=np.int64))
    decoded, decoded_offsets = decode_varints(encode_varints(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
