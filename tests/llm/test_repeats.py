"""Compare BWT merging with a full suffix sort, and repeat detection with a brute-force index."""

import math
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal
from trendweir.llm.bwt import build_shard_index, merge_transforms
from trendweir.llm.repeats import find_repeats, remove_repeats


def reference_repeats(docs, width):
    ranked_docs = [
        (math.inf if id_ is None else id_, (text or "").encode()) for id_, text in docs
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)

    results = []
    for (doc_id, text), (rank, data) in zip(docs, ranked_docs, strict=True):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                repeat_mask[start : start + width] = b"\x01" * width
        runs = [
            list(run)
            for flag, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if flag
        ]
        retained = bytes(
            byte for byte, flag in zip(data, repeat_mask, strict=True) if not flag
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append((doc_id, spans, None if text is None else retained))
    return results


def overlapping_texts():
    rng = random.Random(3)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 9, 3)} {passage} {random_text(rng, 9, 3)}"
        for _ in range(60)
    ]
    texts += [replace_random_words(rng, original, rng.randrange(8)) for _ in range(30)]
    texts += [
        original[rng.randrange(900) :][: rng.randrange(35, 60)] for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", [20, 1], k=200)) for _ in range(20)]
    texts += [random_text(rng, 20) * 3 for _ in range(5)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text("ab\x00é", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_merge_transforms_matches_full_suffix_sort(texts, depth):
    shards = [text.encode() for text in texts]
    transforms = [
        build_shard_index(np.frombuffer(shard, np.uint8), depth).transform
        for shard in shards
    ]
    interleave, common_prefix = merge_transforms(transforms, depth)

    rotations = sorted(
        ((shard * (depth + 1))[start : start + depth], shard_id)
        for shard_id, shard in enumerate(shards)
        for start in range(len(shard))
    )
    prefixes = [prefix for prefix, _ in rotations]
    assert interleave.tolist() == [shard_id for _, shard_id in rotations]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert common_prefix.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 40_000, "holders_per_slice": 4}),
        (17, {"block_bytes": 200_000}),
        (5, {"holders_per_slice": 50}),
    ],
)
def test_find_repeats_matches_brute_force_reference(spark, width, sizes):
    docs = overlapping_texts() + edge_case_documents()
    actual_df = find_repeats(
        with_clashing_columns(create_documents_df(spark, docs)), width, **sizes
    )
    assert_rows_equal(actual_df, reference_repeats(docs, width))


def test_ignores_matches_spanning_document_boundaries_or_within_one_document(spark):
    docs = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "xyzw xyzw"), (5, "-abcdefgh-")]
    expected = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "xyzw xyzw"), (5, "--")]
    assert_rows_equal(remove_repeats(create_documents_df(spark, docs), 4), expected)


def test_remove_repeats_preserves_utf8_boundaries_and_columns(spark):
    # The two accented letters share their first UTF-8 byte.
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(1, "shared é"), (2, "<shared è>"), (3, None)])
    )
    trimmed_df = remove_repeats(docs_df, 6)
    assert trimmed_df.columns == docs_df.columns
    expected = [(1, "shared é", "kept"), (2, "<>", "kept"), (3, None, "kept")]
    assert_rows_equal(trimmed_df.select("doc_id", "text", "kept"), expected)


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, docs):
    assert_rows_equal(remove_repeats(create_documents_df(spark, docs)), docs)
