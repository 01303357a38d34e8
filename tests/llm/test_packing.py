"""Test that sequence packing preserves all token IDs in order and uses minimum-cost splits."""

import os
import random
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal
from trendweir.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from trendweir.llm.tokens import Encoder

EOS_ID = 2

# Whitespace variants, combining marks, letters with special casing, contractions and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\xa0\u0301\u030cΣİJ'.,s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_file(), by_word=True)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


def make_sentence_corpus():
    rng = random.Random(17)
    return [
        (doc_id, " ".join(f"{random_text(rng, 2)}." for _ in range(rng.randrange(60))))
        for doc_id in range(200)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_splits_minimize_cost(segments):
    positions = [0, *np.cumsum([length for length, _ in segments]).tolist()]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(splits):
        if any(end - start > 10 for start, end in pairwise(splits)):
            return float("inf")
        return sum(
            10 - (end - start) + penalties[end] for start, end in pairwise(splits)
        )

    candidates = positions[1:-1]
    subsets = (
        subset
        for count in range(len(candidates) + 1)
        for subset in combinations(candidates, count)
    )
    min_cost = min(compute_cost([0, *subset, positions[-1]]) for subset in subsets)
    assert (
        compute_cost(find_optimal_splits(positions, list(penalties.values()), 10))
        == min_cost
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_by_word_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets, _ = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_all_tokens_in_document_order(spark, name):
    docs = make_sentence_corpus() + edge_case_documents()
    encoder = Encoder.from_file(tokenizer_file(name), by_word=name.startswith("word"))
    config = PackingConfig(max_tokens=256, forced_stride=16, run_tokens=20_000)
    docs_df = with_clashing_columns(create_documents_df(spark, docs))
    packed_df = pack_documents(docs_df, encoder, EOS_ID, config, range_bytes=30_000)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    unpacked = []
    for chunk in chunks:
        if chunk.start == 0:
            unpacked.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (
            chunk.start == len(unpacked[-1][2])
            and chunk.length == len(chunk.token_ids) // 4
        )
        unpacked[-1][2].extend(unpack_token_ids(chunk.token_ids))
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    expected = [
        (id_, [*encode(text or "", add_special_tokens=False).ids, EOS_ID])
        for id_, text in docs
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((id_, len(x), x) for id_, x in expected), key=repr
    )
    doc_ids = [doc_id for doc_id, *_ in unpacked]
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]

    sequence_lengths = []
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        sequence_lengths.append(0)
        for chunk in sequence:
            assert chunk.offset == sequence_lengths[-1]
            sequence_lengths[-1] += chunk.length
    assert max(sequence_lengths) <= 256 and np.mean(sequence_lengths) > 0.93 * 256
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), encoder, EOS_ID, config, 30_000),
        packed_df,
    )


def test_splits_documents_at_sentence_boundaries(spark, encoder, tokenizer):
    packed_df = pack_documents(
        create_documents_df(spark, make_sentence_corpus()),
        encoder,
        EOS_ID,
        PackingConfig(max_tokens=128),
    )
    last_ids = {unpack_token_ids(chunk.token_ids)[-1] for chunk in packed_df.collect()}
    assert last_ids == {EOS_ID, tokenizer.token_to_id(".</w>")}


def test_assembled_sequences_are_padded(spark, encoder, tokenizer):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None), (3, "c d e")])
    packed_df = pack_documents(docs_df, encoder, EOS_ID, PackingConfig(max_tokens=5))
    sequences = (
        assemble_sequences(packed_df, 5, pad_id=7).orderBy("sequence_id").collect()
    )
    a, b, c, d, e = tokenizer.encode("a b c d e").ids
    actual = [
        (row.n_tokens, row.offsets, unpack_token_ids(row.token_ids))
        for row in sequences
    ]
    assert actual == [
        (4, [0, 3], [a, b, EOS_ID, EOS_ID, 7]),
        (4, [0], [c, d, e, EOS_ID, 7]),
    ]


def test_empty_input_returns_no_chunks(spark, encoder):
    assert_rows_equal(
        pack_documents(create_documents_df(spark, []), encoder, EOS_ID), []
    )


def test_encoding_by_word_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder.from_file(tokenizer_file("byte_bpe_50k.json"), by_word=True)
