"""Compare queries over the sample archive with SQL or plain Python reference implementations."""

import os
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import tokenize_words
from tests.llm.test_backoff import reference_ngram_counts, ngrams, reference_score
from tests.llm.test_repeats import reference_repeats
from tests.support import assert_rows_equal, rows
from trendweir.llm import queries
from trendweir.sql_twins import build_equivalent_sql


@pytest.fixture(scope="module")
def archive(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(archive):
    return rows(
        pq.read_table(f"{archive}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.nearest_embeddings]
)
def test_query_matches_equivalent_sql(spark, archive, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{archive}/{name}.parquet").create_view(name)
        expected = connection.sql(build_equivalent_sql(query)).to_arrow_table()
    actual_df = query(spark, archive)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)


def test_repeated_passages(spark, archive, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in reference_repeats(docs, 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, archive), expected)


def test_backoff_scores(spark, archive, docs):
    counts = reference_ngram_counts(docs, 3)
    expected = [
        reference_score(doc_id, text, counts, ngrams(text, 3), 3)
        for doc_id, text in docs
    ]
    assert_rows_equal(queries.backoff_scores(spark, archive), expected)


def test_shuffled_shards(spark, archive, docs):
    actual_df = queries.shuffled_shards(spark, archive)
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = [
        (id_, len(data) + 8, zlib.crc32(data), "rows", None)
        for id_, data in encoded_docs
    ]
    assert_rows_equal(actual_df.drop("shard", "slot"), expected)
    sizes = dict(actual_df.groupBy("shard").count().collect())
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_packed_pieces(spark, archive, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    )
    token_ids = {
        id_: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for id_, text in docs
    }
    pieces = queries.packed_pieces(spark, archive).collect()
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], dtype="<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.985 * 4096 * len({piece.sequence_id for piece in pieces})


def test_source_mix(spark, archive, docs):
    mixed_pdf = queries.source_mix(spark, archive).toPandas()
    word_counts = {doc_id: len(tokenize_words(text)) for doc_id, text in docs}
    assert mixed_pdf.set_index("doc_id")["size"].to_dict() == word_counts
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    source_stats = mixed_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * sum(word_counts.values()))
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
