"""End-to-end tests of each corpus pipeline stage, including edge-case rows."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, output_dir, docs):
    """Write documents to Parquet with one language (null for a few) and three rotating sources."""
    records = [
        (
            doc_id,
            text,
            None if index % 9 == 8 else "xx",
            ["a", "b", None][index % 3],
            None,
        )
        for index, (doc_id, text) in enumerate(docs)
    ]
    docs_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, records))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    return docs_df


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input DataFrame of each pipeline stage, keyed by stage name."""
    inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, inputs.setdefault(name, docs), folder
        )

    stages = [capture_input(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def test_pipeline_removes_bad_content_and_preserves_clean_documents(
    spark, tmp_path, stage_inputs
):
    rng = random.Random(19)
    clean = {doc_id: random_text(rng, 100) for doc_id in range(300)}
    excerpt = " ".join(clean[2].split()[20:80])
    unique_text = "Quite " + random_text(rng, 100)
    injected = {
        300: clean[0],
        301: replace_random_words(rng, clean[1], 1),
        302: f"{excerpt}\n{unique_text}",
        303: "1 2",
    }
    docs_df = write_documents(
        spark, tmp_path, [*(clean | injected).items(), *edge_case_documents()]
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.columns == docs_df.columns for df in stage_inputs.values())
    raw, identified, deduplicated, trimmed, mixed = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_inputs.values()
    )
    assert raw.keys() - identified.keys() == {303, 9000, 9001, 9002}
    assert identified.keys() - deduplicated.keys() == {300, 301, 9004, 9010}
    assert trimmed.items() >= (clean | {302: f"\n{unique_text}"}).items()
    assert (
        stage_inputs["source_mixing"].filter(col("n_chars") != length("text")).isEmpty()
    )
    assert mixed.keys() < trimmed.keys()

    words_before, words_after = (
        sum(
            len(tokenize_words(row.text))
            for row in stage_inputs[name].filter("doc_id < 9000").collect()
        )
        for name in ("source_mixing", "packing")
    )
    assert words_before / 2 < words_after < words_before
    packed_ids_df = pieces_df.filter("start = 0").select("doc_id")
    assert_rows_equal(packed_ids_df, stage_inputs["packing"].select("doc_id"))


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
