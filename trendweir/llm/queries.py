"""Queries that run the operators on an archive's `documents`, `labels` and `embeddings` tables.

Each query covers its operator's full output, with checksums in place of texts and token ids.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from trendweir.llm import (
    backoff,
    jaccard,
    kd_search,
    language,
    mixing,
    quality,
    repeats,
    sharding,
)
from trendweir.llm.packing import pack_documents
from trendweir.llm.tokens import Encoder
from trendweir.sources.scratch import new_scratch_path

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_ID = 2


def read_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive's `documents` table."""
    return spark.read.parquet(f"{archive}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    docs = read_documents(spark, archive)
    clusters = jaccard.cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, archive: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, archive)
    model = language.fit_language_model(docs.filter(~_is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, archive: str) -> DataFrame:
    """Write 24 shuffled shards with equal row counts and return each document's location."""
    sharded = sharding.shuffle_into_shards(read_documents(spark, archive), shards=24)
    stored = sharding.write_shards(sharded, new_scratch_path(spark, "shards"))
    text_bytes = coalesce("text", lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, archive: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th vector, excluding itself.

    Vector components are quantized in steps of 1/1024.
    """

    def quantize(component: Column) -> Column:
        scaled = 1024 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = spark.read.parquet(f"{archive}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return kd_search.find_nearest_neighbours(
        kd_search.build_index(vectors), queries, k=10
    )


def repeated_passages(spark: SparkSession, archive: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    deduplicated = repeats.find_repeats(read_documents(spark, archive), min_bytes=50)
    retained_bytes = coalesce("kept", lit(b""))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length(retained_bytes) + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, archive: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the metadata of each piece."""
    return training_pieces(read_documents(spark, archive)).drop("token_ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level tokenizer, and add a checksum of each piece's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    encoder = Encoder.from_file(directory / _TOKENIZER_FILE, by_word=True)
    return pack_documents(docs, encoder, _EOS_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def document_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 25% of documents from training."""
    docs = read_documents(spark, archive)
    labels = spark.read.parquet(f"{archive}/labels.parquet").filter(~_is_held_out())
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Count words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    doc_stats = mixing.measure_documents(read_documents(spark, archive))
    weights = mixing.cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(doc_stats, weights, budgets=[1.5], max_epochs=2)
    sampled_words = (col("size") * col("copies")).alias("taken")
    with_copies = mixing.add_copy_counts(doc_stats, plan)
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def backoff_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return backoff.score_documents(read_documents(spark, archive), order=3)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
