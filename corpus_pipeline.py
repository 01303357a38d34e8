"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the `documents`
schema. Each stage's output is materialized to shared storage to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from trendweir.llm import jaccard, language, mixing, repeats
from trendweir.llm.queries import SOURCE_WEIGHTS, read_documents, training_pieces
from trendweir.sources.scratch import materialize, new_scratch_path, scratch_scope

# Target size of the mix, as a fraction of the cleaned corpus's word count.
MIX_BUDGET = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or miss the 0.5 language confidence threshold."""
    return language.filter_by_language(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, then drop blank documents."""
    deduped_df = repeats.remove_repeats(docs, min_bytes=50).filter(
        col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample each source towards its target weight, without replacement."""
    doc_stats_df = mixing.measure_documents(docs)
    weights_df = mixing.cyclic_weights(doc_stats_df, SOURCE_WEIGHTS)
    return mixing.apply_mix(
        docs, mixing.plan_mix(doc_stats_df, weights_df, [MIX_BUDGET], max_epochs=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks packed into 4,096-token sequences."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on an archive's `documents` table and return the packed chunks.

    The first stage drops null and blank texts, and the second drops duplicate rows. A null source
    is treated as its own source, extra columns pass through, and empty input yields no chunks.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
