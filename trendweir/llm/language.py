"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents, and the weights are fitted on a
bounded sample of them. Feature hashing fixes the model's size, and it is broadcast for inference.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    create_map,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from trendweir.llm.arrays import (
    unique_counts,
    to_list_array,
    parent_indices,
    segment_sums,
)
from trendweir.llm.ftrl import Example, Ftrl, CsrMatrix, fit_temperature, softmax
from trendweir.llm.shipping import broadcast_model
from trendweir.llm.texts import code_points, split_batches

UNDETERMINED = "und"

# Maximum number of documents per language used to fit the weights and the temperature.
SAMPLE_PER_LANGUAGE = 1000

# Weights take 1 MB per language, so this caps the model size. More labels raise an error.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS

# Every n-th sampled document is held out from training for calibration.
_CALIBRATION_STRIDE = 5

# Keeps batches small enough to pack a row index and a feature index into 32 bits.
_BATCH_BYTES = 128 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one row of feature weights per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and calibrated probability. Runs in a task."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            features = _tf_idf(_ngram_counts(texts), self.idf)
            has_letters = np.diff(features.offsets) > 0
            probs = softmax(
                features.logits(self.weights)[has_letters] / self.temperature
            )
            label_indices[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    learner: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Up to `sample_per_language` distinct texts per language are sampled by hash and featurized
    without truncation. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(make_valid_utf8("text").alias("text"), "lang")
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    text_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(text_counts))
    if not languages:
        return LanguageModel(
            (), np.ones(_NUM_FEATURES), np.zeros((0, _NUM_FEATURES)), 1.0
        )

    idf = _inverse_document_frequencies(labelled)
    sample = _collect_features(
        _sample_per_language(labelled, text_counts, sample_per_language, seed), idf
    )
    train_keys = [key for key in sorted(sample) if key[0] % _CALIBRATION_STRIDE]
    holdout_keys = sorted(sample.keys() - train_keys)

    def encode_labels(keys: list[tuple[int, str]]) -> np.ndarray:
        return np.array([languages.index(lang) for _, lang in keys], dtype=np.int64)

    shape = len(languages), _NUM_FEATURES
    weights = learner.fit(
        [sample[key] for key in train_keys], encode_labels(train_keys), shape, seed
    )
    logits = [CsrMatrix.stacked([sample[key]]).logits(weights) for key in holdout_keys]
    temperature = fit_temperature(
        np.reshape(logits, (-1, len(languages))), encode_labels(holdout_keys)
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, predicted from the full text alone, without a shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows, including duplicates, are
    preserved with their other columns; existing `lang_pred` or `score` columns are overwritten.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    Rows are unchanged. `languages` defaults to all languages in the model. `und` is never kept.
    """
    prediction = _predict_language(docs.sparkSession, model)
    allowed_languages = [
        name for name in model.languages if languages is None or name in languages
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(spark, model)

    @arrow_udf("lang_pred string, score double")
    def guess_language(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays(
            [model_broadcast.value.predict(batch["text"]) for batch in batches]
        )

    return guess_language(make_valid_utf8("text"))


def _ngram_counts(texts: pa.Array) -> CsrMatrix:
    """Count hashed character n-grams per text, over lowercased words and their boundaries."""
    codepoints, offsets = code_points(pc.utf8_lower(texts))
    letters = np.insert(
        codepoints * np.strings.isalpha(codepoints.view("U1")), offsets, 0
    )
    is_letter = letters != 0
    row_bits = (
        parent_indices(offsets + np.arange(len(offsets))).astype(np.uint32)
        << _FEATURE_BITS
    )

    entries = []
    hashes = np.zeros_like(letters)
    is_within_word = is_letter
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        count = max(len(letters) - max(n - 1, 1), 0)
        hashes = (hashes[:count] + letters[n - 1 :][:count] + np.uint32(n)) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> np.uint32(15)
        if n == 2:
            is_within_word = is_letter[:count] | is_letter[1:]
        elif n > 2:
            is_within_word = is_within_word[:count] & is_letter[n - 2 :][:count]
        keys = row_bits[:count] | hashes >> np.uint32(32 - _FEATURE_BITS)
        entries.append(keys[is_within_word[:count]])

    keys, occurrences = unique_counts(np.concatenate(entries))
    row_offsets = np.searchsorted(
        keys >> _FEATURE_BITS, np.arange(len(offsets), dtype=np.uint32)
    )
    return CsrMatrix(
        (keys & (_NUM_FEATURES - 1)).astype(np.int64), occurrences, row_offsets
    )


def _tf_idf(counts: CsrMatrix, idf: np.ndarray) -> CsrMatrix:
    """Compute TF-IDF with log-scaled term frequencies and L2-normalized rows."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.columns]
    norms = np.sqrt(segment_sums(values**2, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        doc_counts = np.zeros(_NUM_FEATURES + 1, dtype=np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            np.add.at(doc_counts, _ngram_counts(batch["text"]).columns, 1)
            doc_counts[-1] += len(batch)
        feature_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": feature_ids, "holders": doc_counts[feature_ids]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_counts = np.zeros(_NUM_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _sample_per_language(
    docs: DataFrame, text_counts: dict[str, int], sample_size: int, seed: int
) -> DataFrame:
    """Return the `sample_size` lowest-hash texts per language, with their rank in `place`."""
    # Prefilter with a loose hash threshold to keep nearly all texts out of the shuffle.
    fractions = {
        lang: (1.2 * sample_size + 30) / count for lang, count in text_counts.items()
    }
    fraction = create_map(*(lit(item) for pair in fractions.items() for item in pair))[
        col("lang")
    ]
    hashed_docs = docs.withColumn("draw", xxhash64(lit(seed), "text"))
    candidates = hashed_docs.filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    ).dropDuplicates(["lang", "draw"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= sample_size)


def _collect_features(
    sample: DataFrame, idf: np.ndarray
) -> dict[tuple[int, str], Example]:
    """Collect each sampled text's features as zero-copy views, keyed by (rank, language)."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            features, values, offsets = _tf_idf(_ngram_counts(batch["text"]), idf)
            list_arrays = to_list_array(
                features.astype(np.int32), offsets
            ), to_list_array(values, offsets)
            names = ["place", "lang", "features", "values"]
            yield pa.record_batch([batch["place"], batch["lang"], *list_arrays], names)

    schema = "place int, lang string, features array<int>, values array<float>"
    columns = sample.mapInArrow(featurize, schema).toArrow().columns
    return {
        (rank.as_py(), lang.as_py()): (
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        for rank, lang, features, values in zip(*columns, strict=True)
    }
