"""Test the language identification model's held-out accuracy, sparsity and calibration."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from trendweir.llm.ftrl import Ftrl, fit_temperature, softmax
from trendweir.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from trendweir.llm.queries import document_languages, read_documents

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti na",
    "bb": "ka ro me lü schi na",
    "cc": "да не по ра 語 文",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(rng, lang, n_words):
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, lang, 20), lang)
        for lang in ["aa"] * 100 + ["bb", "cc"] * 30
    ]
    return create_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "aa"), ("12", "dd"), ("ka", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_clashing_columns(labelled), sample_per_language=40)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = document_languages(spark, sf_dir).join(
        read_documents(spark, sf_dir), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    accuracy, confidence = (
        predictions_df.filter("held_out").agg(avg(is_correct), avg("score")).first()
    )
    assert accuracy > 0.97
    assert abs(confidence - accuracy) < 0.05


def test_prediction_uses_full_text_without_shuffle(spark, model):
    rng = random.Random(8)
    mostly_bb = f"{generate_text(rng, 'aa', 3)} " * 2000 + generate_text(
        rng, "bb", 40_000
    )
    docs = [
        (1, generate_text(rng, "aa", 9).upper()),
        (2, mostly_bb),
        (3, generate_text(rng, "cc", 2)),
    ]
    predictions_df = identify_languages(create_documents_df(spark, docs), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(1, "aa"), (2, "bb"), (3, "cc")]
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_scores_all_edge_case_rows(spark, model):
    docs = [*edge_case_documents(), (1, "12 + 3 = 😀")]
    docs_df = with_clashing_columns(create_documents_df(spark, docs)).withColumn(
        "score", lit("old")
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.filter(col("score").between(0, 1)).count() == len(docs)
    undetermined_df = predictions_df.filter(col("lang_pred") == "und").select(
        "doc_id", "score"
    )
    assert_rows_equal(
        undetermined_df, [(doc_id, 0.0) for doc_id in (1, 9000, 9001, 9002, None)]
    )


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    docs = [
        (1, "kakiku tatina"),
        (2, "romelü schiro"),
        (3, "ξψω"),
        (4, None),
        (5, "42"),
    ]
    docs_df = create_documents_df(spark, docs)
    assert_rows_equal(filter_by_language(docs_df, model), docs[:2])
    assert_rows_equal(filter_by_language(docs_df, model, languages=["bb"]), docs[1:2])


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(5), sample_per_language=40)
    assert refit_model.languages == model.languages == ("aa", "bb", "cc")
    assert np.array_equal(refit_model.weights, model.weights)


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparser_model = fit_language_model(labelled, 40, Ftrl(l1=1.0))
    assert (
        0
        < np.count_nonzero(sparser_model.weights)
        < np.count_nonzero(model.weights) / 2
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(9)
    logits = 6 * rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits / 3)).argmax(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.05)


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            create_df(spark, LABELLED_SCHEMA, [("ka", str(i)) for i in range(300)])
        )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs_df = create_documents_df(spark, [(1, "ka")])
    assert_rows_equal(identify_languages(docs_df, empty_model), [(1, "ka", "und", 0.0)])
    assert_rows_equal(filter_by_language(docs_df, empty_model), [])
    assert_rows_equal(identify_languages(create_documents_df(spark, []), model), [])
