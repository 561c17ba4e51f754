"""Test language identification on held-out texts in three synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterdeck.llm.language import (
    TrainingSettings,
    fit_language_model,
    identify_language,
    filter_by_language_score,
    load_language_model,
    save_language_model,
)
from tests.llm.corpora import documents, make_df, random_text

# The alphabets overlap, so that single words are often ambiguous.
ALPHABETS = {"aa": "aaabcdeeefgh", "bb": "abbbcdefffgh", "cc": "abcccdefgggé"}
LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(seed, count, lengths):
    rng = random.Random(seed)
    return [
        (random_text(rng, rng.choice(lengths), ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "aa"), ("", "zz"), ("123", "zz"), ("unlabelled text", None)]
    train_df = make_df(
        spark, generate_labelled_texts(0, 300, [30, 100]) + edge_cases, LABELLED_SCHEMA
    ).withColumn("label", F.lit("clash"))
    return fit_language_model(
        train_df,
        TrainingSettings(feature_bits=14, sample_per_language=200, workers=2, l1=0.05),
    )


def test_classifies_held_out_documents(spark, model):
    rows = identify_language(
        make_df(spark, generate_labelled_texts(1, 100, [40]), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.99


def assert_calibrated(spark, model):
    rows = identify_language(
        make_df(spark, generate_labelled_texts(2, 500, [2, 8]), LABELLED_SCHEMA), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert 0.6 < accuracy < 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)


def test_scores_are_calibrated(spark, model):
    assert_calibrated(spark, model)


def test_temperature_scaling_calibrates_underconfident_model(spark):
    low_lr_settings = TrainingSettings(feature_bits=14, epochs=1, workers=2, alpha=0.1)
    underconfident_model = fit_language_model(
        make_df(spark, generate_labelled_texts(0, 200, [30]), LABELLED_SCHEMA),
        low_lr_settings,
    )
    assert underconfident_model.temperature < 0.5
    assert_calibrated(spark, underconfident_model)


def test_l1_penalty_zeroes_some_observed_feature_weights(model):
    observed_weights = model.weights[model.idf < model.idf.max()]
    assert 0.05 < np.mean(observed_weights == 0) < 1


def test_scores_long_text_without_truncation_and_handles_edge_cases(spark, model):
    rng = random.Random(3)
    long_text = (
        f"{random_text(rng, 3000, ALPHABETS['aa'])} {random_text(rng, 60_000, 'cgé')}"
    )
    docs_df = documents(spark, [None, "", " 12 ?! 😀", long_text, long_text, "東"])
    rows = sorted(
        identify_language(
            docs_df.withColumns({"score": F.lit("x"), "lang": F.lit("aa")}), model
        ).collect()
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert (rows[3].lang_pred, rows[3].score) == ("cc", rows[4].score)
    assert rows[5].lang_pred in ALPHABETS and 0 < rows[5].score < 0.6


def test_learns_language_with_mostly_duplicate_rows(spark):
    train_df = make_df(
        spark,
        generate_labelled_texts(0, 60, [40]) + [("hhh", "aa")] * 30_000,
        LABELLED_SCHEMA,
    )
    model = fit_language_model(
        train_df, TrainingSettings(feature_bits=14, sample_per_language=60, workers=1)
    )
    predictions = identify_language(
        make_df(spark, generate_labelled_texts(1, 50, [40]), LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97


def test_save_and_load_preserves_predictions(spark, model, folder):
    save_language_model(spark, model, folder)
    docs_df = make_df(spark, generate_labelled_texts(4, 20, [2, 40]), LABELLED_SCHEMA)
    loaded_model = load_language_model(spark, folder)
    assert (
        identify_language(docs_df, loaded_model).collect()
        == identify_language(docs_df, model).collect()
    )


def test_handles_single_row_and_empty_training_sets(spark):
    docs_df = documents(spark, ["some text"])
    settings = TrainingSettings(feature_bits=10, epochs=1)
    for rows, expected in [([("word", "xx")], ("xx", 1)), ([], ("und", 0))]:
        model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA), settings)
        assert identify_language(docs_df, model).first()[2:] == expected
        assert filter_by_language_score(
            documents(spark, ["some text", "42", None]), model
        ).collect() == [(0, "some text")]
        assert identify_language(docs_df.limit(0), model).collect() == []
