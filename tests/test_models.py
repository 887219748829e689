"""Test text models on holdout accuracy and calibration against a NumPy reference. All text is synthetic."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Tokenizer

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.networks import write_onnx_model
from undertone.models import calibration, ngram, transformer
from undertone.models.features import with_features
from undertone.models.loading import load_model
from undertone.operators.evaluation import get_labelled_predictions
from undertone.queries import models
from undertone.queries.layers import Layers
from undertone.schemas import SENTIMENT


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    return write_onnx_model(tmp_path_factory.mktemp("network"))


def accuracy(predictions_df) -> float:
    return predictions_df.selectExpr("avg(int(predicted = is_positive))").first()[0]


def messages(spark, texts):
    return make_df(spark, "message string", [(text,) for text in texts]).coalesce(1)


def predict_probabilities(spark, model, texts) -> dict[str, float]:
    return dict(model.predict(messages(spark, texts)).collect())


def test_features_are_distinct_ngrams_per_text(spark):
    texts = [
        "",
        "a",
        "Ab",
        "abab",
        "ba😀",
        "😀𠀀ab",
        "不好看",
        "好看" * 300 + "吗",
        None,
    ]

    def extract_ngrams(text):
        text = (text or "").lower()
        return {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }

    df = messages(spark, texts).selectExpr("*", "-1.5D * length(message) AS number")
    vectors = dict(
        with_features(df, ["number"]).select("message", "text_features").collect()
    )
    ngram_indices = {text: set(vector.indices[:-1]) for text, vector in vectors.items()}
    for text, vector in vectors.items():
        assert list(vector.values) == [1.0] * len(extract_ngrams(text)) + [
            -1.5 * len(text or "")
        ]
    for left, right in combinations(texts, 2):
        assert len(ngram_indices[left] & ngram_indices[right]) == len(
            extract_ngrams(left) & extract_ngrams(right)
        )


def test_model_trained_on_human_labels_is_accurate_and_reloadable(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions_df = models.train_sentiment_model(spark, sample_dir, model_dir)
    assert accuracy(predictions_df) >= 0.78

    layers = Layers(spark, sample_dir)
    holdout_df = ngram.get_labelled_examples(layers.read("comment_labels")).where(
        "holdout"
    )
    assert_same_rows(
        load_model(spark, model_dir).predict(holdout_df),
        predictions_df.drop("predicted"),
    )

    analyzed_df = models.predict_comment_sentiment(spark, sample_dir, model_dir)
    assert collect_sorted_rows(analyzed_df, "rpid") == collect_sorted_rows(
        layers.comments(), "rpid"
    )
    labelled_df = analyzed_df.join(holdout_df, "rpid")
    assert (
        accuracy(
            labelled_df.selectExpr("is_positive", "sentiment_score > 0 AS predicted")
        )
        >= 0.78
    )
    scores_df = (
        analyzed_df.join(layers.comments(), "rpid")
        .select("message", "sentiment_score")
        .distinct()
    )
    assert scores_df.count() == scores_df.select("message").distinct().count()


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    labels_df = Layers(spark, awkward_dir).read("comment_labels")
    flipped_df = labels_df.selectExpr(
        "rpid", "message", "is_positive != holdout AS is_positive", "holdout"
    )
    flipped_df.write.parquet(str(tmp_path / "comment_labels.parquet"))
    actual, expected = (
        dict(
            collect_sorted_rows(
                models.train_sentiment_model(spark, folder), "rpid", "p_positive"
            )
        )
        for folder in (str(tmp_path), awkward_dir)
    )
    assert actual == pytest.approx(expected)


def test_model_trained_on_pseudo_labels_agrees_with_human_labels(spark, sample_dir):
    layers = Layers(spark, sample_dir)
    labelled_rpids = {
        rpid for (rpid,) in collect_sorted_rows(layers.read("comment_labels"), "rpid")
    }
    confidences = collect_sorted_rows(layers.analyzed(), "rpid", "confidence")
    predictions_df = models.adapt_model_to_comments(spark, sample_dir)
    assert predictions_df.first().n_train == sum(
        confidence > 0.7 and rpid not in labelled_rpids
        for rpid, confidence in confidences
    )
    assert accuracy(predictions_df) >= 0.8


@pytest.mark.parametrize("examples", [[], [("好看", True)]])
def test_model_returns_valid_probabilities_with_too_few_examples(spark, examples):
    model = ngram.train(make_df(spark, "message string, is_positive boolean", examples))
    assert all(
        0 < p < 1
        for p in predict_probabilities(spark, model, ["好看", "𠀀", ""]).values()
    )


def test_training_warns_only_when_not_converged(spark, caplog):
    examples_df = make_df(
        spark,
        "message string, is_positive boolean",
        [("好看", True), ("不好看", False), ("很好", True)] * 9,
    )
    ngram.train(examples_df)
    assert "converged" not in caplog.text
    ngram.train(examples_df, max_iterations=1)
    assert "hasn't converged" in caplog.text


def test_load_model_supports_custom_spark_ml_pipeline(spark, tmp_path):
    examples_df = make_df(
        spark, "message string, label double", [("so good", 1.0), ("so bad", 0.0)]
    )
    tokenizer = Tokenizer(inputCol="message", outputCol="words")
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=64)
    Pipeline(stages=[tokenizer, hashing_tf, NaiveBayes()]).fit(examples_df).save(
        str(tmp_path / "model")
    )
    probabilities = predict_probabilities(
        spark, load_model(spark, str(tmp_path / "model")), ["good", "bad"]
    )
    assert probabilities["good"] > 0.5 > probabilities["bad"]


def test_transformer_scores_full_text_in_token_windows(spark, network_dir):
    model = transformer.TransformerModel(
        spark, network_dir, window_tokens=6, batch_size=2
    )
    # Each window holds up to four characters plus two special tokens and is weighted by its length.
    expected = {
        "好": 1,
        "差差?": -2,
        "": 0,
        "好好好好差": (6 * 4 - 3) / 9,
        "?" * 8 + "差差": -4 * 2 / 16,
    }
    margins_df = model.with_margin(messages(spark, [*expected, "好"]))
    assert dict(margins_df.collect()) == pytest.approx(expected)


def test_transformer_returns_standard_sentiment_columns(
    spark, small_site_dir, network_dir
):
    analyzed_df = models.predict_comment_sentiment(
        spark, small_site_dir, network_dir, "network"
    )
    assert analyzed_df.columns == ["rpid", "bvid", *SENTIMENT.names]
    scores = dict(collect_sorted_rows(analyzed_df, "rpid", "sentiment_score"))
    assert scores == pytest.approx({1: math.tanh(0.5), 2: 0, 3: 0, 4: 0})


def test_fine_tuning_learns_domain_specific_sarcasm(spark, network_dir, tmp_path):
    phrases = [("好", True), ("差", False), ("好极了呵呵", False)]
    rows = [
        (f"{topic}{phrase}", is_positive)
        for topic in range(40)
        for phrase, is_positive in phrases
    ]
    base_model = load_model(spark, network_dir)
    examples_df = make_df(spark, "message string, is_positive boolean", rows)
    transformer.fine_tune(base_model, examples_df).save(str(tmp_path / "tuned"))

    unseen_texts = [f"配乐{phrase}" for phrase, _ in phrases]
    before = predict_probabilities(spark, base_model, unseen_texts)
    after = predict_probabilities(
        spark, load_model(spark, str(tmp_path / "tuned")), unseen_texts
    )
    assert [before[text] > 0.5 for text in unseen_texts] == [True, False, True]
    assert [after[text] > 0.5 for text in unseen_texts] == [True, False, False]


def assert_minimizes_loss(fit, margins, labels):
    """Assert that the regularized log loss over individual predictions has zero gradient at the fit."""
    margin = np.clip(margins, -10, 10)
    sign = np.where(labels, 1, -1)
    before = sign * margin
    after = sign * (fit.slope * margin + fit.intercept)
    residuals = sign / (1 + np.exp(after))
    assert fit.n_labelled == len(labels)
    assert (fit.slope, fit.intercept) == pytest.approx(
        (residuals @ margin, residuals.sum()), abs=1e-7
    )
    assert fit.loss_before == pytest.approx(np.logaddexp(0, -before).mean(), abs=1e-12)
    assert fit.loss_after == pytest.approx(np.logaddexp(0, -after).mean(), abs=1e-12)


def test_calibration_minimizes_loss_for_each_model(spark, data_dir):
    layers = Layers(spark, data_dir)
    predictions_pdf = get_labelled_predictions(
        layers.read("model_outputs"), layers.read("comment_labels")
    ).toPandas()
    fits = models.calibrate_model_confidence(spark, data_dir).collect()
    assert sorted(fit.model_name for fit in fits) == sorted(
        set(predictions_pdf.model_name)
    )
    for fit in fits:
        model_pdf = predictions_pdf[predictions_pdf.model_name == fit.model_name]
        assert_minimizes_loss(
            fit, model_pdf.margin.to_numpy(), model_pdf.is_positive.to_numpy()
        )


@pytest.mark.parametrize(
    "is_positive", ["margin > 0", "margin + sin(id) / 9 > 0.02", "false"]
)
def test_calibration_minimizes_loss_with_many_predictions_per_bin(spark, is_positive):
    predictions_df = spark.range(40_000).selectExpr(
        "'m' AS model_name",
        "pow(id / 2e4 - 1, 3) / 5 AS margin",
        f"{is_positive} AS is_positive",
    )
    predictions_pdf = predictions_df.toPandas()
    fit = calibration.calibrate(predictions_df).first()
    assert_minimizes_loss(
        fit, predictions_pdf.margin.to_numpy(), predictions_pdf.is_positive.to_numpy()
    )


def test_training_partition_count_scales_with_vector_size(spark, monkeypatch):
    message_sql = "if(id % 2 = 0 OR id % 7 = 0, '好看', '难听') || left(md5(string(id % 25)), 8) AS message"
    examples_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        message_sql, "id % 2 = 0 AS is_positive"
    )
    expected = predict_probabilities(spark, ngram.train(examples_df), ["好看", "难看"])
    original_fit = ngram.LogisticRegression.fit
    partition_sizes = []

    def fit_spy(estimator, vectors_df):
        partition_sizes.extend(
            n
            for _, n in vectors_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(ngram.LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(ngram, "VECTOR_BYTES_PER_TASK", 200_000)
    assert predict_probabilities(
        spark, ngram.train(examples_df), ["好看", "难看"]
    ) == pytest.approx(expected)
    assert sum(partition_sizes) == 4002 and max(partition_sizes) == 500
