"""Queries that train, calibrate and run sentiment models.

The output ``model_dir`` must not already exist. If omitted, the model is saved to a scratch directory.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from undertone.models import calibration, ngram, transformer
from undertone.models.loading import evaluate
from undertone.operators.evaluation import get_labelled_predictions
from undertone.plans import analysis
from undertone.queries.layers import Layers
from undertone.schemas import SENTIMENT
from undertone.sources.scratch import scratch_folder, scratch_table
from undertone.sources.store import Store


def _model_path(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or f"{scratch_folder(spark)}/model"


def _read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram.get_labelled_examples(
        Layers(spark, data_dir, checked=True).read("comment_labels")
    )


def calibrate_model_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's predicted probabilities against human labels."""
    layers = Layers(spark, data_dir)
    predictions = get_labelled_predictions(
        layers.read("model_outputs"), layers.read("comment_labels")
    )
    return calibration.calibrate(predictions)


def train_sentiment_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train an n-gram model on human labels, save it and evaluate it on the holdout set."""
    labelled_examples = _read_labelled_examples(spark, data_dir)
    model = ngram.train(labelled_examples.filter("NOT holdout"))
    model.save(_model_path(spark, model_dir))
    return evaluate(model, labelled_examples.filter("holdout"))


def adapt_model_to_comments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train an n-gram model on pseudo-labels, save it and evaluate it on human labels.

    The pseudo-labels are the current model's high-confidence predictions.
    """
    layers = Layers(spark, data_dir, checked=True)
    training_examples = scratch_table(
        ngram.get_pseudo_labelled_examples(
            layers.analyzed(), layers.read("comment_labels")
        )
    )
    model = ngram.train(training_examples)
    model.save(_model_path(spark, model_dir))
    return evaluate(model, _read_labelled_examples(spark, data_dir)).selectExpr(
        "rpid",
        "is_positive",
        f"{training_examples.count()}L AS n_train",
        "p_positive",
        "predicted",
    )


def predict_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    saved_model: str | None = None,
    model_name: str = "ngram",
    store_dir: str | None = None,
    chunk_size: int = analysis.COMMENTS_PER_CHUNK,
) -> DataFrame:
    """Run resumable batch inference on all cleaned comments with any saved text model.

    If ``saved_model`` is omitted, a model is first trained on the human labels and saved in the
    store, so that a resumed run uses the same model.
    """
    store = Store(spark, store_dir)
    if saved_model is None:
        saved_model = store.note(f"model.{model_name}")
    if saved_model is None:
        saved_model = store.folder.path_of(f"models/{uuid.uuid4().hex}")
        ngram.train(
            _read_labelled_examples(spark, data_dir).filter("NOT holdout")
        ).save(saved_model)
        store.set_note(f"model.{model_name}", saved_model)
    comments = Layers(spark, data_dir, checked=True).comments()
    predictions = analysis.analyze_with_model(
        store, comments, saved_model, model_name, chunk_size=chunk_size
    )
    return predictions.select("rpid", "bvid", *SENTIMENT.names)


def fine_tune_pretrained_model(
    spark: SparkSession,
    data_dir: str,
    pretrained_dir: str,
    model_dir: str | None = None,
) -> DataFrame:
    """Fine-tune a pretrained transformer on human labels, save it and evaluate it on the holdout set."""
    labelled_examples = _read_labelled_examples(spark, data_dir)
    base_model = transformer.TransformerModel(spark, pretrained_dir)
    tuned_model = transformer.fine_tune(
        base_model, labelled_examples.filter("NOT holdout")
    )
    tuned_model.save(_model_path(spark, model_dir))
    return evaluate(tuned_model, labelled_examples.filter("holdout"))
