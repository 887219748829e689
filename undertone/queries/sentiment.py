"""Queries over stored sentiment model predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import evaluation, reports, sentiment
from undertone.plans import analysis
from undertone.queries.layers import Layers
from undertone.schemas import SENTIMENT
from undertone.sources.scratch import materialize
from undertone.sources.store import Store

log = logging.getLogger(__name__)


def sentiment_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's raw logits to a sentiment score, confidence and three-class label."""
    outputs_df = Layers(spark, data_dir).read("model_outputs")
    return sentiment.sentiment_from_logits(outputs_df, "bvid", "like_count").drop(
        "margin"
    )


def analyze_comments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_name: str = sentiment.CURRENT_MODEL,
    threshold: float | None = None,
    chunk_size: int = analysis.COMMENTS_PER_CHUNK,
) -> DataFrame:
    """Add a model's sentiment prediction to each cleaned comment. The run is resumable."""
    layers = Layers(spark, data_dir, checked=True)
    store = Store(spark, store_dir)
    outputs_df = layers.read("model_outputs")
    analyzed_df = analysis.analyze_from_outputs(
        store, layers.comments(), outputs_df, model_name, threshold, chunk_size
    )
    return analyzed_df.select(
        "rpid", "bvid", "uid", "like_count", "message", *SENTIMENT.names
    )


def sentiment_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-model sanity report of totals, label shares, and score and confidence statistics."""
    return evaluation.sentiment_check_report(
        Layers(spark, data_dir).read("model_outputs")
    )


def video_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count, share and mean score per video and sentiment label."""
    return reports.label_distribution(Layers(spark, data_dir).sentiment())


def video_sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of comment sentiment scores for each video."""
    return reports.sentiment_histogram(Layers(spark, data_dir).sentiment())


def extreme_comments(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the most positive and most negative comments for manual review."""
    return evaluation.get_extreme_comments(Layers(spark, data_dir).analyzed(), size)


def sample_comments_by_label(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly sample comments per label for manual review, logging and skipping labels with too few."""
    comments_df = (
        Layers(spark, data_dir).analyzed().select("rpid", "message", *SENTIMENT.names)
    )
    sample_df = materialize(evaluation.sample_by_label(comments_df, size, seed))
    label_counts = dict(sample_df.select("sentiment_label", "n_in_label").collect())
    for label in sentiment.LABELS:
        if label_counts.get(label, 0) < size:
            log.warning(
                "too few %s comments to draw %d: %d",
                label,
                size,
                label_counts.get(label, 0),
            )
    return sample_df.filter(f"n_in_label >= {size:d}")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label shares and score spread of the retired and current models on the same comments."""
    return evaluation.model_comparison(Layers(spark, data_dir).read("model_outputs"))


def model_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label confusion matrix between the retired and current models."""
    return evaluation.model_label_confusion(
        Layers(spark, data_dir).read("model_outputs")
    )


def neutral_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's coverage and accuracy against human labels at ten neutral thresholds."""
    layers = Layers(spark, data_dir)
    predictions_df = evaluation.get_labelled_predictions(
        layers.read("model_outputs"), layers.read("comment_labels")
    )
    return evaluation.neutral_threshold_sweep(predictions_df)
