"""Approximate queries that trade a bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from undertone import tables
from undertone.operators import sketches
from undertone.queries.layers import Layers
from undertone.sources.store import Store


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each model's sentiment score and confidence."""
    return sketches.estimate_sentiment_quartiles(
        Layers(spark, data_dir).read("model_outputs")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comment and commenter counts per category and overall, before cleaning."""
    layers = Layers(spark, data_dir)
    return sketches.estimate_distinct_counts(
        layers.read("raw_comments"), layers.videos()
    )


def approx_new_ranks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a fixed-size summary of crawled video scores and use it to estimate new videos' ranks."""
    layers = Layers(spark, data_dir, checked=True)
    store = Store(spark, store_dir)
    store.replace(tables.SCORE_SUMMARY, sketches.score_summary(layers.unranked()))
    return sketches.estimate_ranks_from_summary(
        layers.new_scores(), store.read(tables.SCORE_SUMMARY)
    )


def approx_frequent_messages(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequently repeated messages (copy-paste spam) across all comments."""
    return sketches.find_frequent_messages(
        Layers(spark, data_dir).read("raw_comments"), share
    )
