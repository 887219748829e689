"""Queries for video scoring, ranking and rank sensitivity analysis."""

from pyspark.sql import DataFrame, SparkSession

from undertone import tables
from undertone.operators import evaluation, quality, scoring
from undertone.queries.layers import Layers
from undertone.schemas import QUALITY, RANKS, SCORES
from undertone.sources.store import Store


def comment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's comment quality coefficient and its tone, consistency and depth components."""
    return Layers(spark, data_dir).quality()


def static_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five engagement counters across all videos and combine them into the static score."""
    return scoring.compute_static_scores(Layers(spark, data_dir).counters()).drop(
        *scoring.SCORED_COUNTERS
    )


def dynamic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each video's six dynamic score weights from its comment quality."""
    layers = Layers(spark, data_dir)
    return scoring.compute_dynamic_weights(layers.videos(), layers.quality())


def score_videos(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute static and dynamic scores and ranks, and write them to the scored videos table."""
    store = Store(spark, store_dir)
    store.replace(
        tables.SCORED_VIDEOS, Layers(spark, data_dir, checked=True).scored_in_full()
    )
    scored_videos = store.read(tables.SCORED_VIDEOS)
    return scored_videos.selectExpr(
        "bvid", "category", *QUALITY.names, *SCORES.names, *RANKS.names
    )


def model_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how switching sentiment models changes each video's quality and dynamic rank."""
    layers = Layers(spark, data_dir)
    return evaluation.model_rank_shift(layers.counters(), layers.read("model_outputs"))


def quality_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dynamic ranking's sensitivity to the quality coefficient's hand-picked weights."""
    layers = Layers(spark, data_dir)
    return evaluation.quality_weight_sensitivity(layers.counters(), layers.quality())


def quality_from_top_comments(
    spark: SparkSession, data_dir: str, size: int = 300
) -> DataFrame:
    """Compare quality computed from each video's most-liked comments with that from all its comments."""
    return quality.quality_from_top_comments(Layers(spark, data_dir).sentiment(), size)
