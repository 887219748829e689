"""Queries for on-demand analysis of user-requested videos."""

from pyspark.sql import DataFrame, SparkSession

from undertone import tables
from undertone.operators import ondemand, quality, scoring
from undertone.operators.serving import to_serving_scores
from undertone.plans import ondemand as jobs
from undertone.plans import serving
from undertone.queries.layers import Layers
from undertone.schemas import RANKS, SCORES
from undertone.session import run_concurrently
from undertone.sources.scratch import materialize
from undertone.sources.store import Store


def triage_analyze_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's video ID and classify it as cached, new, not found or invalid."""
    layers = Layers(spark, data_dir)
    requests = layers.read("analyze_requests")
    fetched_videos = layers.read("ondemand_videos")
    return ondemand.classify_requests(requests, layers.videos(), fetched_videos)


def comment_quality_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online variant of the quality coefficient for each video fetched on demand."""
    layers = Layers(spark, data_dir)
    video_ids = layers.read("ondemand_videos").select("bvid").distinct()
    return quality.with_online_quality(video_ids, layers.online_comments())


def score_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new on-demand videos, normalizing by the counter ranges of the crawled videos."""
    new_scores = Layers(spark, data_dir).new_scores()
    return new_scores.select("bvid", "quality_q", "comment_count_used", *SCORES.names)


def estimate_new_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each new video's rank among the crawled videos without computing a full ranking."""
    layers = Layers(spark, data_dir)
    crawled_scores, new_scores = run_concurrently(
        spark,
        lambda: materialize(layers.unranked().select(*SCORES.names)),
        lambda: materialize(layers.new_scores().select("bvid", *SCORES.names)),
    )
    return scoring.with_estimated_ranks(new_scores, crawled_scores).select(
        "bvid", *RANKS.names
    )


def analyze_on_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Serve analysis requests, reusing stored results and scoring, ranking and storing new videos."""
    layers = Layers(spark, data_dir, checked=True)
    store = layers.serving_store(store_dir)
    return jobs.analyze_on_demand(
        store, layers.read("analyze_requests"), layers.fetched()
    )


def rerank_all(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute exact ranks for all stored scores and flag the ranks that changed.

    If the scores table is missing, it is first initialized with the crawled videos and the new
    on-demand videos, using estimated ranks for the latter.
    """
    layers = Layers(spark, data_dir, checked=True)
    store = Store(spark, store_dir)
    if tables.VIDEO_SCORES not in store:
        crawled_scores, new_scores = run_concurrently(
            spark,
            lambda: materialize(layers.scored()),
            lambda: materialize(layers.new_scores()),
        )
        ranked_new_scores = scoring.with_estimated_ranks(new_scores, crawled_scores)
        store.replace(
            tables.VIDEO_SCORES,
            to_serving_scores(crawled_scores).union(
                to_serving_scores(ranked_new_scores)
            ),
        )
    crawled_videos = layers.videos().selectExpr("bvid", "false AS is_new")
    reranked = (
        serving.rerank_all(store)
        .join(crawled_videos, "bvid", "left")
        .fillna({"is_new": True})
    )
    return reranked.select("bvid", "is_new", *SCORES.names, *RANKS.names, "changed")
