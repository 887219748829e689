"""Queries that serve or precompute the web service's pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.operators import pages, scoring, serving
from undertone.queries.layers import Layers
from undertone.schemas import QUALITY, RANKS, SCORES
from undertone.sources.scratch import scratch_table

_VIDEO_CARD_COLUMNS = ("title", "category", "owner_name")


def top_videos(
    spark: SparkSession,
    data_dir: str,
    mode: str = "dynamic",
    category: str | None = None,
    size: int = pages.MAX_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the ranking, by default the top 1000 videos by dynamic score."""
    layers = Layers(spark, data_dir)
    scores = scratch_table(
        layers.unranked().select("bvid", "view_count", "quality_q", *SCORES.names)
    )
    video_cards = serving.with_serving_format(
        layers.videos().select("bvid", *_VIDEO_CARD_COLUMNS)
    )
    candidates = (
        scores.join(video_cards.select("bvid", "category"), "bvid")
        if category
        else scores
    )
    page = pages.get_ranking_page(candidates, mode, category, size, offset).drop(
        "category"
    )
    # Add ranks and display columns only to the page's rows (at most MAX_PAGE_SIZE, so safe to broadcast).
    return video_cards.join(
        F.broadcast(scoring.with_ranks_among(page, scores)), "bvid"
    ).select(
        "row_index",
        "bvid",
        *_VIDEO_CARD_COLUMNS,
        "view_count",
        "quality_q",
        *SCORES.names,
        *RANKS.names,
        "n_total"
    )


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for ranking pages in one job."""
    layers = Layers(spark, data_dir)
    return pages.serve_rank_requests(
        layers.read("page_requests"), layers.scored("category")
    )


def category_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's first ranking page for both the static and dynamic scores."""
    return pages.category_leaderboards(
        Layers(spark, data_dir).served("category", "title")
    )


def video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for video metadata, quality, scores and ranks in one job."""
    layers = Layers(spark, data_dir)
    details = layers.served(*_VIDEO_CARD_COLUMNS, "pubdate").selectExpr(
        "bvid",
        *_VIDEO_CARD_COLUMNS,
        "pubdate",
        "view_count",
        *QUALITY.names,
        *SCORES.names,
        *RANKS.names
    )
    return pages.serve_detail_requests(layers.read("page_requests"), details)


def comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for comment pages in one job."""
    layers = Layers(spark, data_dir)
    # Only stored videos have published comments. Filter the requests, as they are the smaller table.
    requests = serving.filter_by_videos(
        layers.read("page_requests"), layers.videos(), "request_id"
    )
    comments = scratch_table(serving.to_serving_comments(layers.analyzed()))
    return pages.serve_comment_requests(requests, comments)


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first comment page in all four sort orders."""
    return pages.top_comments_per_video(Layers(spark, data_dir).analyzed())
