"""Dashboard reporting queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import reports
from undertone.queries.layers import Layers
from undertone.schemas import RANKS

DEFAULT_AS_OF = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count, mean comment quality and mean dynamic score per category."""
    return reports.category_stats(Layers(spark, data_dir).unranked("category"))


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall video, comment, category and label counts, plus mean quality and views."""
    layers = Layers(spark, data_dir)
    return reports.overview(layers.unranked("category"), layers.analyzed())


def video_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each video's short title, counts, quality band, rank change and radar chart values."""
    return reports.video_display_columns(
        Layers(spark, data_dir).scored("title", "duration")
    )


def comment_display_times(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Format each comment's posting time in the site's time zone and relative to ``as_of``."""
    return reports.comment_display_times(
        Layers(spark, data_dir).read("raw_comments"), as_of
    )


def rank_movers(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the videos with the largest rank gains and drops after reweighting by comment quality."""
    serving_videos = Layers(spark, data_dir).served("title", "category")
    ranked_videos = serving_videos.selectExpr(
        "bvid", "title", "category", "view_count", "quality_q", *RANKS.names
    )
    return reports.rank_movers(ranked_videos, size)


def movers_mean_quality(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Compare mean comment quality between the videos with the largest rank gains and drops."""
    ranked_videos = (
        Layers(spark, data_dir).scored().select("bvid", "quality_q", "rank_change")
    )
    return reports.movers_mean_quality(ranked_videos, size)


def quality_vs_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between comment quality and rank change per category."""
    return reports.quality_vs_rank_change(Layers(spark, data_dir).scored("category"))


def quality_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned video counts for the scatter plot of comment quality against rank change."""
    return reports.quality_scatter(Layers(spark, data_dir).scored("category"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics across videos for the quality coefficient and its three components."""
    return reports.quality_summary(Layers(spark, data_dir).quality())
