"""Queries that clean the raw videos and comments."""

from pyspark.sql import DataFrame, SparkSession

from undertone import tables
from undertone.operators import cleaning
from undertone.plans import cleaning as jobs
from undertone.queries.layers import Layers
from undertone.sources.scratch import scratch_table
from undertone.sources.store import Store


def clean_videos(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the cleaned video table, flattened and deduplicated to the latest valid record per video."""
    store = Store(spark, store_dir)
    jobs.write_cleaned_videos(store, Layers(spark, data_dir).read_checked("raw_videos"))
    return store.read(tables.CLEANED_VIDEOS)


def clean_comments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the cleaned comment table after stripping text noise, filtering by length and deduplicating."""
    store = Store(spark, store_dir)
    jobs.write_cleaned_comments(
        store, Layers(spark, data_dir).read_checked("raw_comments")
    )
    return store.read(tables.CLEANED_COMMENTS)


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each fetched comment and its length in code points."""
    raw_messages = (
        Layers(spark, data_dir)
        .read("raw_comments")
        .select("arrival_id", "message")
        .distinct()
    )
    return cleaning.with_clean_message(raw_messages).selectExpr(
        "*", "length(message) AS n_chars"
    )


def clean_comments_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments for on-demand analysis, deduplicating by video and text regardless of author."""
    cleaned = cleaning.clean_comments_online(
        Layers(spark, data_dir).read("raw_comments")
    )
    return cleaned.select("arrival_id", "rpid", "bvid", "uid", "like_count", "message")


def rejected_videos(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw video records dropped during cleaning, each with its rejection reason."""
    store = Store(spark, store_dir)
    jobs.quarantine_rejected_videos(
        store, Layers(spark, data_dir, checked=True).read("raw_videos")
    )
    return store.read(tables.REJECTED_VIDEOS).select(
        "fetch_id", "bvid", "reason", "kept_fetch_id"
    )


def orphan_comments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the cleaned comments that a load would reject because their parent video is missing."""
    layers = Layers(spark, data_dir, checked=True)
    store = Store(spark, store_dir)
    jobs.split_orphan_comments(
        store, scratch_table(layers.comments()), layers.read("raw_videos")
    )
    return store.read(tables.REFUSED_COMMENTS).select("rpid", "bvid", "uid", "reason")
