"""Streaming queries over folders of incoming JSON files or raw-table Parquet files.

Each query resumes from its checkpoint. With an ``interval`` such as ``"1 minute"`` it keeps
running; without one, it processes the available data and stops.
"""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.queries.layers import Layers
from undertone.sources.landing import read_done_log
from undertone.sources.raw import stream_raw
from undertone.sources.store import Store
from undertone.streaming import ingest, sentiment, serving

FILES_PER_BATCH = 10_000


def stream_video_files(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Update the cleaned videos as JSON files arrive."""
    return ingest.follow_video_files(
        Store(spark, store_dir), folder, files_per_batch, interval
    )


def stream_clean_comments(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Clean, deduplicate and store raw comments as they arrive."""
    comments = stream_raw(spark, folder, "raw_comments", files_per_batch)
    return ingest.stream_comments(Store(spark, store_dir), comments, interval)


def stream_pending_videos(
    spark: SparkSession,
    folder: str,
    done_log: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Queue each newly listed video for crawling once, as API responses arrive."""
    responses = stream_raw(spark, folder, "api_responses", files_per_batch)
    crawled_videos = read_done_log(spark, done_log)
    return ingest.queue_listed_videos(
        Store(spark, store_dir), responses, crawled_videos, interval
    )


def stream_comment_sentiment(
    spark: SparkSession,
    comments_folder: str,
    outputs_folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Join the comment stream with a separate stream of model predictions."""
    comments = stream_raw(spark, comments_folder, "raw_comments", files_per_batch)
    predictions = stream_raw(spark, outputs_folder, "model_outputs", files_per_batch)
    store = Store(spark, store_dir)
    return sentiment.join_comments_with_predictions(
        store, comments, predictions, interval
    )


def stream_video_quality(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Update each video's quality coefficient as model predictions arrive."""
    predictions = stream_raw(spark, folder, "model_outputs", files_per_batch)
    return sentiment.follow_video_quality(
        Store(spark, store_dir), predictions, interval
    )


def stream_daily_labels(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Update each model's daily label counts and mean confidence as its predictions arrive."""
    predictions = stream_raw(spark, folder, "model_outputs", files_per_batch)
    return sentiment.follow_daily_labels(Store(spark, store_dir), predictions, interval)


def stream_leaderboard(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Update the top 20 videos by static score as raw videos arrive."""
    videos = stream_raw(spark, folder, "raw_videos", files_per_batch)
    return serving.follow_leaderboard(Store(spark, store_dir), videos, interval)


def stream_analyze_requests(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Process incoming analysis requests using the fetched videos and comments in ``data_dir``."""
    requests = stream_raw(spark, folder, "analyze_requests", files_per_batch)
    layers = Layers(spark, data_dir, checked=True)
    store = layers.serving_store(store_dir)
    return serving.process_requests(store, requests, layers.fetched(), interval)


def stream_waiting_requests(
    spark: SparkSession,
    requests_folder: str,
    fetches_folder: str,
    data_dir: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Process each analysis request once its video has been fetched, regardless of arrival order."""
    requests = stream_raw(spark, requests_folder, "analyze_requests", files_per_batch)
    layers = Layers(spark, data_dir, checked=True)
    fetched = replace(
        layers.fetched(),
        videos=stream_raw(spark, fetches_folder, "ondemand_videos", files_per_batch),
    )
    return serving.serve_when_fetched(
        layers.serving_store(store_dir), requests, fetched, interval
    )
