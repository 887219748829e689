"""Queries over the crawler's API call log."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import crawl, documents
from undertone.plans import crawl as jobs
from undertone.sources.raw import RawTables
from undertone.sources.store import Store


def merge_source_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the four types of video source list, tagging each video with the first source that lists it."""
    responses = RawTables(spark, data_dir, checked=True).read("api_responses")
    return jobs.write_video_sources(Store(spark, store_dir), responses)


def source_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos in each type of source list, and how many were not found in an earlier source."""
    return crawl.source_contribution(RawTables(spark, data_dir).read("api_responses"))


def flatten_reply_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complete comment records from paginated responses, up to each video's first failed page."""
    return crawl.flatten_reply_pages(RawTables(spark, data_dir).read("api_responses"))


def land_crawled_videos(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write raw documents for listed videos not yet marked as done, and report which ones failed."""
    raw = RawTables(spark, data_dir, checked=True)
    store = Store(spark, store_dir)
    return jobs.land_crawled_videos(
        store, raw.read("api_responses"), raw.read("done_log")
    )


def nest_comments_by_video(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write nested JSON documents of at most 1000 comments each, then read them back and summarize them."""
    comments = RawTables(spark, data_dir, checked=True).read("raw_comments")
    written_documents = jobs.write_nested_comments(Store(spark, store_dir), comments)
    return documents.describe_comment_documents(written_documents)


def crawl_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API call outcomes by day and endpoint to show when the crawler is rate limited."""
    return crawl.summarize_call_outcomes(
        RawTables(spark, data_dir).read("api_responses")
    )
