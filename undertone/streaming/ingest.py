"""Streaming ingestion of crawler output. See ``start_stream`` for ``interval``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from undertone import tables
from undertone.operators import cleaning, crawl, documents
from undertone.operators.selection import find_new_rows
from undertone.plans.cleaning import parse_files
from undertone.schemas import VIDEO_WITH_FILE_ID, VIDEO_DOCUMENT
from undertone.sources.landing import list_document_files, stream_document_files
from undertone.sources.store import Store
from undertone.streaming.runner import append_deduplicated, start_stream


def follow_video_files(
    store: Store, folder: str, files_per_batch: int, interval: str | None = None
) -> StreamingQuery:
    """Upsert cleaned videos, keeping the highest ``file_id`` per video regardless of arrival order.

    Without an ``interval``, only the files present at startup are processed, so they are listed once.
    """
    initial_listing = None if interval else list_document_files(store.spark, folder)

    def upsert_batch(batch_df: DataFrame) -> None:
        parsed, unreadable = parse_files(batch_df, VIDEO_DOCUMENT)
        empty_files = (
            initial_listing or list_document_files(store.spark, folder)
        ).empty_files
        if tables.UNREADABLE_VIDEO_FILES in store:
            empty_files = find_new_rows(
                store.read(tables.UNREADABLE_VIDEO_FILES), empty_files, "file_name"
            )
        store.append(tables.UNREADABLE_VIDEO_FILES, unreadable.unionByName(empty_files))
        videos = documents.clean_video_documents(parsed)
        store.upsert(tables.CLEANED_VIDEOS, videos, ["bvid"], newest_by="file_id")

    store.ensure(tables.CLEANED_VIDEOS, VIDEO_WITH_FILE_ID)
    files = stream_document_files(
        store.spark,
        folder,
        files_per_batch,
        initial_listing is not None and initial_listing.is_plain,
    )
    return start_stream(store, tables.CLEANED_VIDEOS, files, upsert_batch, interval)


def stream_comments(
    store: Store, raw_comments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Clean and append comments, deduplicating on ``rpid`` and keeping the first arrival."""
    valid_comments = cleaning.select_comment_columns(
        cleaning.filter_valid_comments(raw_comments), "arrival_id"
    )
    return append_deduplicated(
        store, tables.CLEANED_COMMENTS, valid_comments, "rpid", ["arrival_id"], interval
    )


def queue_listed_videos(
    store: Store,
    responses: DataFrame,
    completed_videos: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each video's first listing to the crawl queue, excluding completed videos."""
    listings = crawl.extract_listings(responses).select(
        "bvid", "call_id", "slot", "aid", "source_tag"
    )
    return append_deduplicated(
        store,
        tables.CRAWL_QUEUE,
        listings,
        "bvid",
        ["call_id", "slot"],
        interval,
        unless_in=completed_videos,
    )
