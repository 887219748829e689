"""Jobs that build work lists and raw documents from the crawler's response log.

Documents are written as JSON Lines, since one file per document would create billions of small files.
"""

import logging

from pyspark.sql import DataFrame

from undertone import tables
from undertone.operators import crawl, documents
from undertone.schemas import NUMBERED_COMMENT_DOCUMENT
from undertone.sources.scratch import materialize
from undertone.sources.store import Store

log = logging.getLogger(__name__)


def write_video_sources(store: Store, responses: DataFrame) -> DataFrame:
    """Write the mapping from each video to its source list as JSON."""
    return store.replace(
        tables.VIDEO_SOURCES, crawl.merge_source_lists(responses), "json"
    )


def _get_pending_videos(
    responses: DataFrame, done_log: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    listed = materialize(
        crawl.with_done_flag(crawl.merge_source_lists(responses), done_log)
    )
    counts = listed.selectExpr(
        "count(*) AS listed",
        "count_if(is_done) AS skipped",
        "count_if(NOT is_done) AS pending",
    )
    return (
        listed.filter("NOT is_done").select("bvid", "aid", "source_tag"),
        counts.first().asDict(),
    )


def write_pending_videos(
    store: Store, responses: DataFrame, done_log: DataFrame
) -> dict[str, int]:
    """Write the work list for a restarted crawl. Returns the listed, skipped and pending counts."""
    pending, counts = _get_pending_videos(responses, done_log)
    store.replace(tables.PENDING_VIDEOS, pending)
    log.info("crawl work list: %s", counts)
    return counts


def land_crawled_videos(
    store: Store, responses: DataFrame, done_log: DataFrame
) -> DataFrame:
    """Write a video document and a comment document for each pending video with a detail response.

    A video's log entry and its two documents are committed atomically, so a restart skips exactly
    the landed videos and retries the failed ones. Returns the outcome for each pending video.
    """
    if tables.LANDED_LOG in store:
        done_log = done_log.union(store.read(tables.LANDED_LOG))
    pending, counts = _get_pending_videos(responses, done_log)
    attempts = materialize(crawl.with_crawl_results(pending, responses))
    landed = attempts.filter("detail IS NOT NULL")
    with store.transaction():
        store.append(tables.VIDEO_DOCUMENTS, crawl.video_documents(landed), "json")
        store.append(
            tables.COMMENT_DOCUMENTS, landed.select("bvid", "aid", "comments"), "json"
        )
        logged = store.append(tables.LANDED_LOG, landed.select("bvid"))
    log.info("landing: %s", {**counts, "landed": logged.count()})
    return crawl.landing_report(attempts)


def write_nested_comments(store: Store, raw_comments: DataFrame) -> DataFrame:
    """Write flat comments to the raw layer as nested JSON. Returns the documents read back from storage."""
    with store.transaction():
        store.create(tables.NESTED_COMMENTS, NUMBERED_COMMENT_DOCUMENT, "json")
        return store.append(
            tables.NESTED_COMMENTS, documents.nest_comments(raw_comments)
        )
