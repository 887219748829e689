"""Jobs that write the cleaned layer from the raw tables or from the crawler's files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from undertone import tables
from undertone.operators import cleaning, documents
from undertone.operators.serving import cluster_by_video, with_orphan_reason
from undertone.operators.taxonomy import Taxonomy
from undertone.schemas import COMMENT_DOCUMENT, VIDEO_DOCUMENT
from undertone.sources.landing import read_document_files, write_document_files
from undertone.sources.scratch import materialize
from undertone.sources.store import Store, count_written

log = logging.getLogger(__name__)


def _replace_videos(store: Store, cleaned: DataFrame) -> int:
    with store.transaction():
        store.drop(tables.DELIVERED_VIDEOS)
        written = store.replace(tables.CLEANED_VIDEOS, cleaned)
    return count_written(tables.CLEANED_VIDEOS, written)


def _replace_comments(store: Store, cleaned: DataFrame) -> int:
    with store.transaction():
        store.drop(tables.DELIVERED_COMMENTS)
        written = store.replace(tables.CLEANED_COMMENTS, cluster_by_video(cleaned))
    return count_written(tables.CLEANED_COMMENTS, written)


def write_cleaned_videos(store: Store, raw_videos: DataFrame) -> int:
    """Overwrite the cleaned videos and return the row count."""
    return _replace_videos(store, cleaning.clean_videos(raw_videos))


def write_cleaned_comments(store: Store, raw_comments: DataFrame) -> int:
    """Overwrite the cleaned comments, clustered by video, and return the row count."""
    return _replace_comments(store, cleaning.clean_comments(raw_comments))


def parse_files(files: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read and parse files once. Returns the parsed documents and the unreadable files."""
    parse_results = documents.parse_bodies(files, schema).selectExpr(
        "file_id",
        "file_name",
        "doc",
        "is_readable",
        "if(is_readable, NULL, body) AS body",
    )
    parsed = materialize(parse_results)
    unreadable = parsed.filter("NOT is_readable").select("file_id", "file_name", "body")
    return parsed.filter("is_readable"), unreadable


def clean_video_files(store: Store, files: DataFrame) -> int:
    """Overwrite the cleaned videos from JSON files, quarantining unreadable files."""
    parsed, unreadable = parse_files(files, VIDEO_DOCUMENT)
    with store.transaction():
        store.replace(tables.UNREADABLE_VIDEO_FILES, unreadable)
        return _replace_videos(store, documents.clean_video_documents(parsed))


def clean_comment_files(store: Store, files: DataFrame) -> int:
    """Overwrite the cleaned comments from JSON files, quarantining unreadable files."""
    parsed, unreadable = parse_files(files, COMMENT_DOCUMENT)
    with store.transaction():
        store.replace(tables.UNREADABLE_COMMENT_FILES, unreadable)
        return _replace_comments(store, documents.clean_comment_documents(parsed))


def _repair(files: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    repaired = materialize(documents.repair_video_files(files, taxonomy))
    status_counts = repaired.selectExpr(
        *(
            f"count_if(status = '{status}') AS {status}"
            for status in documents.REPAIR_STATUSES
        )
    )
    log.info("category repair: %s", status_counts.first().asDict())
    return repaired


def repair_category_files(
    store: Store, files: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Write a copy of the readable video files with empty categories backfilled, leaving the input unchanged.

    The copy has the same columns as ``files``. Returns the repair status of each file.
    """
    repaired = _repair(files, taxonomy)
    store.replace(
        tables.REPAIRED_VIDEO_FILES,
        repaired.filter("status != 'error'").select(*files.columns),
    )
    return repaired.select("file_id", "status", "bvid", "tid", "category", "tname")


def repair_and_clean_videos(
    store: Store, input_dir: str, repaired_dir: str, taxonomy: Taxonomy
) -> DataFrame:
    """Write repaired JSON files to ``repaired_dir``, then overwrite the cleaned videos from them.

    Repaired file names are prefixed with ``file_id`` to preserve arrival order. Unreadable files
    are quarantined. Returns each file's ``file_id``, ``bvid`` and ``repair_status``.
    """
    repaired = _repair(read_document_files(store.spark, input_dir), taxonomy)
    write_document_files(
        repaired.filter("status != 'error'"),
        repaired_dir,
        "file_id || '-' || file_name",
    )
    with store.transaction():
        clean_video_files(store, read_document_files(store.spark, repaired_dir))
        store.append(tables.UNREADABLE_VIDEO_FILES, repaired.filter("status = 'error'"))
    return repaired.selectExpr("file_id", "bvid", "status AS repair_status")


def quarantine_rejected_videos(store: Store, raw_videos: DataFrame) -> DataFrame:
    """Write the full records rejected during cleaning, each with its rejection reason."""
    return store.replace(tables.REJECTED_VIDEOS, cleaning.rejected_videos(raw_videos))


def split_orphan_comments(
    store: Store, comments: DataFrame, raw_videos: DataFrame
) -> None:
    """Split cleaned comments into accepted and refused tables by whether they have a valid video."""
    flagged = with_orphan_reason(comments, raw_videos)
    with store.transaction():
        store.replace(
            tables.ACCEPTED_COMMENTS, flagged.filter("reason IS NULL").drop("reason")
        )
        store.replace(tables.REFUSED_COMMENTS, flagged.filter("reason IS NOT NULL"))
