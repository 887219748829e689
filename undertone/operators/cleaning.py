"""Validation and deduplication rules that build the cleaned layer from raw videos and comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.text import clean_text, prevent_filter_pushdown
from undertone.functions.times import epoch_to_timestamp, parse_local_timestamp
from undertone.operators.marking import (
    build_unique_key_bitmaps,
    with_row_address,
    with_bitmap_flag,
)
from undertone.operators.selection import first_per_key, filter_by_batch_keys
from undertone.operators.skew import salted_join
from undertone.schemas import COMMENT, VIDEO
from undertone.sources.scratch import scratch_table

MIN_MESSAGE_LENGTH = 3
MAX_MESSAGE_LENGTH = 500
HAS_USABLE_LENGTH = (
    f"length(message) BETWEEN {MIN_MESSAGE_LENGTH} AND {MAX_MESSAGE_LENGTH}"
)
_POST_KEY = ("uid", "bvid", "message")

# Predicates a video record must satisfy, keyed by rejection reason.
VIDEO_REQUIREMENTS = {
    "no_bvid": "bvid IS NOT NULL",
    "no_views": "view_count > 0",
    "no_title": "title IS NOT NULL",
}


def flatten_videos(raw_videos: DataFrame) -> DataFrame:
    """Flatten the ``uploader`` and ``stat`` structs and convert ``pubdate`` to a timestamp."""
    flattened = raw_videos.selectExpr(
        "*", "uploader.mid AS owner_uid", "uploader.uname AS owner_name", "stat.*"
    )
    return flattened.drop("uploader", "stat").withColumn(
        "pubdate", epoch_to_timestamp("pubdate")
    )


def get_latest_valid_videos(
    videos: DataFrame, newest_by: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Return the latest valid flattened record per video. An invalid record never supersedes a valid one."""
    valid_videos = videos.filter(" AND ".join(VIDEO_REQUIREMENTS.values()))
    return first_per_key(valid_videos, ["bvid"], [F.desc(name) for name in newest_by])


def clean_videos(raw_videos: DataFrame) -> DataFrame:
    """Return one flattened row per video, from its latest record that has an id, a title and views."""
    return get_latest_valid_videos(flatten_videos(raw_videos)).selectExpr(*VIDEO.names)


def rejected_videos(raw_videos: DataFrame) -> DataFrame:
    """Return the records that ``clean_videos`` drops, with ``reason`` and ``kept_fetch_id``."""
    latest_valid = get_latest_valid_videos(flatten_videos(raw_videos)).selectExpr(
        "bvid", "fetch_id AS kept_fetch_id"
    )
    deduplicated = first_per_key(raw_videos, ["fetch_id"], ["fetched_at"])
    rejection_cases = " ".join(
        f"WHEN ({requirement}) IS NOT TRUE THEN '{reason}'"
        for reason, requirement in VIDEO_REQUIREMENTS.items()
    )
    return (
        salted_join(deduplicated, latest_valid, ["bvid"], "left", spread_by="fetch_id")
        .filter("fetch_id IS DISTINCT FROM kept_fetch_id")
        .selectExpr("*", "stat.view_count")
        .selectExpr(
            *raw_videos.columns,
            f"CASE {rejection_cases} ELSE 'superseded' END AS reason",
            "kept_fetch_id",
        )
    )


def with_clean_message(comments: DataFrame) -> DataFrame:
    return comments.withColumn(
        "message", prevent_filter_pushdown(clean_text("message"))
    )


def filter_valid_comments(comments: DataFrame) -> DataFrame:
    """Clean each message and keep the comments that have an id and a message within the length limits."""
    return with_clean_message(comments.filter("rpid IS NOT NULL")).filter(
        HAS_USABLE_LENGTH
    )


def first_fetches(
    comments: DataFrame, arrival: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Deduplicate comments by ``rpid``, keeping the first valid fetch."""
    return first_per_key(filter_valid_comments(comments), ["rpid"], arrival)


def deduplicate_posts(comments: DataFrame) -> DataFrame:
    """Remove spam by keeping only the earliest comment per user, video and message."""
    return first_per_key(comments, _POST_KEY, ["rpid"])


def select_comment_columns(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the cleaned comment columns and ``extra_cols``, converting ``ctime`` to a timestamp."""
    return comments.withColumn("ctime", epoch_to_timestamp("ctime")).selectExpr(
        *COMMENT.names, *extra_cols
    )


def clean_comments(
    comments: DataFrame, arrival: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Return valid comments, deduplicated by id and then by post key. ``arrival`` orders the fetches."""
    return select_comment_columns(deduplicate_posts(first_fetches(comments, arrival)))


def with_post_hash(comments: DataFrame) -> DataFrame:
    """Add ``post``, a hash of the post key used to find candidate duplicates without reading messages."""
    return comments.withColumn("post", F.xxhash64(*_POST_KEY))


def find_changed_comments(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows a batch inserts into (``comes`` is true) or deletes from the cleaned comments.

    Both inputs are Parquet tables of ``first_fetches`` with ``post``; ``history`` may span many batches.
    A fetch with a unique id and a unique post hash is always kept, so it skips the shuffle.
    """
    existing = with_row_address(history)
    incoming = with_row_address(batch)
    flagged = fetches = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    for key in ("rpid", "post"):
        flagged = with_bitmap_flag(
            flagged, build_unique_key_bitmaps(fetches, key), f"has_own_{key}"
        )
    is_unique = F.expr("has_own_rpid AND has_own_post")
    duplicate_candidates = scratch_table(
        flagged.filter(~is_unique).select(*batch.columns, "is_new")
    )
    unique_inserts = (
        flagged.filter(is_unique)
        .filter("is_new")
        .selectExpr(*batch.columns, "true AS comes")
    )
    return unique_inserts.unionByName(
        scratch_table(_recompute_affected_posts(duplicate_candidates))
    )


def _recompute_affected_posts(fetches: DataFrame) -> DataFrame:
    """Compute inserts and deletes by rerunning deduplication only on posts that share an ``rpid`` with the batch."""
    affected_posts = scratch_table(
        filter_by_batch_keys(fetches, fetches.filter("is_new"), "rpid")
        .select("post")
        .distinct()
    )
    affected_ids = salted_join(
        fetches.select("post", "rpid"),
        affected_posts,
        ["post"],
        "left_semi",
        spread_by="rpid",
    )
    candidates = scratch_table(filter_by_batch_keys(fetches, affected_ids, "rpid"))

    def deduplicate(df: DataFrame) -> DataFrame:
        return filter_by_batch_keys(
            deduplicate_posts(first_per_key(df, ["rpid"], ["arrival_id"])),
            affected_posts,
            "post",
        )

    before = deduplicate(candidates.filter("NOT is_new"))
    after = deduplicate(candidates)
    inserts = after.join(before, "arrival_id", "left_anti").withColumn(
        "comes", F.lit(True)
    )
    deletes = before.join(after, "arrival_id", "left_anti").withColumn(
        "comes", F.lit(False)
    )
    return inserts.unionByName(deletes).drop("is_new")


def clean_comments_online(comments: DataFrame) -> DataFrame:
    """Apply on-demand cleaning: keep the first valid comment per video and message, regardless of author."""
    return first_per_key(
        filter_valid_comments(comments), ["message", "bvid"], ["arrival_id"]
    )


def restore_text_times(df: DataFrame) -> DataFrame:
    """Parse the site-local ``time_text`` into a ``posted_at`` timestamp and add a parse ``status``."""
    return df.withColumn("posted_at", parse_local_timestamp("time_text")).selectExpr(
        "*",
        """CASE WHEN time_text IS NULL THEN 'missing'
                WHEN posted_at IS NULL THEN 'unreadable' ELSE 'parsed' END AS status""",
    )
