"""Transformations that prepare data for the three serving tables and for anonymized export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.identifiers import pseudonymize
from undertone.operators.cleaning import VIDEO_REQUIREMENTS, flatten_videos
from undertone.operators.skew import salted_join
from undertone.schemas import SENTIMENT, VIDEO, VIDEO_SCORE

# Maximum text lengths in the serving schema, in code points.
TITLE_WIDTH = 250
DESCRIPTION_WIDTH = 5000
NAME_WIDTH = 100

_VIDEO_COLUMN_EXPRS = {
    "aid": "coalesce(aid, 0)",
    "category": "coalesce(category, '')",
    "title": f"left(coalesce(title, ''), {TITLE_WIDTH})",
    "description": f"left(coalesce(description, ''), {DESCRIPTION_WIDTH})",
    "tname": "coalesce(tname, '')",
    "owner_name": f"left(coalesce(owner_name, ''), {NAME_WIDTH})",
}


def with_serving_format(videos: DataFrame) -> DataFrame:
    """Apply the serving defaults and length limits to whichever video columns are present."""
    return videos.selectExpr(
        *(f"{_VIDEO_COLUMN_EXPRS.get(c, c)} AS {c}" for c in videos.columns)
    )


def to_serving_videos(videos: DataFrame) -> DataFrame:
    return with_serving_format(videos.selectExpr(*VIDEO.names))


def to_serving_scores(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(*VIDEO_SCORE.names, "current_timestamp() AS updated_at")


def to_serving_comments(analyzed: DataFrame) -> DataFrame:
    return analyzed.withColumn(
        "uname", F.expr(f"left(coalesce(uname, ''), {NAME_WIDTH})")
    )


def filter_by_videos(df: DataFrame, videos: DataFrame, id_col: str) -> DataFrame:
    """Return the rows, such as comments or requests, whose ``bvid`` appears in ``videos``."""
    return salted_join(
        df, videos.select("bvid"), ["bvid"], "left_semi", spread_by=id_col
    )


def with_orphan_reason(comments: DataFrame, raw_videos: DataFrame) -> DataFrame:
    """Add a ``reason`` column for comments whose video is missing or rejected; null otherwise."""
    is_valid = " AND ".join(VIDEO_REQUIREMENTS.values())
    video_status = (
        flatten_videos(raw_videos)
        .groupBy("bvid")
        .agg(F.expr(f"count_if({is_valid}) > 0 AS _is_stored"))
    )
    return salted_join(
        comments, video_status, ["bvid"], "left", spread_by="rpid"
    ).selectExpr(
        *comments.columns,
        """CASE WHEN _is_stored IS NULL THEN 'video_missing'
                WHEN NOT _is_stored THEN 'video_rejected' END AS reason""",
    )


def sort_partitions_by_video(comments: DataFrame) -> DataFrame:
    """Sort comments within partitions so that Parquet statistics allow data skipping by video."""
    return comments.sortWithinPartitions("bvid", "rpid")


def cluster_by_video(comments: DataFrame) -> DataFrame:
    """Range-partition comments not yet co-located by a join, then apply ``sort_partitions_by_video``.

    The partition key includes the comment id, so a viral video is split across normal-sized files.
    """
    return sort_partitions_by_video(comments.repartitionByRange("bvid", "rpid"))


def cluster_by_rank(scores: DataFrame) -> DataFrame:
    """Sort scores globally so that Parquet statistics allow data skipping by rank range."""
    return scores.orderBy("rank_dynamic", "bvid")


def anonymize_comments(analyzed: DataFrame, salt: str = "") -> DataFrame:
    """Pseudonymize the comment and user ids of analyzed comments and drop the user name."""
    return analyzed.select(
        pseudonymize("rpid", "R_", salt).alias("rpid_anon"),
        pseudonymize("uid", "U_", salt).alias("author_anon"),
        "bvid",
        "like_count",
        "message",
        *SENTIMENT.names,
    )


def anonymize_scores(scored: DataFrame, salt: str = "") -> DataFrame:
    """Replace the owner id and name of scored videos with a pseudonym."""
    pseudonymized = scored.withColumn(
        "owner_anon", pseudonymize("owner_uid", "UP_", salt)
    )
    return pseudonymized.drop("owner_uid", "owner_name")
