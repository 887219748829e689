"""Analyze videos on demand against the stored corpus, without rescoring the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.identifiers import extract_video_id
from undertone.operators import cleaning, quality, scoring, sentiment
from undertone.operators.selection import (
    first_per_key,
    find_new_rows,
    filter_by_batch_keys,
)
from undertone.operators.skew import join_lookup, salted_join
from undertone.sources.scratch import scratch_table


def with_video_id(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and the ``bvid`` parsed from the user input, null if there is none."""
    return requests.select("request_id", extract_video_id("user_input").alias("bvid"))


def requested_videos(requests: DataFrame) -> DataFrame:
    """Return each requested video with its first request ID and request count."""
    per_video = with_video_id(requests).groupBy("bvid")
    return per_video.agg(
        F.expr("min(request_id) AS first_request_id"), F.expr("count(*) AS n_requests")
    ).filter("bvid IS NOT NULL")


def get_known_videos(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return each video with its ``status``: ``cached`` if it is stored, ``new`` if only fetched."""
    combined = stored.selectExpr("bvid", "true AS is_stored").union(
        fetched.selectExpr("bvid", "false")
    )
    return combined.groupBy("bvid").agg(
        F.expr("if(bool_or(is_stored), 'cached', 'new') AS status")
    )


def classify_requests(
    requests: DataFrame, stored: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return each request's video ID and ``status``: invalid, cached, new or not_found."""
    known_videos = get_known_videos(stored, fetched)
    return salted_join(
        with_video_id(requests), known_videos, ["bvid"], "left", "request_id"
    ).selectExpr(
        "request_id",
        "bvid",
        "coalesce(status, if(bvid IS NULL, 'invalid', 'not_found')) AS status",
    )


def get_new_videos(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest flattened record of each video not yet stored. No validation is applied."""
    latest = first_per_key(
        cleaning.flatten_videos(fetched), ["bvid"], [F.desc("fetch_id")]
    )
    return find_new_rows(stored, latest, "bvid")


def analyzed_comments(
    videos: DataFrame, raw_comments: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Clean the given videos' comments using the on-demand rules and add their sentiment.

    Text cleaning and prediction lookups are limited to those videos' comments.
    """
    # Duplicate rows share an arrival_id, so include the partition ID in the salt.
    salt = "arrival_id, spark_partition_id()"
    video_comments = join_lookup(
        raw_comments, videos.select("bvid"), ["bvid"], "left_semi", spread_by=salt
    )
    cleaned = scratch_table(cleaning.clean_comments_online(video_comments))
    margins = sentiment.deduplicate_margins(
        sentiment.margins(outputs, model=sentiment.CURRENT_MODEL)
    )
    # On-demand cleaning keeps each distinct text of an edited comment, so even an rpid can be a hot key.
    joined = salted_join(
        cleaned,
        filter_by_batch_keys(margins, cleaned, "rpid"),
        ["rpid"],
        "inner",
        "arrival_id",
    )
    return sentiment.with_sentiment(joined).drop("margin")


def score_new_videos(
    videos: DataFrame, comments: DataFrame, stored_ranges: DataFrame
) -> DataFrame:
    """Add quality and both scores to new videos, normalizing by the stored videos' counter ranges."""
    with_quality = quality.with_online_quality(videos, comments)
    return scoring.with_scores(scoring.with_norms_against(with_quality, stored_ranges))
