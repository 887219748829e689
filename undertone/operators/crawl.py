"""Extract video listings, details and comments from the crawler's API call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from undertone.functions.times import local_day
from undertone.operators.documents import COMMENT_ELEMENT, parse_bodies
from undertone.operators.selection import first_per_key
from undertone.operators.summaries import summary_rows
from undertone.operators.taxonomy import UNCATEGORISED
from undertone.schemas import (
    ANY_RESPONSE,
    DETAIL_RESPONSE,
    LIST_RESPONSE,
    REPLY_RESPONSE,
    VIDEO_DOCUMENT,
)

# Video list endpoints, in priority order.
LIST_ENDPOINTS = ("weekly", "precious", "popular", "ranking")
MAX_REPLY_PAGES = 50
# API status codes in the response body.
SUCCESS = 0
NOT_FOUND = -404
# HTTP status the site returns when it rate-limits the crawler.
THROTTLED = 412

# Required comment columns, mapped to their field paths in a reply element.
_REQUIRED_REPLY_FIELDS = {
    "rpid": "rpid",
    "uid": "mid",
    "uname": "member.uname",
    "user_level": "member.level_info.current_level",
    "ctime": "ctime",
    "like_count": "`like`",
    "message": "content.message",
}


def _parse_responses(
    responses: DataFrame, schema: StructType, *endpoints: str
) -> DataFrame:
    ok_responses = responses.filter(F.col("endpoint").isin(*endpoints)).filter(
        "http_status = 200"
    )
    return parse_bodies(ok_responses, schema)


def _parse_successful_responses(
    responses: DataFrame, schema: StructType, *endpoints: str
) -> DataFrame:
    return _parse_responses(responses, schema, *endpoints).filter(
        f"doc.code = {SUCCESS}"
    )


def extract_listings(responses: DataFrame) -> DataFrame:
    """Explode successful list responses into one row per entry with both ids, tagged like ``weekly#612``."""
    tag_expr = "concat_ws('#', endpoint, if(endpoint = 'precious', NULL, page_no))"
    return (
        _parse_successful_responses(responses, LIST_RESPONSE, *LIST_ENDPOINTS)
        .selectExpr(
            "call_id",
            "endpoint",
            "page_no",
            "posexplode(doc.data.list) AS (slot, video)",
        )
        .selectExpr(
            "video.*",
            f"{tag_expr} AS source_tag",
            "call_id",
            "endpoint",
            "page_no",
            "slot",
        )
        .filter("bvid IS NOT NULL AND aid IS NOT NULL")
    )


def merge_source_lists(responses: DataFrame) -> DataFrame:
    """Return one row per listed video, with its highest-priority source and its listing count.

    Sources are ordered by endpoint priority, then by weekly issue descending or popular page ascending.
    """
    listings = extract_listings(responses).selectExpr(
        "*",
        f"array_position(array{LIST_ENDPOINTS}, endpoint) AS priority",
        "CASE endpoint WHEN 'weekly' THEN -1L * page_no WHEN 'popular' THEN page_no END AS page",
    )
    sort_key = "struct(priority, page IS NULL, page, call_id, slot)"
    merged = listings.groupBy("bvid").agg(
        F.expr(f"min_by(struct(aid, source_tag), {sort_key}) AS first"),
        F.expr("count(*) AS n_listings"),
    )
    return merged.selectExpr("bvid", "first.*", "n_listings")


def source_contribution(responses: DataFrame) -> DataFrame:
    """Count each list endpoint's listings, distinct videos and videos absent from higher-priority endpoints."""
    per_video = (
        extract_listings(responses)
        .groupBy("bvid")
        .agg(
            F.expr(f"min(array_position(array{LIST_ENDPOINTS}, endpoint)) AS first"),
            *(
                F.expr(f"count_if(endpoint = '{name}') AS {name}")
                for name in LIST_ENDPOINTS
            ),
        )
    )
    row_exprs = (
        f"""'{name}' AS endpoint, {priority} AS priority,
            coalesce(sum({name}), 0) AS n_listings, count_if({name} > 0) AS n_videos,
            count_if(first = {priority}) AS n_new, count_if(first <= {priority}) AS n_cumulative"""
        for priority, name in enumerate(LIST_ENDPOINTS, start=1)
    )
    return summary_rows(per_video, row_exprs)


def with_done_flag(videos: DataFrame, done_log: DataFrame) -> DataFrame:
    """Add ``is_done``: whether the video's id has an exact match in ``done_log``."""
    done_ids = done_log.select("bvid").distinct().selectExpr("bvid", "true AS is_done")
    return videos.join(done_ids, "bvid", "left").fillna({"is_done": False})


def flatten_reply_pages(responses: DataFrame) -> DataFrame:
    """Return one row per comment with all required fields, from each video's consecutive pages starting at 1.

    Uses the first successful response for each page and stops at the first missing or empty page.
    """
    in_range_responses = responses.filter(
        f"bvid IS NOT NULL AND page_no BETWEEN 1 AND {MAX_REPLY_PAGES}"
    )
    successful_responses = _parse_successful_responses(
        in_range_responses, REPLY_RESPONSE, "reply"
    ).selectExpr("bvid", "page_no", "call_id", "doc.data.replies")
    pages = first_per_key(
        successful_responses, ["bvid", "page_no"], ["call_id"]
    ).filter("size(replies) > 0")
    # Each window partition has at most MAX_REPLY_PAGES rows. After a gap, the row number is less than page_no.
    numbered_pages = pages.selectExpr(
        "*", "row_number() OVER (PARTITION BY bvid ORDER BY page_no) AS nth"
    )
    field_exprs = (
        f"reply.{path} AS {name}" for name, path in _REQUIRED_REPLY_FIELDS.items()
    )
    return (
        numbered_pages.filter("nth = page_no")
        .selectExpr("bvid", "page_no", "posexplode(replies) AS (position, reply)")
        .selectExpr(
            "bvid", "page_no", "position + 1 AS slot", *field_exprs, "reply.rcount"
        )
        .dropna(subset=list(_REQUIRED_REPLY_FIELDS))
        .selectExpr(
            "* EXCEPT (message, rcount)",
            "coalesce(rcount, 0) AS reply_count",
            "message",
        )
    )


def extract_video_details(responses: DataFrame) -> DataFrame:
    """Return the ``detail`` from each video's first successful response, dropping videos where it is empty."""
    successful_responses = _parse_successful_responses(
        responses.filter("bvid IS NOT NULL"), DETAIL_RESPONSE, "view"
    ).selectExpr(
        "bvid",
        "call_id",
        "doc.data AS detail",
        "size(from_json(body, 'data map<string, string>').data) AS n_fields",
    )
    first_responses = first_per_key(successful_responses, ["bvid"], ["call_id"])
    return first_responses.filter("n_fields > 0").select("bvid", "detail")


def with_crawl_results(videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each listed video's ``detail`` (null if the fetch failed) and ``comments``.

    A video's comments come from at most ``MAX_REPLY_PAGES`` responses, in page order.
    """
    sorted_comments_expr = (
        f"sort_array(collect_list(struct(page_no, slot, {COMMENT_ELEMENT} AS comment)))"
    )
    comments = (
        flatten_reply_pages(responses)
        .groupBy("bvid")
        .agg(F.expr(f"{sorted_comments_expr}.comment AS comments"))
    )
    return (
        videos.join(extract_video_details(responses), "bvid", "left")
        .join(comments, "bvid", "left")
        .withColumn("comments", F.expr("coalesce(comments, array())"))
    )


def video_documents(crawled_videos: DataFrame) -> DataFrame:
    """Build video documents from ``with_crawl_results`` rows, which must have a non-null ``detail``."""
    field_overrides = {
        "bvid": "bvid",
        "aid": "aid",
        "category": f"coalesce(detail.tname, '{UNCATEGORISED}')",
        "tname": "coalesce(detail.tname, '')",
        "_source": "source_tag",
    }
    return crawled_videos.selectExpr(
        *(
            f"{field_overrides.get(name, f'detail.`{name}`')} AS `{name}`"
            for name in VIDEO_DOCUMENT.names
        )
    )


def landing_report(crawl_results: DataFrame) -> DataFrame:
    """Report the crawl status, video metadata and comment count for each row of ``with_crawl_results``."""
    return crawl_results.selectExpr(
        "bvid",
        "aid",
        "source_tag",
        "if(detail IS NULL, 'failed', 'landed') AS status",
        f"if(detail IS NULL, NULL, coalesce(detail.tname, '{UNCATEGORISED}')) AS category",
        "detail.title",
        "detail.stat.view AS view_count",
        "if(detail IS NULL, NULL, bigint(size(comments))) AS n_comments",
    )


def find_removed_videos(responses: DataFrame) -> DataFrame:
    """Return the videos whose latest detail response is ``NOT_FOUND``, ignoring all other errors."""
    conclusive_responses = _parse_responses(
        responses.filter("bvid IS NOT NULL"), DETAIL_RESPONSE, "view"
    ).filter(f"doc.code IN ({SUCCESS}, {NOT_FOUND})")
    latest_codes = conclusive_responses.groupBy("bvid").agg(
        F.expr("max_by(doc.code, call_id) AS code")
    )
    return latest_codes.filter(f"code = {NOT_FOUND}").select("bvid")


def summarize_call_outcomes(responses: DataFrame) -> DataFrame:
    """Count API calls per site-local day, endpoint and outcome, with each outcome's share."""
    outcome_expr = f"""CASE WHEN http_status IS NULL THEN 'timeout'
                       WHEN http_status = {THROTTLED} THEN 'throttled'
                       WHEN http_status != 200 THEN 'http_error'
                       WHEN doc.code IS NULL THEN 'unreadable'
                       WHEN doc.code = {SUCCESS} THEN 'success'
                       WHEN doc.code = {NOT_FOUND} THEN 'taken_down' ELSE 'refused' END"""
    return (
        parse_bodies(responses, ANY_RESPONSE)
        .withColumns(
            {"local_day": local_day("called_at"), "outcome": F.expr(outcome_expr)}
        )
        .groupBy("local_day", "endpoint", "outcome")
        .agg(F.expr("count(*) AS n_calls"))
        .selectExpr(
            "*",
            "n_calls / sum(n_calls) OVER (PARTITION BY local_day, endpoint) AS share",
        )
    )
