"""Test against hand-calculated results for a synthetic dataset of three videos.

View counts of 9, 99 and 9999 normalize to 0, 1/3 and 1 on the log scale, and all other counters are
equal. GOOD has consistently positive comments, MIXED has comments whose sentiment cancels out, and
SILENT has none. Comment quality therefore ranks GOOD above MIXED: the static order is SILENT, MIXED,
GOOD, and the dynamic order is SILENT, GOOD, MIXED.
"""

import hashlib
import math

import pytest
from pytest import approx

from tests.builders import (
    answer,
    comment,
    make_df,
    make_request,
    make_response,
    collect_sorted_rows,
    video,
    video_id,
    write_raw_tables,
)
from undertone.cli import discover_commands
from undertone.operators.cleaning import restore_text_times

GOOD, MIXED, SILENT, TWIN, MISSING, NEW = map(
    video_id, ("good", "mixed", "silent", "GOOD", "missing", "new")
)
CONFIDENT_MARGIN = math.log(0.9 / 0.1)


def quality(sentiment, consistency, depth):
    return 0.5 / (1 + math.exp(-2 * sentiment)) + 0.25 * consistency + 0.25 * depth


def digest(number):
    return hashlib.sha256(b"%d" % number).hexdigest()[:8]


def find_colliding_ids():
    id_by_digest, candidate_id = {}, 100
    while id_by_digest.setdefault(digest(candidate_id), candidate_id) == candidate_id:
        candidate_id += 1
    return id_by_digest[digest(candidate_id)], candidate_id


Q_GOOD, (ONE_USER, OTHER_USER) = quality(0.8, 1, 1), find_colliding_ids()
SITE_TABLES = {
    "raw_videos": [
        video(1, GOOD, 5),
        video(2, GOOD, 9, title="😀" * 251, uploader={"mid": 7, "uname": "n" * 101}),
        *[video(3, MIXED, 99)] * 2,
        video(4, SILENT, 9999, category=None),
        *(video(5, None), video(6, TWIN, 0), video(7, MIXED, title=None)),
    ],
    "ondemand_videos": [video(1, NEW)],
    "raw_comments": [
        comment(1, GOOD, 1, "first", uid=ONE_USER, like_count=101),
        comment(2, GOOD, 2, "second", uid=OTHER_USER, like_count=100),
        *(
            comment(3, MIXED, 3, "third"),
            comment(4, MIXED, 4, "fourth"),
            comment(4, MIXED, 4, "fourth"),
        ),
        *(comment(5, MIXED, 5, "fourth", uid=4), comment(6, MIXED, 3, "edited")),
        *(
            comment(7, TWIN, 7, "rejected"),
            comment(8, MISSING, 8, "missing"),
            comment(9, GOOD, None, "no id"),
        ),
        *(
            comment(10, GOOD, 10, "[tag]"),
            comment(11, GOOD, 11, "ab"),
            comment(12, GOOD, 12, "x" * 501),
        ),
    ],
    "model_outputs": [
        *(
            answer(1, GOOD, CONFIDENT_MARGIN, like_count=101),
            answer(2, GOOD, CONFIDENT_MARGIN, like_count=100),
            answer(3, MIXED, CONFIDENT_MARGIN),
        ),
        *[answer(4, MIXED, -CONFIDENT_MARGIN)] * 2,
        *(
            answer(1, GOOD, -CONFIDENT_MARGIN, "v1"),
            answer(3, MIXED, math.log(0.62 / 0.38), "v1"),
        ),
    ],
    "comment_labels": [
        {"rpid": rpid, "is_positive": rpid == 1, "holdout": False} for rpid in (1, 3, 4)
    ],
    "api_responses": [
        make_response(
            1,
            "weekly",
            {"list": [{"bvid": bvid, "aid": 1} for bvid in "aab"]},
            page_no=1,
        ),
        make_response(
            2,
            "ranking",
            {"list": [{"bvid": bvid, "aid": 1} for bvid in "bc"]},
            page_no=1,
        ),
        make_response(3, "ranking", None, http_status=412),
    ],
    "analyze_requests": [
        make_request(i, user_input=text)
        for i, text in enumerate([f"x/{GOOD}7?{NEW}", NEW, TWIN, GOOD.lower()])
    ],
    "page_requests": [
        make_request(1, route="rank", page_offset=1),
        make_request(2, route="rank", sort_by="static", category="园艺", page_size=1),
        make_request(3, route="rank", sort_by="Static"),
        make_request(4, route="comments", bvid=MIXED, sort_by="sentiment_neg"),
        make_request(5, route="comments", bvid=MIXED, label_filter="positive"),
        make_request(6, route="comments", bvid=GOOD, page_offset=1, page_size=5000),
        *(
            make_request(7, route="detail", bvid=GOOD),
            make_request(8, route="detail", bvid=TWIN),
        ),
    ],
}
_DROP_REASONS = (
    "empty no_rpid repeated_row repeated_rpid repeated_text too_long too_short".split()
)
_EXPECTED_VIOLATIONS = {
    **{
        "comment_key_repeated": 2,
        "comment_rpid_null": 1,
        "comment_without_video": 1,
        "video_aid_null": 8,
    },
    **{
        "video_bvid_null": 1,
        "video_category_null": 1,
        "video_key_repeated": 3,
        "video_owner_long": 1,
    },
    "video_title_null": 1,
}


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("site"), **SITE_TABLES)


def test_tie_at_300th_comment_is_broken_by_lowest_id(spark, tmp_path):
    outputs = [
        answer(rpid, GOOD, CONFIDENT_MARGIN, like_count=5) for rpid in range(2, 301)
    ]
    outputs += [
        answer(0, GOOD, CONFIDENT_MARGIN, like_count=-1),
        answer(1, GOOD, -CONFIDENT_MARGIN, like_count=0),
    ]
    comparison_df = discover_commands()["quality_from_top_comments"](
        spark, write_raw_tables(tmp_path, model_outputs=outputs)
    )
    assert collect_sorted_rows(comparison_df) == [
        approx((GOOD, 301, quality(0.8, 1 - 1.6 / math.sqrt(301), 1), 300, Q_GOOD))
    ]


def test_site_local_times_are_parsed_as_utc_plus_8(spark):
    input_df = make_df(
        spark,
        "time_text string",
        [("1970-01-01 08:00:05",), ("2025-02-30 00:00:00",), (None,)],
    )
    parsed_df = restore_text_times(input_df).selectExpr(
        "status", "unix_seconds(posted_at) AS seconds"
    )
    assert collect_sorted_rows(parsed_df) == [
        ("missing", None),
        ("parsed", 5),
        ("unreadable", None),
    ]
