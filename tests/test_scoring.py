"""Test sentiment, quality and video scores against hand-calculated values."""

import math

import pytest

from tests.builders import answer, comment, make_df, make_raw_df, collect_sorted_rows
from tests.compare import assert_same_rows
from undertone.operators import cleaning, pages, quality, reports, scoring, sentiment
from undertone.sources.raw import RawTables

COUNTERS_SCHEMA = ", ".join(f"{name} bigint" for name in scoring.SCORED_COUNTERS)


def make_videos_df(spark, *rows):
    return make_df(spark, f"bvid string, {COUNTERS_SCHEMA}", list(rows))


@pytest.mark.parametrize(
    ("comments", "population", "expected"),
    [
        ([(0, 1.0, 1.0)], False, (0, 1, 1, 0.75)),
        ([(5, 1.0, 1.0)], False, (1, 1, 1, 0.940398539)),
        ([(3, 1.0, 1.0), (3, -1.0, 1.0)], False, (0, 0, 1, 0.5)),
        (
            [(None, 0.5, 0.75), (-1, 0.1, 0.7)],
            False,
            (0, 0.717157288, 0.5, 0.554289322),
        ),
        ([(None, 0.5, 0.75), (-1, 0.1, 0.7)], True, (0, 0.8, 0.5, 0.575)),
    ],
)
def test_comment_quality_matches_expected_values(spark, comments, population, expected):
    schema = "bvid string, like_count bigint, sentiment_score double, confidence double"
    comments_df = make_df(spark, schema, [("v", *values) for values in comments])
    result = quality.compute_comment_quality(comments_df, population=population).first()
    assert tuple(result)[1:] == pytest.approx((*expected, len(comments)), abs=1e-9)


def test_sentiment_aggregate_is_numerically_stable_over_million_comments(spark):
    comments_df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "'v' AS bvid",
        "5 AS like_count",
        "-0.7103D AS sentiment_score",
        "0.9D AS confidence",
    )
    assert quality.compute_comment_quality(
        comments_df
    ).first().s_score == pytest.approx(-0.7103, abs=1e-15)


def test_confidence_at_threshold_is_not_neutral(spark):
    df = make_df(spark, "p double", [(0.25,), (0.26,), (0.5,), (0.74,), (0.75,)])
    labels = collect_sorted_rows(
        sentiment.with_sentiment(df, "p", 0.75), "p", "sentiment_label"
    )
    assert [label for _, label in labels] == ["negative", *["neutral"] * 3, "positive"]


def test_extreme_logits_produce_bounded_scores(spark):
    outputs = [
        answer(1, "v", 1.7e308, logit_neg=-1.7e308),
        answer(2, "v", -900.0),
        answer(3, "v", math.nan),
    ]
    result_df = sentiment.sentiment_from_logits(
        make_raw_df(spark, "model_outputs", outputs)
    )
    assert collect_sorted_rows(result_df, "rpid", "sentiment_score", "confidence") == [
        (1, 1, 1),
        (2, -1, 1),
    ]


def test_duplicate_is_dropped_when_original_has_no_model_output(spark):
    # Synthetic comments: the second duplicates the first, and only the duplicate has a model output.
    comments = [
        comment(1, "v", 1, "前排支持", uid=7),
        comment(2, "v", 2, "前排支持", uid=7),
    ]
    outputs_df = make_raw_df(spark, "model_outputs", [answer(2, "v", 1.0)])
    assert sentiment.clean_and_analyze(
        make_raw_df(spark, "raw_comments", comments), outputs_df
    ).isEmpty()


def test_clean_and_analyze_matches_separate_steps(spark, awkward_dir):
    raw = RawTables(spark, awkward_dir)
    comments_df = raw.read("raw_comments")
    outputs_df = raw.read("model_outputs")
    margins_df = sentiment.margins(outputs_df, model="v1")
    expected_df = sentiment.attach_sentiment(
        cleaning.clean_comments(comments_df), margins_df, 0.6
    )
    assert_same_rows(
        sentiment.clean_and_analyze(comments_df, outputs_df, "v1"), expected_df
    )


@pytest.mark.parametrize(
    ("q", "best", "middle", "worst"),
    [
        (0.0, 1, 0.15, 0),
        (None, 1.05625 / 1.10625, 0.1775 / 1.10625, 0.05 / 1.10625),
        (1.0, 1, 0.305 / 1.2125, 0.2 / 1.2125),
    ],
)
def test_static_and_dynamic_scores_match_expected_values(spark, q, best, middle, worst):
    videos_df = make_videos_df(
        spark, ("a", 99, 9, 9, 9, 9), ("b", 9, 0, -1, None, 0), ("c", 0, 0, 0, 0, 0)
    )
    quality_df = make_df(
        spark, "bvid string, quality_q double", [(bvid, q) for bvid in "abc"]
    )
    scores = collect_sorted_rows(
        scoring.compute_unranked_scores(videos_df, quality_df),
        "bvid",
        "score_static",
        "score_dynamic",
    )
    assert [static for _, static, _ in scores] == pytest.approx([1, 0.15, 0])
    assert [dynamic for *_, dynamic in scores] == pytest.approx([best, middle, worst])


def test_high_comment_quality_outranks_higher_view_count(spark):
    videos_df = make_videos_df(
        spark, ("loved", 90, 5, 5, 5, 5), ("loud", 99, 5, 5, 5, 5), ("z", 1, 0, 0, 0, 0)
    )
    quality_df = make_df(
        spark, "bvid string, quality_q double", [("loved", 0.95), ("loud", 0.4)]
    )
    ranks = collect_sorted_rows(
        scoring.score_videos(videos_df, quality_df),
        "bvid",
        "rank_dynamic",
        "rank_change",
    )
    assert ranks == [("loud", 2, -1), ("loved", 1, 1), ("z", 3, 0)]


def test_new_videos_are_normalized_against_stored_ranges(spark):
    stored_df = make_videos_df(
        spark, ("a", 9, 0, 5, 1, None), ("b", 999, 7, 5, 7, None)
    )
    new_df = make_videos_df(spark, ("new", 99, 10**9, 6, None, 3))
    normalized_df = scoring.with_norms_against(
        new_df, scoring.counter_ranges(stored_df)
    ).select(*scoring.NORMS)
    assert tuple(normalized_df.first()) == (pytest.approx(0.5), 1, 0, 0, None)


def test_rejects_invalid_page_parameters(spark):
    videos_df = make_df(
        spark, "bvid string, rank_dynamic bigint, rank_change bigint", []
    )
    with pytest.raises(ValueError, match="mode"):
        pages.get_ranking_page(videos_df, mode="Dynamic")
    with pytest.raises(ValueError, match="negative"):
        pages.get_ranking_page(videos_df, offset=-1)
    with pytest.raises(ValueError, match="direction"):
        reports.get_top_movers(videos_df, "sideways", 5)
