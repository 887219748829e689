"""Compare approximate queries and samples with exact results computed by brute force."""

from collections import Counter, defaultdict

import pytest

from tests.builders import (
    answer,
    comment,
    make_df,
    collect_sorted_rows,
    write_raw_tables,
)
from tests.faults import large_data_conf
from undertone.operators import cleaning, evaluation, sentiment, sketches
from undertone.queries import estimates
from undertone.queries.layers import Layers
from undertone.queries.sentiment import sample_comments_by_label


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def layers(spark, request):
    return Layers(spark, request.getfixturevalue(request.param))


def test_quartile_rank_error_is_within_half_a_percent(spark, layers):
    predictions = sentiment.sentiment_from_logits(
        layers.read("model_outputs")
    ).collect()
    actual = estimates.approx_sentiment_quantiles(spark, layers.data_dir).collect()
    assert len(actual) == 6 * len({row.model_name for row in predictions})
    for model_name, metric, pct, n_comments, estimate in actual:
        values = [row[metric] for row in predictions if row.model_name == model_name]
        assert n_comments == len(values)
        assert (
            sum(value < estimate for value in values)
            <= (pct / 100 + 0.005) * n_comments + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (pct / 100 - 0.005) * n_comments - 1
        )


def test_distinct_counts_are_within_five_percent(spark, layers):
    category_by_bvid = dict(collect_sorted_rows(layers.videos(), "bvid", "category"))
    groups = defaultdict(list, {("total", ""): []})
    for row in layers.read("raw_comments").select("bvid", "rpid", "uid").collect():
        if row.bvid in category_by_bvid:
            groups["total", ""].append(row)
            groups["category", category_by_bvid[row.bvid] or ""].append(row)

    actual = estimates.approx_distinct_counts(spark, layers.data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in actual:
        for column, estimate in (("rpid", row.est_comments), ("uid", row.est_users)):
            exact_count = len({member[column] for member in groups[row[:2]]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=3)


def assert_ranks_are_close(ranked_df, stored_scores):
    ranks = []
    for score, n_stored, rank in collect_sorted_rows(
        ranked_df, "score_dynamic", "n_stored", "est_rank"
    ):
        assert n_stored == len(stored_scores)
        assert (rank is None) == (score is None)
        if score is not None:
            assert (
                abs(rank - 1 - sum(other > score for other in stored_scores))
                <= 0.01 * n_stored + 1
            )
            ranks.append(rank)
    assert ranks == sorted(ranks, reverse=True)
    assert all(1 <= rank <= len(stored_scores) + 1 for rank in ranks)


def test_new_video_rank_error_is_within_one_percent(spark, layers):
    stored_scores = [
        score for (score,) in collect_sorted_rows(layers.unranked(), "score_dynamic")
    ]
    assert_ranks_are_close(
        estimates.approx_new_ranks(spark, layers.data_dir), stored_scores
    )


@pytest.mark.parametrize("n_stored", [0, 1, 50_000])
def test_score_summary_size_is_bounded(spark, n_stored):
    stored_df = spark.range(n_stored).selectExpr(
        "if(id % 3 = 0, 0.25, pow(id / 5e4, 3)) AS score_dynamic"
    )
    summary_df = sketches.score_summary(stored_df)
    assert len(summary_df.first().points) <= sketches.SUMMARY_POINTS
    scores = [("v", score) for score in (None, 0.0, 0.1, 0.2499, 0.25, 0.9, 1.0)]
    ranked_df = sketches.estimate_ranks_from_summary(
        make_df(spark, "bvid string, score_dynamic double", scores), summary_df
    )
    assert_ranks_are_close(ranked_df, [score for (score,) in stored_df.collect()])


def assert_heavy_hitters_found(raw_comments_df, heavy_hitters_df):
    usable_df = cleaning.with_clean_message(raw_comments_df).filter(
        cleaning.HAS_USABLE_LENGTH
    )
    exact_counts = Counter(usable_df.select("message").toArrow()["message"].to_pylist())
    total = exact_counts.total()
    reported = heavy_hitters_df.collect()
    assert {text for text, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.message for row in reported
    }
    for message, estimate, n_total in reported:
        assert n_total == total
        assert (
            exact_counts[message]
            >= 0.001 * total
            >= abs(estimate - exact_counts[message])
        )


def test_approx_frequent_messages_finds_heavy_hitters(spark, layers):
    heavy_hitters_df = estimates.approx_frequent_messages(spark, layers.data_dir)
    assert_heavy_hitters_found(layers.read("raw_comments"), heavy_hitters_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Synthetic messages: a quarter are duplicates with frequencies near the threshold; the rest are unique.
    message_sql = "if(id % 4 = 0, concat('flood ', floor(sqrt(pmod(xxhash64(id), 20000)))), concat('once ', id))"
    comments_df = spark.range(200_000, numPartitions=3).selectExpr(
        f"{message_sql} AS message"
    )
    with large_data_conf(spark):
        assert_heavy_hitters_found(
            comments_df, sketches.find_frequent_messages(comments_df)
        )


def test_stratified_sample_has_five_source_comments_per_label(spark, data_dir):
    columns = ["rpid", "sentiment_label", "message", "sentiment_score", "confidence"]
    analyzed_rows = collect_sorted_rows(Layers(spark, data_dir).analyzed(), *columns)
    sample_df = sample_comments_by_label(spark, data_dir)
    assert len(set(collect_sorted_rows(sample_df, *columns)) & set(analyzed_rows)) == 15
    label_counts = Counter(label for _, label, *_ in analyzed_rows)
    assert Counter(
        collect_sorted_rows(sample_df, "sentiment_label", "n_in_label")
    ) == dict.fromkeys(label_counts.items(), 5)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    comments_df = spark.range(10_000).selectExpr(
        "id AS rpid",
        "'neutral' AS sentiment_label",
        "'' AS message",
        "0 AS sentiment_score",
        "0.5 AS confidence",
    )

    def sample_rpids(df, seed):
        return [
            rpid
            for (rpid,) in collect_sorted_rows(
                evaluation.sample_by_label(df, 1000, seed), "rpid"
            )
        ]

    sample = sample_rpids(comments_df, seed=1)
    assert sample == sample_rpids(comments_df.repartition(5), seed=1)
    assert 60 < len(set(sample) & set(sample_rpids(comments_df, seed=2))) < 140
    assert all(60 < n < 140 for n in Counter(rpid // 1000 for rpid in sample).values())


def test_sampling_logs_and_skips_labels_with_too_few_comments(spark, tmp_path, caplog):
    data_dir = write_raw_tables(
        tmp_path,
        raw_comments=[comment(n, "v", n, "made-up text") for n in range(9)],
        model_outputs=[answer(n, "v", 3.0 if n < 5 else -3.0) for n in range(9)],
    )
    assert collect_sorted_rows(sample_comments_by_label(spark, data_dir), "rpid") == [
        (n,) for n in range(5)
    ]
    assert "too few negative comments to draw 5: 4" in caplog.messages
    assert "too few neutral comments to draw 5: 0" in caplog.messages
