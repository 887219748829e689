"""Compare skew-aware operators with the built-in equivalents that process each group in one task."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.faults import large_data_conf
from undertone.operators import ranking
from undertone.operators.numbering import exact_quantiles, number_rows
from undertone.operators.pages import paginate
from undertone.operators.ranking import (
    rank_levels,
    with_dense_ranks,
    with_ranks_against,
)
from undertone.operators.selection import top_per_key
from undertone.operators.skew import salted_join

N_ROWS = 12_000


@pytest.fixture(autouse=True)
def large(spark):
    with large_data_conf(spark, partitions=16):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows share a key and a third share a score."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id",
        "concat('BV', id) AS bvid",
        "if(id % 2 = 0, 'hot', string(id % 701)) AS key",
        """CASE WHEN id % 3 = 0 THEN 0.25 WHEN id % 97 != 1
                THEN pmod(xxhash64(id), 5001) / 5000 END AS score""",
    )


def largest_partition_share(df) -> float:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    return partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0]


def test_number_rows_matches_window_and_splits_hot_key(rows):
    numbered_df = number_rows(rows, ["key"], [F.desc("score"), "id"])
    expected_df = rows.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY score DESC, id)) AS row_index",
        "count(*) OVER (PARTITION BY key) AS n_total",
    )
    assert_same_rows(numbered_df, expected_df)
    assert largest_partition_share(numbered_df.filter("row_index > 0")) < 0.15


def test_exact_quantiles_match_spark_percentile(rows):
    quantiles = {"lowest": 0, "p25": 0.25, "p90": 0.9, "highest": 1}
    expected_df = rows.groupBy("key").agg(
        *(F.percentile("score", float(q)).alias(name) for name, q in quantiles.items())
    )
    assert_same_rows(exact_quantiles(rows, ["key"], "score", quantiles), expected_df)


@pytest.mark.parametrize("k", [1000, 1001])
def test_top_per_key_matches_window_with_null_keys(rows, k):
    rows = rows.withColumn("key", F.expr("nullif(key, 'hot')"))
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS place"
    )
    assert_same_rows(
        top_per_key(rows, ["key"], [F.desc("id")], k),
        expected_df.filter(f"place <= {k}"),
    )


def test_dense_ranks_match_window_and_split_ties_across_partitions(rows):
    ranked_df = with_dense_ranks(rows, {"rank": "score"})
    expected_df = rows.selectExpr(
        "*", "bigint(dense_rank() OVER (ORDER BY score DESC)) AS rank"
    )
    assert_same_rows(ranked_df, expected_df)
    assert largest_partition_share(ranked_df.filter("rank > 0")) < 0.15


def test_clustered_scores_are_ranked_across_partitions(rows, monkeypatch):
    clustered_df = rows.selectExpr("id", "bvid", "0.5 + id * 5e-8 AS score")
    level_dfs = []

    def rank_levels_spy(*args):
        level_dfs.append(rank_levels(*args))
        return level_dfs[-1]

    monkeypatch.setattr(ranking, "rank_levels", rank_levels_spy)
    assert (
        with_dense_ranks(clustered_df, {"rank": "score"})
        .filter(f"rank IS DISTINCT FROM {N_ROWS} - id")
        .isEmpty()
    )
    assert largest_partition_share(level_dfs[0].filter("_rank > 0")) < 0.15


def test_scores_tie_at_nine_decimals(spark):
    scores = [
        ("a", 1.0),
        ("b", 0.3 + 4e-10),
        ("c", 0.3 - 4e-10),
        ("d", 0.3 - 6e-10),
        ("e", 0.0),
    ]
    videos_df = make_df(
        spark, "bvid string, score double", [*scores, ("f", None), ("g", None)]
    )
    ranked_df = with_dense_ranks(videos_df, {"rank": "score"})
    assert [rank for _, rank in collect_sorted_rows(ranked_df, "bvid", "rank")] == [
        1,
        2,
        2,
        3,
        4,
        5,
        5,
    ]


def test_with_ranks_against_counts_higher_stored_scores(rows):
    new_df = rows.filter("id < 300")
    stored_df = rows.filter("id >= 300")
    stored_scores = [
        score
        for (score,) in collect_sorted_rows(stored_df, "score")
        if score is not None
    ]
    ranked_rows = collect_sorted_rows(
        with_ranks_against(new_df, stored_df, {"place": "score"}), "score", "place"
    )
    assert len(ranked_rows) == 300
    for score, rank in ranked_rows:
        assert rank == (
            None if score is None else 1 + sum(s > score for s in stored_scores)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    null_skewed_df = rows.withColumn("key", F.expr("if(id % 5 = 1, NULL, key)"))
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    joined_df = salted_join(
        null_skewed_df, lookup_df, ["key"], how, "id", rows_per_salt=100
    )
    assert_same_rows(joined_df, null_skewed_df.join(lookup_df, "key", how))


def test_salted_join_splits_hot_key(rows):
    lookup_df = rows.select("key").distinct()
    assert largest_partition_share(rows.join(lookup_df, "key")) >= 0.5
    assert (
        largest_partition_share(
            salted_join(rows, lookup_df, ["key"], "inner", "id", rows_per_salt=50)
        )
        < 0.15
    )


def test_key_larger_than_average_partition_is_salted_by_default(rows):
    assert (
        largest_partition_share(
            salted_join(rows, rows.select("key").distinct(), ["key"], "inner", "id")
        )
        < 0.25
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="copies"):
        salted_join(rows, rows, ["key"], "full", "id")


@pytest.mark.parametrize(
    ("size", "offset", "first", "last"),
    [
        (3, 0, 1, 3),
        (5000, 7, 8, 1007),
        (0, 0, 1, 0),
        (20, N_ROWS - 2, N_ROWS - 1, N_ROWS),
    ],
)
def test_paginate_handles_small_and_large_offsets(rows, size, offset, first, last):
    page_df = paginate(rows, [F.desc("id")], size, offset)
    expected = [(index, N_ROWS - index, N_ROWS) for index in range(first, last + 1)]
    assert collect_sorted_rows(page_df, "row_index", "id", "n_total") == expected
