"""Approximate aggregates from mergeable sketches, for inputs too large for the exact reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators import cleaning, sentiment

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches have 2 ** 15 registers, for a standard error of 0.6%.
HLL_PRECISION = 15
SUMMARY_POINTS = 400
# Per-task sketches are first merged into this many groups, so that no single task reads them all.
_MERGE_GROUPS = 256


def estimate_sentiment_quartiles(outputs: DataFrame) -> DataFrame:
    """Estimate the quartiles of each model's sentiment score and confidence."""
    metrics = ["sentiment_score", "confidence"]
    quartiles = (
        F.expr(
            f"percentile_approx({name}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS {name}"
        )
        for name in metrics
    )
    return (
        sentiment.sentiment_from_logits(outputs)
        .groupBy("model_name")
        .agg(F.expr("count(*) AS n_comments"), *quartiles)
        .unpivot(["model_name", "n_comments"], metrics, "metric", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (nth, estimate)")
        .selectExpr(
            "model_name", "metric", "25 * (nth + 1) AS pct", "n_comments", "estimate"
        )
    )


def estimate_distinct_counts(raw_comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate distinct comment and commenter counts per category and in total.

    Comments are pre-aggregated into per-video sketches, so the join with videos has no hot keys.
    """
    id_cols = {"comments": "rpid", "users": "uid"}
    per_video = raw_comments.groupBy("bvid").agg(
        F.expr("count(*) AS n_rows"),
        *(
            F.expr(f"hll_sketch_agg({id_cols[name]}, {HLL_PRECISION}) AS {name}")
            for name in id_cols
        ),
    )
    merge_exprs = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(F.expr(f"hll_union_agg({name}) AS {name}") for name in id_cols),
    ]
    categories = videos.selectExpr("bvid", "coalesce(category, '') AS category")
    per_category = (
        per_video.join(categories, "bvid").groupBy("category").agg(*merge_exprs)
    )
    estimates = [f"hll_sketch_estimate({name}) AS est_{name}" for name in id_cols]
    return per_category.selectExpr(
        "'category' AS grain", "category", "n_rows", *estimates
    ).union(
        per_category.agg(*merge_exprs).selectExpr("'total'", "''", "n_rows", *estimates)
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Return one fixed-size row with the count and evenly spaced quantiles of the dynamic scores."""
    midpoints = tuple((i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS))
    quantiles = (
        f"percentile_approx(score_dynamic, array{midpoints}, {QUANTILE_ACCURACY})"
    )
    return scores.selectExpr(
        "count(*) AS n_stored", f"coalesce({quantiles}, array()) AS points"
    )


def estimate_ranks_from_summary(videos: DataFrame, summary: DataFrame) -> DataFrame:
    """Estimate each video's dynamic rank from a ``score_summary``, to within 0.25% of the video count."""
    n_above = "size(filter(summary.points, point -> point > score_dynamic))"
    rank_expr = f"1 + bigint(round(summary.n_stored * ({n_above} / {SUMMARY_POINTS})))"
    return videos.withColumn(
        "summary", summary.selectExpr("struct(*)").scalar()
    ).selectExpr(
        "bvid",
        "score_dynamic",
        "summary.n_stored",
        f"if(score_dynamic IS NULL, NULL, {rank_expr}) AS est_rank",
    )


def find_frequent_messages(
    raw_comments: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find, in one pass, cleaned messages that make up at least ``min_support`` of all usable messages.

    Messages below half of ``min_support`` are never reported. A frequent-items sketch with m counters
    has an error of at most ``3.5 / m`` of the row count, which is kept below ``min_support / 4``.
    Only sketches are shuffled, not the message rows.
    """
    n_counters = round(16 / min_support)
    messages = cleaning.with_clean_message(raw_comments.select("message"))
    per_group = (
        messages.filter(cleaning.HAS_USABLE_LENGTH)
        .selectExpr("message", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(message, {n_counters}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # Spark can't combine an empty set of sketches. Group by a constant so empty input yields no rows.
    sketch = per_group.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.expr("sum(n) AS n_total"),
    )
    return (
        sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {round(2 / min_support)}))",
            "n_total",
        )
        .filter(f"count >= 0.75 * {min_support} * n_total")
        .toDF("message", "est_count", "n_total")
    )
