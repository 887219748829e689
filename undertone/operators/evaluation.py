"""Evaluate the sentiment models and the ranking's sensitivity to model choice and quality weights."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.display import RANK_CHANGE_THRESHOLD
from undertone.functions.numbers import quantize_score
from undertone.operators import quality, scoring, sentiment
from undertone.operators.numbering import exact_quantiles
from undertone.operators.ranking import with_dense_ranks
from undertone.operators.selection import top_per_key, top_rows
from undertone.operators.summaries import summary_rows, union_all

HOT_LIKES_THRESHOLD = 100
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
THRESHOLD_PERCENTAGES = range(50, 100, 5)
_MODELS = (sentiment.RETIRED_MODEL, sentiment.CURRENT_MODEL)


def sentiment_check_report(outputs: DataFrame) -> DataFrame:
    """Report each model's totals, label shares (all and highly liked comments) and exact statistics."""
    predictions = sentiment.sentiment_from_logits(
        outputs.selectExpr("*", f"like_count > {HOT_LIKES_THRESHOLD} AS is_hot"),
        "is_hot",
    )
    measures = ["sentiment_score", "confidence"]
    metrics = {
        ("totals", "comments"): "count(*)",
        ("totals", "hot_comments"): "count_if(is_hot)",
    }
    for section, condition in (("labels", "true"), ("hot_labels", "is_hot")):
        for label in sentiment.LABELS:
            label_count = f"count_if({condition} AND sentiment_label = '{label}')"
            metrics[section, label] = (
                f"try_divide({label_count}, count_if({condition}))"
            )
    for measure, statistic in product(measures, ("mean", "stddev", "min", "max")):
        metrics[measure, statistic] = f"{statistic}({measure})"
    row_exprs = (
        f"'{section}' AS section, '{item}' AS item, double({metric_expr}) AS figure"
        for (section, item), metric_expr in metrics.items()
    )
    summary = summary_rows(predictions, row_exprs, by=["model_name"])

    group_cols = ["model_name", "section"]
    values = predictions.unpivot("model_name", measures, "section", "value")
    quartiles = exact_quantiles(values, group_cols, "value", QUARTILES)
    return summary.filter(
        "figure > 0 OR section NOT IN ('labels', 'hot_labels')"
    ).union(quartiles.unpivot(group_cols, list(QUARTILES), "item", "figure"))


def get_extreme_comments(comments: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most positive and the ``k`` most negative comments."""
    projected = comments.select("rpid", "message", "sentiment_score", "confidence")
    quantized_score = quantize_score("sentiment_score")
    return union_all(
        top_rows(projected, [order, "rpid"], k).selectExpr(
            f"'{polarity}' AS side", "place", *projected.columns
        )
        for polarity, order in (
            ("positive", quantized_score.desc()),
            ("negative", quantized_score.asc()),
        )
    )


def sample_by_label(comments: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample up to ``k`` comments per label uniformly using a seeded hash, and add ``n_in_label``."""
    sample_hash = F.xxhash64(F.xxhash64(F.lit(seed)), "rpid")
    sampled = top_per_key(comments, ["sentiment_label"], [sample_hash, "rpid"], k)
    label_counts = comments.groupBy("sentiment_label").agg(
        F.expr("count(*) AS n_in_label")
    )
    return sampled.join(label_counts, "sentiment_label").select(
        "rpid",
        "sentiment_label",
        "n_in_label",
        "message",
        "sentiment_score",
        "confidence",
    )


def _pivot_by_model(outputs: DataFrame) -> DataFrame:
    """Pivot to one row per comment with ``label_<model>`` and ``score_<model>``, null if missing."""
    margins = sentiment.margins(
        outputs.filter(f"model_name IN {_MODELS}"), "model_name"
    )
    pivoted = margins.groupBy("rpid").agg(
        *(
            F.expr(f"max(if(model_name = '{model}', margin, NULL)) AS {model}")
            for model in _MODELS
        )
    )
    for model in _MODELS:
        classified = sentiment.with_sentiment(
            pivoted.selectExpr("*", f"{model} AS margin"),
            threshold=sentiment.neutral_threshold(model),
        )
        pivoted = classified.selectExpr(
            *pivoted.columns,
            f"if(margin IS NULL, NULL, sentiment_label) AS label_{model}",
            f"sentiment_score AS score_{model}",
        )
    return pivoted


def model_comparison(outputs: DataFrame) -> DataFrame:
    """Compare the two models' label shares and score statistics on comments scored by both."""
    metric_templates = {
        f"{label}_share": f"avg(int(label_{{0}} = '{label}'))"
        for label in sentiment.LABELS
    }
    metric_templates |= {
        "score_mean": "avg(score_{0})",
        "score_stddev": "stddev(score_{0})",
    }
    row_exprs = (
        f"""'{metric}' AS metric, count(*) AS n_comments,
            {template.format('v1')} AS v1_value, {template.format('v2')} AS v2_value"""
        for metric, template in metric_templates.items()
    )
    scored_by_both = _pivot_by_model(outputs).dropna(subset=list(_MODELS))
    return summary_rows(scored_by_both, row_exprs).selectExpr(
        "*", "v2_value - v1_value AS difference"
    )


def model_label_confusion(outputs: DataFrame) -> DataFrame:
    """Build the confusion matrix of retired vs. current model labels, with nulls labelled ``missing``."""
    labelled = _pivot_by_model(outputs).fillna("missing")
    label_pairs = labelled.groupBy("label_v1", "label_v2").agg(
        F.expr("count(*) AS n_comments"),
        F.expr("avg(abs(score_v1 - score_v2)) AS mean_abs_gap"),
    )
    row_share = "n_comments / sum(n_comments) OVER (PARTITION BY label_v1) AS row_share"
    return label_pairs.selectExpr(
        "label_v1", "label_v2", "n_comments", row_share, "mean_abs_gap"
    )


def model_rank_shift(videos: DataFrame, outputs: DataFrame) -> DataFrame:
    """Compare each video's quality and dynamic rank between models, using comments scored by both."""
    predictions = sentiment.sentiment_from_logits(
        outputs.filter(f"model_name IN {_MODELS}"), "bvid", "like_count"
    )
    with_model_count = predictions.selectExpr(
        "*", "count(*) OVER (PARTITION BY rpid) AS n_models"
    )
    quality_by_model = (
        quality.compute_comment_quality(
            with_model_count.filter("n_models = 2"), by=["bvid", "model_name"]
        )
        .groupBy("bvid")
        .agg(
            *(
                F.expr(f"max(if(model_name = '{m}', quality_q, NULL)) AS q_{m}")
                for m in _MODELS
            )
        )
    )
    scores = {
        f"score_{model}": scoring.dynamic_score(f"q_{model}") for model in _MODELS
    }
    scored = (
        scoring.with_norms(videos)
        .join(quality_by_model, "bvid", "left")
        .withColumns(scores)
    )
    ranked = with_dense_ranks(
        scored.select("bvid", "q_v1", "q_v2", *scores),
        {f"rank_{model}": f"score_{model}" for model in _MODELS},
    )
    return ranked.drop(*scores).selectExpr("*", "rank_v1 - rank_v2 AS rank_shift")


def quality_weight_sensitivity(
    videos: DataFrame, video_quality: DataFrame, step: int = 25
) -> DataFrame:
    """Measure dynamic rank shifts over a grid of tone, consistency and depth weights.

    The grid holds every combination of percentages in multiples of ``step`` that sums to 100. All are
    ranked in one pass and compared with the default weights, which must be on the grid.
    """
    weight_cols = ["tone_pct", "consistency_pct", "depth_pct"]
    grid = [
        weights
        for weights in product(range(0, 101, step), repeat=3)
        if sum(weights) == 100
    ]
    default_weights = tuple(round(100 * weight) for weight in quality.BLEND_WEIGHTS)
    if default_weights not in grid:
        raise ValueError(f"a step of {step} misses the usual blend {default_weights}")
    scored = (
        scoring.with_norms(videos)
        .join(video_quality, "bvid", "left")
        .selectExpr("*", f"inline(array{tuple(grid)}) AS ({', '.join(weight_cols)})")
        .withColumn(
            "quality_q",
            quality.blend_quality(*(f"{name} / 100" for name in weight_cols)),
        )
        .select(
            "bvid", *weight_cols, "quality_q", scoring.dynamic_score().alias("score")
        )
    )
    is_default = " AND ".join(
        f"{name} = {weight}" for name, weight in zip(weight_cols, default_weights)
    )
    shifts = with_dense_ranks(
        scored, {"place": "score"}, within=weight_cols
    ).selectExpr(
        "*",
        f"abs(place - max(if({is_default}, place, NULL)) OVER (PARTITION BY bvid)) AS shift",
    )
    return shifts.groupBy(*weight_cols).agg(
        F.expr("avg(quality_q) AS avg_q"),
        F.expr("avg(shift) AS mean_shift"),
        F.expr("max(shift) AS max_shift"),
        F.expr(f"count_if(shift > {RANK_CHANGE_THRESHOLD}) AS n_moved"),
    )


def get_labelled_predictions(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each model's predictions to the non-null, human-annotated ``is_positive`` labels."""
    ground_truth = labels.filter("is_positive IS NOT NULL").select(
        "rpid", "is_positive"
    )
    return sentiment.sentiment_from_logits(outputs).join(ground_truth, "rpid")


def neutral_threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Report coverage and accuracy per model and threshold from ``get_labelled_predictions`` output."""
    is_correct = "(sentiment_score > 0) = is_positive"
    row_exprs = (
        f"""{pct} AS threshold_pct, count(*) AS n_labelled,
            count_if(confidence >= {pct} / 100) AS n_decided,
            count_if(confidence >= {pct} / 100 AND {is_correct}) AS n_correct"""
        for pct in THRESHOLD_PERCENTAGES
    )
    counts = summary_rows(predictions, row_exprs, by=["model_name"])
    return counts.selectExpr("*", "try_divide(n_correct, n_decided) AS accuracy")
