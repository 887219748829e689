"""Static and dynamic video scores and their ranks.

The *static* score is a fixed weighted sum of five engagement counters, each normalised on a log
scale. The *dynamic* score adjusts the weights by comment quality: higher quality lowers the weight
of views and raises the weights of the other counters and of quality itself.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.operators.quality import NEUTRAL_QUALITY
from undertone.operators.ranking import with_dense_ranks, with_ranks_against
from undertone.schemas import RANKS


class Metric(NamedTuple):
    name: str
    counter: str
    weight: float
    quality_boost: float


# Each counter's weight in the static score, and that weight's relative change at maximum quality.
METRICS = (
    Metric("view", "view_count", 0.30, -0.30),
    Metric("like", "like_count", 0.25, 0.10),
    Metric("coin", "coin_count", 0.20, 0.20),
    Metric("fav", "favorite_count", 0.15, 0.15),
    Metric("share", "share_count", 0.10, 0.15),
)
QUALITY_WEIGHT = 0.20

SCORED_COUNTERS = tuple(metric.counter for metric in METRICS)
NORMS = tuple(f"norm_{metric.name}" for metric in METRICS)
MODES = ("static", "dynamic")

_FLAT_RANGE = 1e-9
_SCORE_OF_RANK = {f"rank_{mode}": f"score_{mode}" for mode in MODES}
_RANK_CHANGE = "rank_static - rank_dynamic AS rank_change"


def counter_ranges(videos: DataFrame) -> DataFrame:
    """Return one row with the min and max of each scored counter, ignoring nulls."""
    agg_exprs = (
        f"{agg}({name}) AS {agg}_{name}"
        for name in SCORED_COUNTERS
        for agg in ("min", "max")
    )
    return videos.selectExpr(*agg_exprs)


def _with_log_offsets(videos: DataFrame, ranges: DataFrame, floor: int) -> DataFrame:
    """Add each counter's offset from its minimum and the width of its range, both on a log scale."""
    columns = []
    for name, counter, *_ in METRICS:
        log_min, log_max = (
            f"log1p(greatest(_ranges.{agg}_{counter}, {floor}))"
            for agg in ("min", "max")
        )
        has_range = f"_ranges.max_{counter} IS NOT NULL"
        columns.append(f"log1p(greatest({counter}, 0)) - {log_min} AS _rise_{name}")
        columns.append(f"if({has_range}, {log_max} - {log_min}, NULL) AS _span_{name}")
    videos_with_ranges = videos.withColumn(
        "_ranges", ranges.selectExpr("struct(*)").scalar()
    )
    return videos_with_ranges.selectExpr("*", *columns)


def with_norms(videos: DataFrame) -> DataFrame:
    """Add the five counters normalised to [0, 1] over ``videos``, treating nulls and negatives as 0."""
    counters = videos.selectExpr(
        *(f"coalesce({name}, 0) AS {name}" for name in SCORED_COUNTERS)
    )
    norm_exprs = (
        f"_rise_{name} / if(_span_{name} > {_FLAT_RANGE}, _span_{name}, 1) AS norm_{name}"
        for name, *_ in METRICS
    )
    videos_with_offsets = _with_log_offsets(videos, counter_ranges(counters), floor=0)
    return videos_with_offsets.selectExpr(*videos.columns, *norm_exprs)


def with_norms_against(videos: DataFrame, stored_ranges: DataFrame) -> DataFrame:
    """Add the five normalised counters to new videos, using the stored videos' ``counter_ranges``.

    Stored bounds are floored at 1, and out-of-range values are clamped. A normalised counter is
    null if no stored video has a value for it.
    """
    norm_exprs = (
        f"""CASE WHEN _span_{name} < {_FLAT_RANGE} THEN 0
                 WHEN _span_{name} IS NOT NULL
                 THEN least(greatest(_rise_{name} / _span_{name}, 0), 1) END AS norm_{name}"""
        for name, *_ in METRICS
    )
    return _with_log_offsets(videos, stored_ranges, floor=1).selectExpr(
        *videos.columns, *norm_exprs
    )


def static_score() -> Column:
    return F.expr(
        " + ".join(f"{metric.weight} * norm_{metric.name}" for metric in METRICS)
    )


def _raw_weights(quality_expr: str) -> dict[str, str]:
    weights = {
        m.name: f"{m.weight} * (1 + {m.quality_boost} * {quality_expr})"
        for m in METRICS
    }
    return {**weights, "quality": f"{QUALITY_WEIGHT} * {quality_expr}"}


def dynamic_score(quality_col: str = "quality_q") -> Column:
    """Return the weighted mean of the normalised counters and quality. Null quality is treated as neutral."""
    quality_expr = f"coalesce({quality_col}, {NEUTRAL_QUALITY})"
    weights = _raw_weights(quality_expr).values()
    weighted_sum = " + ".join(
        f"{weight} * {value}" for weight, value in zip(weights, [*NORMS, quality_expr])
    )
    return F.expr(f"({weighted_sum}) / ({' + '.join(weights)})")


def with_scores(videos: DataFrame) -> DataFrame:
    """Add the static and dynamic scores. Requires the normalised counters and ``quality_q``."""
    return videos.withColumns(
        {"score_static": static_score(), "score_dynamic": dynamic_score()}
    )


def with_ranks(videos: DataFrame) -> DataFrame:
    """Add a dense rank for each score, and ``rank_change`` (positive if the dynamic rank is better)."""
    return with_dense_ranks(videos, _SCORE_OF_RANK).selectExpr("*", _RANK_CHANGE)


def with_estimated_ranks(videos: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """Add the ranks that new videos would have among the stored videos, which are not reranked."""
    return with_ranks_against(videos, stored_scores, _SCORE_OF_RANK).selectExpr(
        "*", _RANK_CHANGE
    )


def with_ranks_among(videos: DataFrame, all_scores: DataFrame) -> DataFrame:
    """Add ranks to a subset of videos, matching the result of ``with_ranks`` over the full set."""
    return with_ranks_against(
        videos, all_scores, _SCORE_OF_RANK, dense=True
    ).selectExpr("*", _RANK_CHANGE)


def compute_static_scores(videos: DataFrame) -> DataFrame:
    """Add the normalised counters and the static score to cleaned videos."""
    return with_norms(videos).withColumn("score_static", static_score())


def compute_unranked_scores(videos: DataFrame, quality: DataFrame) -> DataFrame:
    """Add the normalised counters, quality (null without comments) and both scores to cleaned videos."""
    return with_scores(with_norms(videos).join(quality, "bvid", "left"))


def score_videos(videos: DataFrame, quality: DataFrame) -> DataFrame:
    """Score and rank cleaned videos using only ids and metrics, then join the other columns back by id."""
    ranked = with_ranks(
        compute_unranked_scores(videos.select("bvid", *SCORED_COUNTERS), quality)
    )
    metadata = videos.drop(*SCORED_COUNTERS)
    return ranked if metadata.columns == ["bvid"] else metadata.join(ranked, "bvid")


def rerank(scores: DataFrame) -> DataFrame:
    """Recompute exact ranks for stored scores. ``changed`` flags the rows whose ranks differ."""
    ranks_expr = "struct(rank_static, rank_dynamic)"
    ranked = with_ranks(
        scores.selectExpr("*", f"{ranks_expr} AS _stored").drop(*RANKS.names)
    )
    return ranked.selectExpr(
        *scores.columns, f"_stored IS DISTINCT FROM {ranks_expr} AS changed"
    )


def compute_dynamic_weights(videos: DataFrame, quality: DataFrame) -> DataFrame:
    """Return the six weights used in each video's dynamic score, normalised to sum to 1."""
    weights = _raw_weights("q_used")
    total = " + ".join(weights.values())
    return (
        videos.select("bvid")
        .join(quality, "bvid", "left")
        .selectExpr(
            "bvid",
            "quality_q IS NOT NULL AS has_comments",
            f"coalesce(quality_q, {NEUTRAL_QUALITY}) AS q_used",
        )
        .selectExpr(
            "*",
            *(f"{weight} / ({total}) AS w_{name}" for name, weight in weights.items()),
        )
    )
