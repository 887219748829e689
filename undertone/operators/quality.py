"""The quality coefficient of a video's comment section.

* Tone, ``s_score``: the mean sentiment, weighted by ``ln(1 + likes)``.
* Consistency, ``c_score``: one minus the standard deviation of the sentiment, floored at 0.
* Depth, ``d_score``: the share of comments with a high-confidence prediction.
* ``quality_q``: a weighted blend of the three, from 0 to 1.

All four are derived from six *moments* per video. Moments are aggregated map-side, so even a viral
video shuffles only one row per task, and can be merged across batches without rereading comments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.functions.numbers import precise_mean, precise_sum
from undertone.operators.selection import top_per_key
from undertone.schemas import QUALITY

CONFIDENCE_THRESHOLD = 0.7
# Weights of tone, consistency and depth in the quality coefficient.
BLEND_WEIGHTS = (0.5, 0.25, 0.25)
NEUTRAL_QUALITY = 0.5
# Defaults used by on-demand analysis for videos without comments.
NO_COMMENT_DEFAULTS = dict(zip(QUALITY.names, (0.0, 1.0, 0.0, NEUTRAL_QUALITY, 0)))

MOMENTS = (
    "comment_count_used",
    "n_confident",
    "weight",
    "weighted_score",
    "mean",
    "variance",
)
_LIKES = "greatest(like_count, 0)"


def blend_quality(
    tone: float | str = BLEND_WEIGHTS[0],
    consistency: float | str = BLEND_WEIGHTS[1],
    depth: float | str = BLEND_WEIGHTS[2],
) -> Column:
    """Return the quality coefficient for the given weights, each a number or a SQL expression."""
    return F.expr(
        f"({tone}) / (1 + exp(-2 * s_score)) + ({consistency}) * c_score + ({depth}) * d_score"
    )


def compute_moments(comments: DataFrame, by: Sequence[str] = ("bvid",)) -> DataFrame:
    """Aggregate moments per group from ``like_count``, ``sentiment_score`` and ``confidence``."""
    return comments.groupBy(*by).agg(
        F.expr("count(*) AS comment_count_used"),
        F.expr(f"count_if(confidence > {CONFIDENCE_THRESHOLD}) AS n_confident"),
        precise_sum(f"log1p({_LIKES})").alias("weight"),
        precise_sum(f"log1p({_LIKES}) * sentiment_score").alias("weighted_score"),
        precise_mean("sentiment_score").alias("mean"),
        F.expr("var_pop(sentiment_score) AS variance"),
    )


def merge_moments(batch_moments: DataFrame, stored_moments: DataFrame) -> DataFrame:
    """Merge new and stored moments for the videos in ``batch_moments``.

    Also returns ``n_added`` and the stored quality as ``previous_q``. Variances are combined using
    the difference between the means, which avoids the catastrophic cancellation of a sum of squares.
    """
    new = batch_moments.selectExpr("bvid", "struct(*) AS new")
    old = stored_moments.selectExpr("bvid", "struct(*) AS old")
    sum_exprs = (
        f"new.{name} + coalesce(old.{name}, 0) AS {name}" for name in MOMENTS[:4]
    )
    return (
        new.join(old, "bvid", "left")
        .selectExpr("*", *sum_exprs, "coalesce(old.mean - new.mean, 0) AS gap")
        .selectExpr(
            "*", "coalesce(old.comment_count_used, 0) / comment_count_used AS old_share"
        )
        .selectExpr(
            "bvid",
            *MOMENTS[:4],
            "new.mean + old_share * gap AS mean",
            """old_share * coalesce(old.variance, 0)
               + (1 - old_share) * (new.variance + old_share * gap * gap) AS variance""",
            "new.comment_count_used AS n_added",
            "old.quality_q AS previous_q",
        )
    )


def with_quality(video_moments: DataFrame, population: bool = False) -> DataFrame:
    """Add the three components and ``quality_q``, using the sample or population standard deviation."""
    bessel_correction = (
        "1"
        if population
        else "comment_count_used / greatest(comment_count_used - 1, 1)"
    )
    return video_moments.selectExpr(
        "*",
        "coalesce(try_divide(weighted_score, weight), 0) AS s_score",
        f"greatest(1 - sqrt(variance * {bessel_correction}), 0) AS c_score",
        "n_confident / comment_count_used AS d_score",
    ).withColumn("quality_q", blend_quality())


def compute_comment_quality(
    comments: DataFrame, by: Sequence[str] = ("bvid",), population: bool = False
) -> DataFrame:
    """Return one row of quality metrics per video that has comments."""
    return with_quality(compute_moments(comments, by), population).selectExpr(
        *by, *QUALITY.names
    )


def with_online_quality(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Add on-demand quality using population stddev, with neutral defaults for videos without comments."""
    quality = compute_comment_quality(comments, population=True)
    return videos.join(quality, "bvid", "left").fillna(NO_COMMENT_DEFAULTS)


def quality_from_top_comments(comments: DataFrame, k: int = 300) -> DataFrame:
    """Compare each video's quality over all comments with its quality over the ``k`` most liked."""
    most_liked = top_per_key(comments, ["bvid"], [F.expr(_LIKES).desc(), "rpid"], k)

    def compute_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return compute_comment_quality(df).selectExpr(
            "bvid", f"comment_count_used AS n_{suffix}", f"quality_q AS q_{suffix}"
        )

    comparison = compute_metrics(comments, "all").join(
        compute_metrics(most_liked, "top"), "bvid"
    )
    # Reuse q_all for identical comment sets, since floating-point sums depend on summation order.
    return comparison.withColumn("q_top", F.expr("if(n_top = n_all, q_all, q_top)"))
