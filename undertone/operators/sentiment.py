"""Convert a model's two logits to a sentiment score, a confidence and a three-class label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators import cleaning
from undertone.operators.selection import drop_exact_duplicates
from undertone.schemas import SENTIMENT

RETIRED_MODEL = "v1"
CURRENT_MODEL = "v2"
LABELS = ("positive", "negative", "neutral")

# A comment is neutral if the model's confidence is below its threshold.
NEUTRAL_THRESHOLD = 0.65
RETIRED_NEUTRAL_THRESHOLD = 0.60

_FINITE_LOGITS = "abs(logit_neg) < double('inf') AND abs(logit_pos) < double('inf')"
_P_POSITIVE = "1 / (1 + exp(-margin))"


def neutral_threshold(model: str) -> float:
    return RETIRED_NEUTRAL_THRESHOLD if model == RETIRED_MODEL else NEUTRAL_THRESHOLD


def margins(outputs: DataFrame, *columns: str, model: str | None = None) -> DataFrame:
    """Return ``rpid``, ``columns`` and the logit difference ``margin`` for rows with finite logits."""
    if model is not None:
        outputs = outputs.filter(F.col("model_name") == model)
    valid_outputs = outputs.filter(_FINITE_LOGITS)
    return valid_outputs.selectExpr("rpid", *columns, "logit_pos - logit_neg AS margin")


def with_sentiment(
    df: DataFrame,
    p_positive: str = _P_POSITIVE,
    threshold: float | str = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Add the label, score (-1 to 1) and confidence (0.5 to 1) from the positive-class probability.

    ``p_positive`` is a SQL expression that defaults to the sigmoid of the ``margin`` column.
    """
    p = f"({p_positive})"
    confidence = f"greatest({p}, 1 - {p})"
    return df.selectExpr(
        "*",
        f"{_label(confidence, f'{p} > 0.5', threshold)} AS sentiment_label",
        f"2 * {p} - 1 AS sentiment_score",
        f"{confidence} AS confidence",
    )


def _label(confidence: str, is_positive: str, threshold: float | str) -> str:
    return f"CASE WHEN {confidence} < {threshold} THEN 'neutral' WHEN {is_positive} THEN 'positive' ELSE 'negative' END"


def relabel(analyzed: DataFrame, threshold: float) -> DataFrame:
    """Recompute labels for a new threshold from the stored score and confidence."""
    return analyzed.withColumn(
        "sentiment_label",
        F.expr(_label("confidence", "sentiment_score > 0", threshold)),
    )


def sentiment_from_logits(outputs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per comment and model, with its sentiment and the given columns of ``outputs``.

    Replays produce exact duplicates, so only the requested columns need to be shuffled for
    deduplication. Supports streaming input.
    """
    deduplicated = drop_exact_duplicates(
        margins(outputs, "model_name", *columns), "rpid", "model_name"
    )
    threshold = f"if(model_name = '{RETIRED_MODEL}', {RETIRED_NEUTRAL_THRESHOLD}, {NEUTRAL_THRESHOLD})"
    return with_sentiment(deduplicated, threshold=threshold)


def comment_sentiment(outputs: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """Return one model's sentiment per comment, with ``bvid`` and ``like_count`` from ``outputs``."""
    deduplicated = drop_exact_duplicates(
        margins(outputs, "bvid", "like_count", model=model), "rpid"
    )
    return with_sentiment(deduplicated, threshold=neutral_threshold(model))


def deduplicate_margins(model_margins: DataFrame) -> DataFrame:
    """Deduplicate one model's ``margins``, leaving them partitioned for a join on ``rpid``."""
    return model_margins.groupBy("rpid").agg(F.expr("max(margin) AS margin"))


def attach_sentiment(
    comments: DataFrame, model_margins: DataFrame, threshold: float
) -> DataFrame:
    """Inner-join cleaned comments to one model's ``margins`` and add the sentiment columns."""
    joined = comments.join(deduplicate_margins(model_margins), "rpid")
    return with_sentiment(joined, threshold=threshold).drop("margin")


def clean_and_analyze(
    raw_comments: DataFrame, outputs: DataFrame, model: str = CURRENT_MODEL
) -> DataFrame:
    """Combine ``clean_comments`` and ``attach_sentiment``, saving one shuffle of the comment text.

    Model outputs are joined while the comments are still partitioned by id. Comments without an
    output are dropped only after spam deduplication, because they must still suppress their duplicates.
    """
    model_margins = deduplicate_margins(margins(outputs, model=model))
    joined = cleaning.first_fetches(raw_comments).join(model_margins, "rpid", "left")
    matched = cleaning.deduplicate_posts(joined).filter("margin IS NOT NULL")
    analyzed = with_sentiment(matched, threshold=neutral_threshold(model))
    return cleaning.select_comment_columns(analyzed, *SENTIMENT.names)
