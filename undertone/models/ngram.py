"""Spark ML sentiment model: logistic regression on character n-grams.

Most comments have no spaces between words. N-grams of one to three characters need no word
segmentation, and are long enough to capture a negation together with the term it negates.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from undertone.models.features import MAX_NGRAM_LENGTH, with_features
from undertone.operators.cleaning import with_clean_message
from undertone.operators.quality import CONFIDENCE_THRESHOLD

log = logging.getLogger(__name__)

TOLERANCE = 1e-3
MAX_ITERATIONS = 500
# L2 regularization strength relative to the summed loss; its effect shrinks as the training set grows.
L2_PENALTY = 3.0
VECTOR_BYTES_PER_TASK = 192 << 20
# One sparse vector entry: a 4-byte index and an 8-byte value.
_BYTES_PER_FEATURE = 12


@dataclass(frozen=True)
class PipelineTextModel:
    """A fitted Spark ML pipeline that outputs a two-class ``probability``.

    The pipeline may read ``message``, or the ``text_features`` built from it and the ``numbers`` columns.
    """

    pipeline: PipelineModel
    numbers: Sequence[str] = ()

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add ``p_positive``."""
        predictions = self.pipeline.transform(with_features(comments, self.numbers))
        p_positive = vector_to_array("probability")[1].alias("p_positive")
        return predictions.select(*comments.columns, p_positive)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)


def train(
    examples: DataFrame,
    numeric_cols: Sequence[str] = (),
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineTextModel:
    """Fit a model that predicts ``is_positive`` from the cleaned ``message`` and ``numeric_cols``.

    Training stops once it converges within the relative ``tolerance``. Logs a warning if it
    reaches ``max_iterations``.
    """
    max_features_sql = (
        f"{MAX_NGRAM_LENGTH}L * nvl(length(message), 0) + {len(numeric_cols) + 1}"
    )
    n_examples, n_features = examples.selectExpr(
        "count(*)", f"nvl(sum({max_features_sql}), 0)"
    ).first()
    estimator = LogisticRegression(
        featuresCol="text_features",
        family="binomial",
        maxIter=max_iterations,
        tol=tolerance,
        regParam=L2_PENALTY / max(n_examples, 1),
        standardization=False,
    )
    # One empty example per class keeps the intercept finite when a class has no real examples.
    empty_examples = examples.sparkSession.sql(
        "SELECT explode(array(false, true)) AS is_positive"
    )
    repartitioned = _repartition_for_training(examples, n_features * _BYTES_PER_FEATURE)
    features = with_features(
        repartitioned.unionByName(empty_examples, allowMissingColumns=True),
        numeric_cols,
    )
    model = estimator.fit(
        features.selectExpr("text_features", "double(is_positive) AS label")
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning("training hasn't converged after %d iterations", max_iterations)
    # Drop the summary: it references the session, which isn't serializable once any metric has been observed.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return PipelineTextModel(PipelineModel([model]), numeric_cols)


def _repartition_for_training(examples: DataFrame, vector_bytes: int) -> DataFrame:
    """Repartition large inputs by total vector size, rounding the partition count up to a multiple of the cores.

    Every iteration scans the vectors, which are about 30x larger than the stored text Spark sizes partitions
    by. Every iteration also sends one gradient per partition, so extra partitions don't help.
    """
    if vector_bytes <= VECTOR_BYTES_PER_TASK:
        return examples
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(
        cores * math.ceil(vector_bytes / VECTOR_BYTES_PER_TASK / cores)
    )


def get_labelled_examples(labels: DataFrame) -> DataFrame:
    """Return human-labelled comments with cleaned, non-empty text."""
    return with_clean_message(labels.filter("is_positive IS NOT NULL")).filter(
        "message IS NOT NULL"
    )


def get_pseudo_labelled_examples(
    predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return high-confidence predictions as training examples, excluding the held-out comments in ``labels``."""
    high_confidence = predictions.filter(f"confidence > {CONFIDENCE_THRESHOLD}")
    unlabelled = high_confidence.join(labels.select("rpid"), "rpid", "left_anti")
    return unlabelled.selectExpr("message", "sentiment_score > 0 AS is_positive")
