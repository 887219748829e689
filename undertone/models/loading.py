"""Common interface for loading and evaluating saved text models."""

import logging
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from undertone.models import transformer
from undertone.models.ngram import PipelineTextModel
from undertone.sources.filesystem import Folder
from undertone.sources.scratch import materialize

log = logging.getLogger(__name__)


class TextModel(Protocol):
    def predict(self, comments: DataFrame) -> DataFrame:
        """Add ``p_positive``, the probability that the cleaned ``message`` is positive."""


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Load a pretrained transformer, a fine-tuned transformer or a Spark ML pipeline from ``path``."""
    folder = Folder(spark, path)
    if folder.exists(transformer.NETWORK_FILE):
        return transformer.TransformerModel(spark, path)
    if folder.exists(transformer.BASE_MODEL_FILE):
        base = transformer.TransformerModel(
            spark, folder.read_text(transformer.BASE_MODEL_FILE)
        )
        head = PipelineModel.load(folder.path_of(transformer.HEAD_FOLDER))
        return transformer.FineTunedModel(
            base, PipelineTextModel(head, transformer.HEAD_INPUTS)
        )
    return PipelineTextModel(PipelineModel.load(path))


def evaluate(model: TextModel, examples: DataFrame) -> DataFrame:
    """Return the probability and predicted class for each labelled comment, and log the accuracy."""
    predictions = materialize(
        model.predict(examples).selectExpr(
            "rpid", "is_positive", "p_positive", "p_positive > 0.5 AS predicted"
        )
    )
    accuracy, n_examples = predictions.selectExpr(
        "avg(int(predicted = is_positive))", "count(*)"
    ).first()
    log.info("accuracy %s on %d held-out comments", accuracy, n_examples)
    return predictions
