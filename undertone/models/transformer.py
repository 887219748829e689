"""Pretrained transformer classifiers, run inside Spark tasks with ONNX Runtime.

A model is a folder with ``model.onnx`` and ``tokenizer.json``, as produced by a standard ONNX export
of a binary sequence classifier. Its first output holds the negative and positive logits, in that
order. ``onnxruntime`` and ``tokenizers`` are only required on the executors.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.models.ngram import PipelineTextModel, train
from undertone.session import register_pickle_by_value
from undertone.sources.filesystem import Folder
from undertone.sources.scratch import materialize

register_pickle_by_value(__name__)

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
BASE_MODEL_FILE = "base_model.txt"
HEAD_FOLDER = "head"
HEAD_INPUTS = ("base_margin",)
WINDOW_TOKENS = 128
BATCH_SIZE = 64

# Spark already runs one task per core, and executors should not collect or send telemetry.
_TASK_ENVIRONMENT = {"TOKENIZERS_PARALLELISM": "false", "ORT_DISABLE_TELEMETRY": "1"}


class _Classifier:
    """Per-task ONNX inference session and tokenizer."""

    def __init__(
        self,
        model_bytes: bytes,
        tokenizer_bytes: bytes,
        window_tokens: int,
        batch_size: int,
    ):
        for name, value in _TASK_ENVIRONMENT.items():
            os.environ.setdefault(name, value)
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        gpu_providers = [
            name
            for name in onnxruntime.get_available_providers()
            if name.startswith("CUDA")
        ]
        self.session = onnxruntime.InferenceSession(
            model_bytes, options, [*gpu_providers, "CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(window_tokens)
        self.batch_size = batch_size

    def margins(self, texts: list[str]) -> np.ndarray:
        """Return each text's margin (positive minus negative logit) as a length-weighted mean over its windows."""
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(self.tokenizer.encode_batch(texts))
            for window in (encoding, *encoding.overflowing)
            if window.ids
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        weighted_sums = np.zeros(len(texts))
        weights = np.zeros(len(texts))
        for start in range(0, len(windows), self.batch_size):
            text_indices, token_ids = zip(*windows[start : start + self.batch_size])
            lengths = np.array([len(ids) for ids in token_ids])
            np.add.at(
                weighted_sums,
                list(text_indices),
                lengths * self._run(token_ids, lengths),
            )
            np.add.at(weights, list(text_indices), lengths)
        return weighted_sums / np.maximum(weights, 1)

    def _run(self, token_ids: tuple[list[int], ...], lengths: np.ndarray) -> np.ndarray:
        attention_mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(attention_mask.shape, np.int64)
        input_ids[attention_mask] = np.concatenate(token_ids)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {
            node.name: available_inputs[node.name] for node in self.session.get_inputs()
        }
        logits = self.session.run(None, input_feed)[0].astype(np.float64)
        return logits[:, 1] - logits[:, 0]


class TransformerModel:
    """A pretrained transformer. Long texts are split into token windows rather than truncated."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_tokens: int = WINDOW_TOKENS,
        batch_size: int = BATCH_SIZE,
    ):
        self.path = path
        reader = spark.read.format("binaryFile")
        contents = [
            reader.load(f"{path}/{name}").first().content
            for name in (NETWORK_FILE, TOKENIZER_FILE)
        ]
        # The broadcast is bounded: ONNX limits a model file to 2 GB, regardless of data volume.
        broadcast_files = spark.sparkContext.broadcast(
            [bytes(content) for content in contents]
        )

        @F.pandas_udf("double")
        def margin_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            classifier = _Classifier(*broadcast_files.value, window_tokens, batch_size)
            for messages in batches:
                text_indices, unique_texts = pd.factorize(messages.fillna(""))
                yield pd.Series(classifier.margins(unique_texts.tolist())[text_indices])

        self._margin = margin_udf

    def with_margin(self, comments: DataFrame) -> DataFrame:
        """Add ``base_margin``, the model's positive minus negative logit for ``message``."""
        return comments.withColumn("base_margin", self._margin("message"))

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add ``p_positive``."""
        p_positive = "1 / (1 + exp(-base_margin)) AS p_positive"
        return self.with_margin(comments).selectExpr(*comments.columns, p_positive)


@dataclass(frozen=True)
class FineTunedModel:
    """A frozen pretrained model with a classification head trained on the site's own comments.

    The head combines the base model's margin with character n-gram features, so it can override
    the base model on site-specific phrases, especially ironic ones.
    """

    base: TransformerModel
    head: PipelineTextModel

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add ``p_positive``."""
        return self.head.predict(self.base.with_margin(comments)).drop("base_margin")

    def save(self, path: str) -> None:
        """Save the head and a reference to the base model to ``path``, which must not already exist."""
        self.head.save(f"{path}/{HEAD_FOLDER}")
        Folder(SparkSession.active(), path).create_text(BASE_MODEL_FILE, self.base.path)


def fine_tune(base: TransformerModel, examples: DataFrame) -> FineTunedModel:
    """Train a head on examples with ``message`` and ``is_positive``, running base model inference only once."""
    scored_examples = materialize(
        base.with_margin(examples.select("message", "is_positive"))
    )
    return FineTunedModel(base, train(scored_examples, HEAD_INPUTS))
