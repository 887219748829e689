"""Toxicity classification by compression distance, using per-class zstandard dictionaries.

A text window is toxic if a toxic dictionary compresses it to very few bytes, and to fewer than
the ordinary (non-toxic) dictionary does. Even toxic documents are mostly ordinary text, which has
two consequences. First, toxic dictionaries are trained only on discriminative windows. Second, a
window is a single word, since noise in the compressed size of a longer window exceeds the bytes
saved by a toxic word. Documents are scored by their count and proportion of toxic windows.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from undertone.llm.frames import sanitize_utf8, with_struct_fields
from undertone.llm.texts import TextNormalizer, iter_byte_slices, iter_texts
from undertone.sources.scratch import materialize, scratch_table

WINDOWS_PER_DICTIONARY = 8000
_TRAINED_DICTIONARY_BYTES = 16 << 10
_MIN_WINDOWS_TO_TRAIN = 8
# Delimiters make a full-window match compress much better than a partial match. Padding is needed
# because zstandard doesn't search for matches in the last bytes and stores tiny inputs uncompressed.
_OPEN = b"<(["
_CLOSE = b"])>"
_PADDING = bytes(16)
# Candidate (max_excess, min_saving) thresholds for calibration, strictest first.
_THRESHOLD_GRID = tuple(product((0, 1, 2), (4, 3, 2, 1, 0)))
_STEPS_PER_UNIT = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, window-level thresholds and document-level logistic regression weights.

    With its best toxic dictionary, a toxic window compresses to at most ``max_excess`` bytes more than
    a perfect match, and to at least ``min_saving`` bytes less than with the ordinary dictionary.
    """

    toxic_dictionaries: tuple[bytes, ...]
    ordinary_dictionary: bytes
    max_excess: int = 0
    min_saving: int = 1
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def _extract_windows(
    texts: pa.Array, normalizer: TextNormalizer
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, and the window index and text index of each occurrence."""
    words = pc.split_pattern(
        pa.array(
            [normalizer.fold(text) or None for text in iter_texts(texts)], pa.string()
        ),
        " ",
    )
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(words).to_numpy(),
    )


class _WindowCompressor:
    """Compresses each distinct window in a batch of texts once. Create one instance per task."""

    def __init__(self, model: ToxicityModel):
        self._folder = TextNormalizer(keep_digits=True)
        # The sentinel has the largest match offset in the dictionary, so no window costs more to match.
        sentinel = _OPEN + b"A GAUGE" + _CLOSE
        self._toxic = [
            self._compressor(sentinel + dictionary)
            for dictionary in model.toxic_dictionaries
        ]
        self._ordinary = self._compressor(model.ordinary_dictionary)
        self._perfect = [
            len(compressor.compress(sentinel + _PADDING)) for compressor in self._toxic
        ]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        padded = b"\1" * 16 + content + b"\1" * 16
        size_log = max(len(padded).bit_length(), 17)
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            search_log=8,
            window_log=size_log,
            hash_log=size_log,
            chain_log=size_log,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        )

    def _best_fit(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum compressed size and excess over a perfect match across toxic dictionaries."""
        sizes = excess = np.full(len(inputs), np.iinfo(np.int64).max)
        for compressor, baseline in zip(self._toxic, self._perfect):
            current_sizes = np.fromiter(
                map(len, map(compressor.compress, inputs)), np.int64
            )
            sizes = np.minimum(sizes, current_sizes)
            excess = np.minimum(excess, current_sizes - baseline)
        return sizes, excess

    def count(
        self, texts: pa.Array, thresholds: Sequence[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total window count and its toxic window count for each threshold pair."""
        distinct, window_indices, text_indices = _extract_windows(texts, self._folder)
        delimited = pc.binary_join_element_wise(
            _OPEN, distinct.cast(pa.binary()), _CLOSE + _PADDING, b""
        )
        inputs = delimited.to_numpy(zero_copy_only=False)
        (sizes, excess), saving = self._best_fit(inputs), np.zeros(
            len(inputs), np.int64
        )
        matched = excess <= max(max_excess for max_excess, _ in thresholds)
        saving[matched] = (
            np.fromiter(
                map(len, map(self._ordinary.compress, inputs[matched])), np.int64
            )
            - sizes[matched]
        )

        is_candidate = matched[window_indices]
        windows = window_indices[is_candidate]
        candidate_texts = text_indices[is_candidate]
        masks = (
            (excess[windows] <= max_excess) & (saving[windows] >= min_saving)
            for max_excess, min_saving in thresholds
        )
        n_toxic = [
            np.bincount(candidate_texts[is_toxic], minlength=len(texts))
            for is_toxic in masks
        ]
        return np.bincount(text_indices, minlength=len(texts)), np.array(n_toxic)


def _build_features(n_toxic: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, and log1p of the count and percentage of toxic windows."""
    percent = 100 * n_toxic / np.maximum(n_windows, 1)
    return np.column_stack(
        [np.ones(len(n_toxic)), np.log1p(n_toxic), np.log1p(percent)]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def train_toxicity_model(
    labelled: DataFrame,
    windows_per_dictionary: int = WINDOWS_PER_DICTIONARY,
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on full texts labelled toxic (true or 1) or non-toxic. Other columns are ignored.

    Window counts and threshold calibration use all examples. All discriminative windows are kept, split
    across as many toxic dictionaries of ``windows_per_dictionary`` as needed. Each dictionary adds one
    compression per window. The ordinary dictionary holds that many of the most frequent remaining windows.

    Rows with a null label are ignored, null text is treated as empty, and examples are deduplicated.
    Unless both classes are present, no window is toxic and every text gets the same score.
    """
    label = F.col(label_column).cast("boolean")
    sanitized = labelled.select(
        sanitize_utf8(text_column).alias("text"), label.alias("toxic")
    )
    examples = scratch_table(sanitized.filter("toxic IS NOT NULL").distinct())
    counts = materialize(_count_windows(examples).filter("n_toxic + n_ordinary > 1"))
    scored = _with_log_likelihood_ratio(counts, examples.count())

    def build_dictionary(windows: list[Row]) -> bytes:
        return _train_dictionary(
            [_OPEN + row["window"].encode() + _CLOSE for row in windows]
        )

    toxic_windows = (
        scored.filter("telling")
        .orderBy(F.desc("evidence"), "window")
        .select("window")
        .toLocalIterator()
    )
    toxic_dicts = tuple(
        map(
            build_dictionary,
            iter(lambda: list(islice(toxic_windows, windows_per_dictionary)), []),
        )
    )
    top_ordinary = (
        scored.filter("NOT telling")
        .orderBy(F.desc("n_ordinary"), "window")
        .take(windows_per_dictionary)
    )
    model = ToxicityModel(toxic_dicts or (b"",), build_dictionary(top_ordinary))
    return _calibrate(model, examples)


def _count_windows(examples: DataFrame) -> DataFrame:
    """Compute each window's document frequency per class, excluding windows too long to be words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(keep_digits=True)
        for sub_batch in (
            batch[rows] for batch in batches for rows in iter_byte_slices(batch["text"])
        ):
            distinct, window_indices, text_indices = _extract_windows(
                sub_batch["text"], normalizer
            )
            unique_pairs = pc.unique(
                window_indices.astype(np.int64) * len(sub_batch) + text_indices
            ).to_numpy()
            windows, texts = np.divmod(unique_pairs, len(sub_batch))
            is_toxic = sub_batch["toxic"].to_numpy(zero_copy_only=False)[texts]
            totals = (
                np.bincount(windows[class_mask], minlength=len(distinct))
                for class_mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [distinct, *totals], names=["window", "n_toxic", "n_ordinary"]
            )

    partial_counts = examples.mapInArrow(
        count_partition, "window string, n_toxic long, n_ordinary long"
    )
    totals = (F.sum(name).alias(name) for name in ("n_toxic", "n_ordinary"))
    return (
        partial_counts.filter("octet_length(window) <= 256")
        .groupBy("window")
        .agg(*totals)
    )


def _with_log_likelihood_ratio(counts: DataFrame, n_examples: int) -> DataFrame:
    """Add ``evidence``, the log-likelihood ratio against the class prior, and the ``telling`` flag.

    A window is flagged as discriminative if at least 75% of its texts are toxic and its ratio exceeds
    the log of the example count, so that false positives don't grow with the training set.
    """
    prior = counts.selectExpr(
        "(nvl(sum(n_toxic), 0) + 1) / (nvl(sum(n_toxic + n_ordinary), 0) + 2)"
    ).first()[0]
    terms = (
        f"nvl({count} * ln({count} / (n_toxic + n_ordinary) / {expected!r}D), 0)"
        for count, expected in (("n_toxic", prior), ("n_ordinary", 1 - prior))
    )
    mostly_toxic = F.expr("n_toxic / (n_toxic + n_ordinary)") >= max(0.75, prior)
    is_discriminative = mostly_toxic & (F.col("evidence") > math.log(n_examples + 1))
    return counts.withColumn("evidence", F.expr(" + ".join(terms))).withColumn(
        "telling", is_discriminative
    )


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a zstandard dictionary and append any windows that the trainer omitted or truncated."""
    trained = b""
    if len(windows) >= _MIN_WINDOWS_TO_TRAIN:
        trained = zstandard.train_dictionary(
            _TRAINED_DICTIONARY_BYTES, windows, k=64, d=8, split_point=1.0
        ).as_bytes()
    return trained + b"".join(
        window for window in reversed(windows) if window not in trained
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Select the thresholds and weights that minimize log loss, using a histogram of all examples."""
    columns = ["choice", "toxic", "constant", "amount", "share"]

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _WindowCompressor(model)
        histogram = Counter()
        for sub_batch in (
            batch[rows] for batch in batches for rows in iter_byte_slices(batch["text"])
        ):
            (n_windows, n_toxic), labels = (
                compressor.count(sub_batch["text"], _THRESHOLD_GRID),
                sub_batch["toxic"].to_pylist(),
            )
            for grid_index, toxic_counts in enumerate(n_toxic):
                quantized = np.rint(
                    _build_features(toxic_counts, n_windows) * _STEPS_PER_UNIT
                ).tolist()
                histogram.update(
                    (grid_index, label, *features)
                    for label, features in zip(labels, quantized)
                )
        table = np.array(
            [(*bin_key, n) for bin_key, n in histogram.items()], np.int64
        ).reshape(-1, len(columns) + 1)
        yield pa.record_batch(list(table.T), names=[*columns, "n"])

    partial_counts = examples.mapInArrow(
        build_histogram, ", ".join(f"{name} long" for name in [*columns, "n"])
    )
    histogram = np.array(
        sorted(partial_counts.groupBy(*columns).sum("n").collect())
    ).reshape(-1, len(columns) + 1)
    bins_by_threshold = (
        histogram[histogram[:, 0] == grid_index]
        for grid_index in range(len(_THRESHOLD_GRID))
    )
    fits = [
        _fit_logistic(bins[:, 2:-1] / _STEPS_PER_UNIT, bins[:, 1], bins[:, -1])
        for bins in bins_by_threshold
    ]
    best = int(np.argmin([loss for _, loss in fits]))
    max_excess, min_saving = _THRESHOLD_GRID[best]
    return replace(
        model,
        max_excess=max_excess,
        min_saving=min_saving,
        weights=tuple(fits[best][0].tolist()),
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with Newton's method and return the weights and loss.

    A small L2 penalty keeps the weights finite when the classes are separable.
    """
    weights = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(200):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - labels)) + ridge @ weights
        step = np.linalg.solve(
            features.T * (counts * probabilities * (1 - probabilities)) @ features
            + ridge,
            gradient,
        )
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights, float(
        counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (the probability that the text is toxic), ``n_toxic_windows`` and ``n_windows``.

    Reads only the text column, without truncation or a shuffle. Null or empty text has no windows and
    scores the same as any text with no toxic windows. All rows are preserved; existing columns with
    the output names are overwritten.
    """

    @F.arrow_udf("struct<toxicity: double, n_toxic_windows: long, n_windows: long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = _WindowCompressor(model)

        def score_slice(texts: pa.Array) -> pa.Array:
            n_windows, (n_toxic,) = compressor.count(
                texts, [(model.max_excess, model.min_saving)]
            )
            probabilities = _sigmoid(
                _build_features(n_toxic, n_windows) @ model.weights
            )
            fields = {
                "toxicity": probabilities,
                "n_toxic_windows": n_toxic,
                "n_windows": n_windows,
            }
            return pa.record_batch(fields).to_struct_array()

        for texts in batches:
            yield pa.concat_arrays(
                [score_slice(texts[rows]) for rows in iter_byte_slices(texts)]
            )

    return with_struct_fields(documents, score(sanitize_utf8(text_column)))
