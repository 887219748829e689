"""Hashed character n-gram features as Spark ML vectors, vectorized over Arrow batches.

Spark's ``HashingTF`` needs a string object per n-gram, about a hundred per comment. Here a batch
is one array of code points, and each n-gram's hash is computed incrementally from its prefix's hash.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Changing any of these three values invalidates saved models.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPARSE_VECTOR_TYPE = 0


def with_features(comments: DataFrame, numbers: Sequence[str] = ()) -> DataFrame:
    """Add ``text_features``: binary n-gram features of the lowercased ``message``, then the ``numbers`` columns."""
    vectorize_udf = F.arrow_udf(_build_sparse_vectors, VectorUDT())
    return comments.withColumn("text_features", vectorize_udf("message", *numbers))


def _build_sparse_vectors(messages: pa.Array, *numbers: pa.Array) -> pa.Array:
    texts = [(text or "").lower() for text in messages.to_pylist()]
    size = 1 << FEATURE_BITS
    rows, indices = np.divmod(_distinct_feature_keys(texts), size)
    values = np.ones(len(indices))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    for column in numbers:
        indices = np.insert(indices, offsets[1:], size)
        values = np.insert(values, offsets[1:], column.fill_null(0).to_numpy())
        offsets = offsets + np.arange(len(offsets))
        size = size + 1
    fields = {
        "type": np.full(len(texts), _SPARSE_VECTOR_TYPE, np.int8),
        "size": np.full(len(texts), size, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distinct_feature_keys(texts: list[str]) -> np.ndarray:
    """Return the sorted, distinct values of ``row_id << FEATURE_BITS | feature_index`` over all n-grams."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    row_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    hashes = np.zeros_like(code_points)
    key_arrays = []
    for offset in range(MAX_NGRAM_LENGTH):
        end_code_points = code_points[offset:]
        end_row_ids = row_ids[offset:]
        hashes = (
            hashes[: len(end_code_points)] + end_code_points + 1
        ) * _GOLDEN_RATIO_MULTIPLIER
        feature_indices = (hashes >> (64 - FEATURE_BITS)).astype(np.int64)
        is_same_row = row_ids[: len(end_row_ids)] == end_row_ids
        key_arrays.append((end_row_ids << FEATURE_BITS | feature_indices)[is_same_row])
    sorted_keys = np.sort(np.concatenate(key_arrays))
    return sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
