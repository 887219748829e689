"""Utilities for processing text in Arrow batches within a Spark task."""

import ctypes
import sys
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_SPACE = np.uint32(ord(" "))


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert values to Python objects, to avoid holding a second copy of the batch."""
    return (text.as_py() for text in texts)


def iter_byte_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` each to bound memory use. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release freed memory to the OS. Call this at the end of a task that has read many texts.

    Spark reuses Python workers across tasks. Their allocators would otherwise retain peak memory
    through intervening stages, when the JVM needs the executor's memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class TextNormalizer:
    """Normalizes text to lowercase words, each with a single space before and after it.

    Words are runs of letters, plus digits if ``keep_digits`` is set. Create one instance per task.
    """

    def __init__(self, keep_digits: bool):
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._in_word = (
            np.strings.isalnum(characters)
            if keep_digits
            else np.strings.isalpha(characters)
        )

    def code_points(self, text: str) -> np.ndarray:
        padded = f" {unicodedata.normalize('NFC', text).lower()} "
        points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        in_word = self._in_word.take(points)
        keep_mask = np.concatenate(([True], in_word[1:] | in_word[:-1]))
        return np.where(in_word, points, _SPACE)[keep_mask]

    def fold(self, text: str) -> str:
        """Return the normalized text without leading or trailing spaces."""
        return self.code_points(text)[1:-1].tobytes().decode("utf-32-le")
