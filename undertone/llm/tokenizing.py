"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from undertone.llm.frames import sanitize_utf8
from undertone.llm.texts import iter_byte_slices, release_memory

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_UNCUT_TOKEN = re.compile(r"<[A-Za-z_|]+>")
_TEXT_BATCH_SIZE = 256


class TokenEncoder:
    """Gives the ids that a ``tokenizers`` file gives, without special tokens around a text.

    A byte-level BPE never joins a word with what follows it. For those, texts are cut after their
    words, each distinct chunk is encoded once, and plain words are merged by ``tiktoken`` from the
    same vocabulary. The ids are the same, at a tenth of the cost.

    Build one encoder per process: ``tokenizers`` doesn't free the cache of a discarded one.
    """

    def __init__(self, definition: str, word_ranks: dict[bytes, int] | None):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if word_ranks:
            self._merger = tiktoken.Encoding(
                "words", pat_str=".+", mergeable_ranks=word_ranks, special_tokens={}
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end."""
        if self._merger is None:
            ids = self._encode_whole(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        chunks, n_chunks_through = _split_at_word_boundaries(texts)
        encoded = chunks.dictionary_encode()
        plain = pc.match_substring_regex(encoded.dictionary, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = encoded.dictionary.filter(plain).to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            map(self._merger.encode_ordinary, words), pa.large_list(pa.uint32())
        )
        known = pa.concat_arrays(
            [word_ids, self._encode_whole(encoded.dictionary.filter(~plain))]
        )
        places = np.where(plain, np.cumsum(plain), len(words) + np.cumsum(~plain)) - 1
        ids = known.take(places[encoded.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[n_chunks_through]

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        def encode(start: int) -> pa.Array:
            some = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )

        return pa.concat_arrays(
            [encode(start) for start in range(0, len(texts) + 1, _TEXT_BATCH_SIZE)]
        )


def get_mergeable_ranks(definition: str) -> dict[bytes, int] | None:
    """The vocabulary as bytes, if the tokenizer is a plain byte-level BPE numbered in order of merging."""
    spec = json.loads(definition)
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    added = {token["content"]: token for token in spec.get("added_tokens", ())}
    altered = (
        spec.get("normalizer")
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added.values()
        )
        or not all(_UNCUT_TOKEN.fullmatch(content) for content in added)
    )
    if altered or splitter.get("type") != "ByteLevel" or "merges" not in model:
        return None
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    vocabulary = {
        token: rank for token, rank in model["vocab"].items() if token not in added
    }
    if merged != sorted(set(merged)) or len(vocabulary) != 256 + len(merged):
        return None
    # The file spells bytes that don't print as the characters from U+0100 on.
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_byte = {0x100 + number: byte for number, byte in enumerate(hidden)}
    return {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of the texts, and the number of chunks through each text.

    Every cut is one that the pre-tokenizer makes too, whatever comes before and after: behind a
    letter that punctuation follows, before the space behind anything visible, and behind a single
    line feed between something visible and a word.
    """
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    octets = np.frombuffer(data, np.uint8, bounds[-1])
    letter = ((octets | 0x20) - ord("a")) < 26
    # 0xC3 starts the letters from À to ÿ, and also × and ÷. Their last byte stands for them.
    letter[1:] |= (octets[:-1] == 0xC3) & (octets[1:] & 0xDF != 0x97)
    visible = letter | ((octets > ord(" ")) & (octets <= ord("~")))
    cuts = np.zeros(len(octets) + 1, bool)
    cuts[1:-1] = letter[:-1] & (octets[1:] <= ord(";")) | visible[:-1] & (
        octets[1:] == ord(" ")
    )
    cuts[2:-1] |= visible[:-2] & (octets[1:-1] == ord("\n")) & letter[2:]
    cuts[bounds] = True
    starts = np.flatnonzero(cuts)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data
    )
    return chunks, np.searchsorted(starts, bounds[1:])


def cut_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``max_tokens``.

    All of a document's pieces but the first are full. Returns the id as ``doc_id``, ``piece`` from
    0, ``start`` (the document's ids before it), ``length``, and ``ids`` as little-endian unsigned
    32-bit numbers. The tokenizer's file is read here and broadcast.

    A null text is empty, and so gives ``end_id`` alone. Every row is a document, even if its id is
    null or repeated. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"arguments": (definition, get_mergeable_ranks(definition))}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps a broadcast's value between tasks, and with it the encoder.
        if "encoder" not in shared.value:
            shared.value["encoder"] = TokenEncoder(*shared.value["arguments"])
        for part in (
            batch[rows] for batch in batches for rows in iter_byte_slices(batch["text"])
        ):
            ids, ends = shared.value["encoder"].encode(part["text"])
            yield _pieces(
                part["doc_id"],
                np.insert(ids, ends, end_id),
                np.diff(ends, prepend=0) + 1,
                max_tokens,
            )
        release_memory()

    texts = documents.select(
        F.col(id_column).cast("long"), sanitize_utf8(text_column)
    ).toDF("doc_id", "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_full, first_length = np.divmod(n_tokens - 1, max_tokens)
    owner = np.repeat(np.arange(len(n_tokens)), n_full + 1)
    piece = np.arange(len(owner)) - np.searchsorted(owner, owner)
    end = first_length[owner] + 1 + piece * max_tokens
    length = np.minimum(end, max_tokens)
    offsets = np.concatenate([[0], 4 * np.cumsum(length)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(owner), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(owner),
        piece.astype(np.int32),
        end - length,
        length,
        packed,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
