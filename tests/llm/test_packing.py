"""Tests for tokenization against the reference tokenizer and for lossless packing. Small texts are synthetic."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.grouping_genetic import Island
from undertone.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    run_epoch,
)
from undertone.llm.tokenizing import TokenEncoder, cut_into_pieces, get_mergeable_ranks


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"


@pytest.mark.parametrize(
    ("name", "has_shortcut"),
    [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)],
)
def test_encoder_ids_match_reference_tokenizer(tokenizer_dir, name, has_shortcut):
    rng = random.Random(1)
    tokenizer_json = Path(tokenizer_dir, name).read_text(encoding="utf-8")
    fragments = [
        *"  \n\n\t\r\0\x1c\x85\xa0aÉé×÷ß'.,;1@[中😀",
        "the",
        "'s",
        "'ll",
        "42",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    ranks = get_mergeable_ranks(tokenizer_json)
    assert bool(ranks) == has_shortcut
    ids, end_offsets = TokenEncoder(tokenizer_json, ranks).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_genetic_packing_beats_best_fit_on_adversarial_input():
    rng = np.random.default_rng(1)
    pairs = np.column_stack([rng.integers(380, 490, 60), rng.integers(250, 260, 60)])
    lengths = np.append(pairs, 1000 - pairs.sum(axis=1))
    island = Island(lengths, 1000, rng)
    best_packing = island.evolve(island.found(4), size=4, n_children=400)[0]
    assert best_packing.min() == 0 and np.bincount(best_packing, lengths).max() <= 1000
    assert best_packing.max() + 1 < best_fit_decreasing(lengths, 1000)


def test_elite_migrates_to_next_island(spark):
    schema = "pool long, island int, migrant boolean, lengths array<int>, packings array<array<int>>"
    suboptimal, optimal = [0, 1, 2], [0, 0, 0]
    islands_df = make_df(
        spark,
        schema,
        [(0, n, False, [3, 2, 1], [suboptimal if n else optimal]) for n in range(3)],
    )
    for epoch in range(2):
        islands_df = run_epoch(
            islands_df, 6, EvolutionConfig(children_per_epoch=0), epoch
        )
    populations = collect_sorted_rows(
        islands_df.filter("NOT migrant"), "island", "packings"
    )
    assert [packings[0] for _, packings in populations] == [
        optimal,
        optimal,
        suboptimal,
    ]


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_path):
    texts = {doc_id: prose(doc_id, doc_id % 40) for doc_id in range(200)}
    texts |= {
        -1: None,
        -2: " the" * 63,
        -3: " the" * 64,
        -4: prose(1, 20_000),
        None: "no id",
    }
    rows = [*texts.items(), (7, texts[7])]
    pieces_df = cut_into_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path, 64, end_id=0
    )
    conflicting_df = pieces_df.selectExpr("*", "'extra' AS offset", "'extra' AS pool")
    packed_df = pack_pieces(conflicting_df, 64, EvolutionConfig(pieces_per_pool=300))

    actual = defaultdict(list)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for offset, length, doc_id, piece in sequence.pieces:
            actual[doc_id, piece].append(ids[offset : offset + length])
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece].append(ids[max(end - 64, 0) : end])
    assert actual == expected


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    assert queries.packing_plan(documents(spark, []), tokenizer_dir).collect() == []


def test_sample_documents_need_no_more_sequences_than_best_fit(
    spark, sample_dir, tokenizer_dir, tokenizer_path
):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        list(texts), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }
    pieces = queries.packed_documents(spark, sample_dir, tokenizer_dir).collect()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, ids.values()))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= best_fit_decreasing(
        [piece.length for piece in pieces], 2048
    )
