"""Tests for connected components, SimHash and embedding near-dedup against brute force. Small inputs are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.components import connected_components, find_local_roots
from undertone.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    unit_rows,
)
from undertone.llm.embedding_dedup import group_similar_embeddings
from undertone.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(rng, unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    roots = brute_force.component_minima(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_local_roots_match_brute_force():
    src, dst = np.random.default_rng(1).integers(500, size=(2, 400))
    expected = brute_force.component_minima(range(500), zip(src, dst))
    assert dict(enumerate(find_local_roots(500, src, dst))) == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\x0b\x0c\r\n",
        "One",
        "one TWO",
        "a b c d",
        "É é\xa0x \x1c y \x85 z",
        "ha " * 70_000 + "end",
    ],
    ids=range(7),
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(("max_distance", "tile_size"), [(2, 4), (3, 1024)])
def test_tiling_preserves_connected_components(spark, max_distance, tile_size):
    rng = random.Random(3)
    fingerprints = {0, 1, -1, -2, 2**63 - 1, -(2**63)}
    for _ in range(300):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value - 2**63)
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint long", [(v,) for v in fingerprints]),
        max_distance,
        tile_size,
    )
    all_pairs = brute_force.find_near_duplicate_pairs(
        {value: value for value in fingerprints}, max_distance
    )
    assert brute_force.component_minima(
        fingerprints, edges_df.collect()
    ) == brute_force.component_minima(fingerprints, all_pairs)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts}
    roots = brute_force.component_minima(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (7, long_text),
        (5, f"{long_text} more"),
        (None, long_text),
        (2, None),
        (3, ""),
        (9, "own"),
        (9, "own"),
        (None, "alone"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    groups = collect_sorted_rows(
        group_near_duplicates(input_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 5),
        (2, 2),
        (3, 2),
        (5, 5),
        (7, 5),
        (9, 9),
        (9, 9),
    ]
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "root") == [
        (doc_id, "extra") for doc_id in (None, 2, 5, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert (
        group_similar_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(64)[:, None] & np.arange(64))
    assert hadamard_transform(np.eye(64)) == pytest.approx(signs / 8)


@pytest.mark.parametrize("n_vectors", [1000, 10**6, 10**8])
def test_pairs_at_threshold_share_lsh_bucket_across_corpus_sizes(n_vectors):
    rng = np.random.default_rng(5)
    lsh = CrossPolytopeHash.tuned(64, n_vectors, 1024, threshold=0.93, recall=0.999)
    unit_vectors = unit_rows(rng.normal(size=(2000, 64)))
    buckets = lsh.buckets(unit_vectors)
    neighbor_buckets = lsh.buckets(make_vectors_at_cosine(rng, unit_vectors, 0.93))
    assert (buckets[:, :, None] == neighbor_buckets[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.99
    assert (buckets[1:, :, None] == buckets[:-1, None, :]).any(
        axis=(1, 2)
    ).mean() <= 0.15


def test_embedding_groups_match_brute_force_with_skew_and_edge_case_rows(spark):
    rng = np.random.default_rng(6)
    unit_vectors = unit_rows(rng.normal(size=(60, 48)))
    duplicates = np.repeat(unit_vectors[:1], 300, axis=0)
    parts = [
        unit_vectors,
        make_vectors_at_cosine(rng, unit_vectors, 0.95),
        make_vectors_at_cosine(rng, unit_vectors, 0.929),
        duplicates[:50],
    ]
    parts += [
        make_vectors_at_cosine(rng, duplicates, 0.995),
        make_vectors_at_cosine(rng, duplicates[:80], 0.975),
    ]
    vectors = [vector.tolist() for vector in np.vstack(parts) * 3]
    vectors += [
        None,
        [],
        [0.0] * 48,
        [0.0] * 48,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 2.0],
        [2.0, 4.1],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(reversed(vectors))]
    rows += [(-1, vectors[0], 1), (-2, vectors[0], None), (-3, vectors[0], None)]
    input_df = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    groups_df = group_similar_embeddings(input_df, label_column="label", tile_size=32)
    assert collect_sorted_rows(groups_df) == brute_force.embedding_groups(rows, 0.93)


def test_embedding_groups_handle_duplicates_null_ids_and_extreme_values(spark):
    rows = [
        (4, [1e200, 0.0], 0),
        (4, [1e200, 0.0], 0),
        (None, [1e-200, 0.0], 1),
        (None, [0.0, 1.0], 0),
    ]
    assert collect_sorted_rows(
        group_similar_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [
        (None, 0, None, True),
        (None, 2, 4, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
    ]


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    expected = brute_force.embedding_groups(
        read_table_rows(sample_dir, "embeddings"), 0.93
    )
    assert collect_sorted_rows(queries.embedding_groups(spark, sample_dir)) == expected
