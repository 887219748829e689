"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Fingerprints within Hamming distance r have popcounts that differ by at most r. The same bound
holds for the summed differences when the 64 bits are split into several bit fields. Distinct
fingerprints are therefore bucketed into cells by their per-field popcounts, cells are split into
tiles, and only tiles from cells within distance r are compared. The number of fields grows with
the input to keep the cost per fingerprint low. No match is missed, regardless of the field count.
"""

import math
from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.components import connected_components, find_local_roots
from undertone.llm.frames import document_key, temp_column_name, with_group_aggregates
from undertone.llm.texts import iter_texts
from undertone.operators.numbering import number_rows
from undertone.operators.selection import top_per_key
from undertone.operators.skew import salted_join
from undertone.sources.scratch import scratch_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_SIZE = 1024
_SEED = 42
_MAX_FIELDS = 16
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit fingerprint by a bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes, n_shingles = np.zeros(BITS, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * votes > n_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null, empty and blank
    texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a
    null id are also matched, and a component with only null ids has a null ``component_id``. Other
    columns are ignored.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    grouped = with_group_aggregates(
        members.drop("doc"), ["root"], "id", component_id=(F.min, "id")
    )
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are deduplicated too.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    key = temp_column_name(documents)
    retained_keys = members.groupBy("root").agg(F.min("doc").alias(key)).select(key)
    retained = documents.withColumn(key, document_key(id_column, text_column)).join(
        retained_keys, key, "left_semi"
    )
    rank_column = temp_column_name(retained)
    return top_per_key(retained, [key], [key], 1, rank_column).drop(key, rank_column)


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``id``, ``doc`` key and ``fingerprint``, and its component's ``root`` fingerprint."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text or b"", shingle_words) for text in iter_texts(texts)],
            pa.int64(),
        )

    fingerprinted = scratch_table(
        documents.select(
            F.col(id_column).cast("long").alias("id"),
            document_key(id_column, text_column).alias("doc"),
            fingerprint(F.col(text_column).cast("binary")).alias("fingerprint"),
        )
    )
    roots = connected_components(link_fingerprints(fingerprinted, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = salted_join(
        fingerprinted, roots, ["fingerprint"], "left", spread_by="doc"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def link_fingerprints(
    df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance``."""
    distinct = scratch_table(df.select("fingerprint").distinct())
    n_fields = _choose_field_count(distinct.count(), max_distance, tile_size)
    numbered = number_rows(
        distinct.withColumn("cell", _cell_id(n_fields)), ["cell"], ["fingerprint"]
    )
    tile = F.expr(f"struct(cell, (row_index - 1) DIV {tile_size:d} AS part) AS tile")
    tiles = scratch_table(
        numbered.groupBy(tile).agg(F.collect_list("fingerprint").alias("members"))
    )

    offsets = F.explode(
        F.expr(
            f"array({', '.join(f'{offset}L' for offset in _neighbour_cell_offsets(n_fields, max_distance))})"
        )
    )
    other_tiles = tiles.toDF("other_tile", "other_members")
    tile_pairs = (
        tiles.select("tile", offsets.alias("step"))
        .join(
            other_tiles.select("other_tile"),
            F.expr("tile.cell + step = other_tile.cell AND tile <= other_tile"),
        )
        .join(tiles, "tile")
        .join(other_tiles, "other_tile")
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["members"], batch["other_members"])
            edges = [
                _compare_tiles(a.values.to_numpy(), b.values.to_numpy(), max_distance)
                for a, b in pairs
            ]
            yield pa.record_batch(
                list(np.hstack(edges)), names=["fingerprint", "other"]
            )

    return tile_pairs.select("members", "other_members").mapInArrow(
        compare_tile_pairs, "fingerprint long, other long"
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from fingerprints to their local roots, at most one per fingerprint."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_indices, right_indices = np.divmod(
        np.flatnonzero(distances <= max_distance), len(right)
    )
    nodes = np.concatenate([left, right])
    roots = nodes[find_local_roots(len(nodes), left_indices, len(left) + right_indices)]
    return np.stack([nodes, roots]).compress(nodes != roots, axis=1)


def _cell_base(n_fields: int) -> int:
    return math.ceil(BITS / n_fields) + 1


def _cell_id(n_fields: int) -> Column:
    """Encode a fingerprint's per-field popcounts as the digits of a single cell id."""
    bounds = pairwise(BITS * field // n_fields for field in range(n_fields + 1))
    fields = (
        f"shiftrightunsigned(shiftleft(fingerprint, {low}), {BITS - high + low})"
        for low, high in bounds
    )
    digits = (
        f"bit_count({bits}) * {_cell_base(n_fields) ** digit}L"
        for digit, bits in enumerate(fields)
    )
    return F.expr(" + ".join(digits))


def _neighbour_cell_offsets(n_fields: int, max_distance: int) -> list[int]:
    """Return the non-negative cell id offsets reachable with at most ``max_distance`` bit flips."""
    flip_deltas = [
        sign * _cell_base(n_fields) ** digit
        for digit in range(n_fields)
        for sign in (-1, 1)
    ]
    offsets = {0}
    for _ in range(max_distance):
        offsets |= {offset + delta for offset in offsets for delta in flip_deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _choose_field_count(n_fingerprints: int, max_distance: int, tile_size: int) -> int:
    """Choose the field count with the lowest estimated cost: more fields mean smaller cells but more neighbours."""

    def estimate_cost_per_fingerprint(n_fields: int) -> float:
        n_neighbours = sum(
            2**k * math.comb(n_fields, k) * math.comb(max_distance, k)
            for k in range(n_fields + 1)
        )
        collision_probability = (math.pi * BITS / n_fields) ** (-n_fields / 2)
        return n_neighbours * max(tile_size, n_fingerprints * collision_probability)

    return min(range(1, _MAX_FIELDS + 1), key=estimate_cost_per_fingerprint)
