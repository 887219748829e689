"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Tasks emit only counts and one link per vector, never the pairs. Large groups are handled exactly:

* Identical vectors are deduplicated before hashing and carry a copy count.
* An oversized bucket is split into blocks, and each pair of blocks is processed as a separate tile.
* Vectors within half the threshold angle of a common centre form a *ball* and are all linked. A very
  large group of near-duplicates is therefore counted, and compared only with vectors outside its ball.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from undertone.llm.components import connected_components, find_local_roots
from undertone.llm.cross_polytope import MIN_WIDTH, CrossPolytopeHash, unit_rows
from undertone.llm.frames import with_struct_fields, with_group_aggregates
from undertone.operators.skew import salted_join
from undertone.sources.scratch import scratch_table

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.999
TILE_SIZE = 1024
# Number of vectors sampled to find balls. Groups that the sample misses are compared in tiles.
BALL_SAMPLE_SIZE = 1000
_NO_BALL = -1
_BUCKET_KEYS = ["label", "dimensions", "bucket"]


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's id, ``n_links`` (number of other rows linked directly), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether it has that id). A pair at the threshold is found with
    probability of about ``recall``, closer pairs with higher probability, and pairs below it are never linked.

    Vectors are compared only if they have the same dimension and, given a ``label_column``, the same
    non-null label. Null, empty and zero vectors, and vectors with a null or non-finite element, are
    never linked. Duplicate rows link to each other. Rows with null ids are linked too, and a
    component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
    ).withColumn(
        "digest",
        F.expr(
            "struct(xxhash64(1, label, vector) AS a, xxhash64(2, label, vector) AS b)"
        ),
    )
    nodes = scratch_table(_distinct_vectors(df))
    hashed = scratch_table(
        with_struct_fields(
            nodes, _assign_buckets_and_ball(nodes, threshold, recall, tile_size)
        )
    )
    links = scratch_table(
        _verify_candidates(_assign_tiles(hashed, tile_size), threshold).unionByName(
            _links_in_balls(hashed)
        )
    )

    node_stats = (
        nodes.select("node", "digest", "copies", "first_id")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "n_links": F.expr("nvl(n_links, 0) + copies - 1"),
            }
        )
    )
    node_components = with_group_aggregates(
        node_stats, ["root"], "node", component_id=(F.min, "first_id")
    )
    row_digests = scratch_table(df.select("id", "digest"))
    component_id = F.coalesce("component_id", "id")
    return salted_join(
        row_digests, node_components, ["digest"], "left", spread_by="id"
    ).select(
        F.col("id").alias(id_column),
        F.expr("nvl(n_links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and null labels, and return one ``node`` per distinct label and vector."""
    is_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    return (
        df.filter(f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("digest", "label", "vector")
        .agg(F.expr("count(*) AS copies"), F.expr("min(id) AS first_id"))
        .withColumns(
            {"dimensions": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, unit_rows(_to_matrix(vectors.take(indices)))


def _assign_buckets_and_ball(
    nodes: DataFrame, threshold: float, recall: float, tile_size: int
) -> Column:
    """Tune the LSH to the data and return a struct column with each vector's ``buckets`` and ``ball``."""
    width = F.expr(f"shiftleft(1, length(bin(greatest(dimensions, {MIN_WIDTH}) - 1)))")
    sizes = (
        nodes.groupBy("label", "dimensions")
        .count()
        .groupBy(width)
        .agg(F.max("count"), F.sum("count"))
    )
    hashers, n_nodes = {}, 0
    for padded_width, max_group_size, total in sizes.collect():
        hashers[padded_width] = CrossPolytopeHash.tuned(
            padded_width, max_group_size, tile_size, threshold, recall
        )
        n_nodes += total
    # Cosine of half the threshold angle, plus a small margin for floating-point error.
    ball_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    centres = _find_ball_centres(
        nodes, ball_cosine, least_share=tile_size / max(n_nodes, 1)
    )

    @F.arrow_udf("struct<buckets: array<long>, ball: long>")
    def assign_vectors(vectors: pa.Array) -> pa.Array:
        buckets = [None] * len(vectors)
        balls = np.full(len(vectors), _NO_BALL)
        for indices, unit_vectors in _group_by_dimension(vectors):
            dim = unit_vectors.shape[1]
            for row, row_buckets in zip(
                indices,
                hashers[min(w for w in hashers if w >= dim)].buckets(unit_vectors),
            ):
                buckets[row] = row_buckets
            for ball, centre in reversed(list(enumerate(centres.get(dim, ())))):
                balls[indices[unit_vectors @ centre >= ball_cosine]] = ball
        return pa.StructArray.from_arrays(
            [pa.array(buckets, pa.list_(pa.int64())), balls], ["buckets", "ball"]
        )

    return assign_vectors("vector")


def _find_ball_centres(
    nodes: DataFrame, ball_cosine: float, least_share: float
) -> Mapping[int, list[np.ndarray]]:
    """Return, per dimension, the centres of balls covering at least ``least_share`` of a sample, largest first."""
    sample = (
        nodes.orderBy("digest")
        .limit(BALL_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    centres = {}
    for _, unit_vectors in _group_by_dimension(sample):
        adjacency = unit_vectors @ unit_vectors.T >= ball_cosine
        while (n_neighbours := adjacency.sum(axis=1)).max() >= max(
            2, least_share * len(sample)
        ):
            in_ball = adjacency[n_neighbours.argmax()].copy()
            centres.setdefault(unit_vectors.shape[1], []).append(
                unit_rows(unit_vectors[in_ball].sum(axis=0)[None])[0]
            )
            adjacency[:, in_ball] = False
    return centres


def _links_in_balls(hashed: DataFrame) -> DataFrame:
    ball_keys = ["label", "dimensions", "ball"]
    members = hashed.filter(F.col("ball") != _NO_BALL).select(
        *ball_keys, "node", "copies"
    )
    totals = with_group_aggregates(
        members, ball_keys, "node", root=(F.min, "node"), in_ball=(F.sum, "copies")
    )
    return totals.selectExpr("node", "root", "in_ball - copies AS n_links")


def _split_oversized_buckets(members: DataFrame, tile_size: int) -> DataFrame:
    """Split buckets larger than ``tile_size`` into blocks. Each ball gets ``n_own`` blocks, starting at ``first``."""
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    return (
        members.groupBy(*_BUCKET_KEYS, "ball")
        .count()
        .withColumn("n_own", F.ceil(F.col("count") / tile_size))
        .withColumns(
            {
                "first": F.sum("n_own").over(bucket_window.orderBy("ball"))
                - F.col("n_own"),
                "n_blocks": F.sum("n_own").over(bucket_window),
                "count": F.sum("count").over(bucket_window),
            }
        )
        .filter(F.col("count") > tile_size)
    )


def _assign_tiles(hashed: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each vector to all of its tiles. A tile pairs blocks ``low`` and ``high`` of a bucket."""
    members = hashed.withColumn("bucket", F.explode("buckets"))
    oversized_buckets = scratch_table(_split_oversized_buckets(members, tile_size))
    assigned = salted_join(
        members, oversized_buckets, [*_BUCKET_KEYS, "ball"], "left", spread_by="node"
    ).withColumns(
        {
            "block": F.expr("nvl(first + pmod(digest.a, n_own), 0)"),
            "n_skipped": F.expr(f"if(ball = {_NO_BALL}, 0, nvl(n_own, 0))"),
        }
    )
    n_partners = "int(nvl(n_blocks, 1) - n_skipped)"
    partner_blocks = f"transform(array_repeat(0, {n_partners}), (_, b) -> if(b >= first, b + n_skipped, b))"
    return assigned.withColumn("partner", F.explode(F.expr(partner_blocks))).selectExpr(
        *_BUCKET_KEYS,
        *("least(block, partner) AS low", "greatest(block, partner) AS high", "block"),
        *("node", "copies", "ball", "buckets", "vector"),
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Check exact cosine similarity per tile, returning each linked vector's linked row count and local root."""

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        bucket, low, high = (part.as_py() for part in key[-3:])
        nodes, copies, balls, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "ball", "block")
        )
        unit_vectors = unit_rows(_to_matrix(tile["vector"]))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        left_idx, right_idx = np.nonzero(
            np.triu(is_similar, 1) if low == high else is_similar
        )
        pairs = np.stack([left[left_idx], right[right_idx]])
        pairs = pairs[
            :, (balls[pairs[0]] != balls[pairs[1]]) | (balls[pairs[0]] == _NO_BALL)
        ]
        pairs = _deduplicate_bucket_pairs(bucket, pairs, _to_matrix(tile["buckets"]))
        n_links = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)
        ).astype(np.int64)
        roots = nodes[find_local_roots(len(nodes), *pairs)]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    return tiles.groupBy(*_BUCKET_KEYS, "low", "high").applyInArrow(
        verify_tile, "node long, root long, n_links long"
    )


def _deduplicate_bucket_pairs(
    bucket: int, pairs: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Drop pairs that also share a lower-numbered bucket, so each pair is counted exactly once."""
    if not pairs.size:
        return pairs
    is_paired = np.bincount(pairs.ravel(), minlength=len(buckets)) > 0
    paired_buckets = buckets[is_paired]
    rows, slots = np.nonzero(paired_buckets < bucket)
    lower_buckets, columns = np.unique(paired_buckets[rows, slots], return_inverse=True)
    membership = np.zeros((len(paired_buckets), len(lower_buckets)), bool)
    membership[rows, columns] = True
    shared = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    left_idx, right_idx = (np.cumsum(is_paired) - 1)[pairs]
    return pairs[:, (shared @ shared.T)[left_idx, right_idx] == 0]
