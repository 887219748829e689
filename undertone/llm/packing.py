"""Packing pieces of documents into as few training sequences as a genetic algorithm can find.

The pieces are sorted by length and dealt in turn to pools of bounded size, so each pool has the
whole corpus's mix of lengths. Several islands evolve packings of each pool, each in a group of
its own. After every epoch a shuffle takes each island's best packing to the next in the ring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from undertone.llm.frames import temp_column_name
from undertone.llm.grouping_genetic import Island
from undertone.operators.numbering import number_rows
from undertone.operators.selection import first_per_key
from undertone.sources.scratch import scratch_table


@dataclass(frozen=True)
class EvolutionConfig:
    """How hard to search. An island stops early once its pool can't do with fewer sequences."""

    pieces_per_pool: int = 8192
    islands_per_pool: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 25
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, max_tokens: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, a piece's place in that sequence, gapless from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, as ``cut_into_pieces`` gives them; a length
    that isn't from 1 to ``max_tokens`` is an error. No pool needs more sequences than best fit in
    decreasing order would. All random choices are seeded, so a retried task repeats its work.

    Every row is placed once, repeated ones too. Other columns stay, but for those of the new names.
    """
    key = temp_column_name(pieces)
    stored = scratch_table(
        pieces.drop("sequence_id", "offset").withColumn(
            key, F.monotonically_increasing_id()
        )
    )
    fits = F.col("length").between(1, max_tokens)
    length = F.when(fits, F.col("length")).otherwise(
        F.raise_error(f"a piece must have 1 to {max_tokens} tokens")
    )
    narrow = stored.select(key, "doc_id", "piece", length.cast("int").alias("length"))
    n_pools = f"((n_total - 1) DIV {evolution.pieces_per_pool:d} + 1)"
    dealt = number_rows(
        narrow, [], [F.desc("length"), "doc_id", "piece", key]
    ).selectExpr(
        key,
        "length",
        f"(row_index - 1) % {n_pools} AS pool",
        f"int((row_index - 1) DIV {n_pools}) AS slot",
    )

    in_sequence = Window.partitionBy("pool", "bin").orderBy("slot")
    places = dealt.join(
        _select_best_packing(dealt, max_tokens, evolution), ["pool", "slot"]
    ).select(
        key,
        (F.col("pool") * evolution.pieces_per_pool + F.col("bin")).alias("sequence_id"),
        (F.sum("length").over(in_sequence) - F.col("length")).alias("offset"),
    )
    return stored.join(places, key).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Per ``sequence_id`` its ``n_tokens``, all its ``ids``, and the ``pieces`` that attention must keep apart."""
    in_order = F.expr(
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), in_order)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts, binary(''), (ids, part) -> ids || part.ids) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )


def _select_best_packing(
    dealt: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """The ``bin`` of each ``pool`` and ``slot`` in the best packing of any of the pool's islands."""
    pools = dealt.groupBy("pool").agg(
        F.expr("sort_array(collect_list(length), false) AS lengths")
    )
    islands = pools.selectExpr(
        "*",
        f"explode(sequence(0, {evolution.islands_per_pool - 1:d})) AS island",
        "false AS migrant",
        "cast(array() AS array<array<int>>) AS packings",
    )
    for epoch in range(evolution.epochs):
        islands = run_epoch(islands, capacity, evolution, epoch)
    best = first_per_key(
        islands.filter("NOT migrant"),
        ["pool"],
        [F.expr("array_max(packings[0])"), "island"],
    )
    return best.selectExpr("pool", "posexplode(packings[0]) AS (slot, bin)")


def run_epoch(
    islands: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island with its immigrant. It gives a row of survivors and a row for its neighbour."""

    def evolve(rows: pa.Table) -> pa.Table:
        pool = rows["pool"][0].as_py()
        number = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([evolution.seed, pool, number, epoch]),
        )
        present = [
            packing.values.to_numpy()
            for row in rows.sort_by("migrant")["packings"]
            for packing in row
        ]
        population = present or island.found(evolution.population)
        survivors = island.evolve(
            population, evolution.population, evolution.children_per_epoch
        )
        columns = {
            "pool": pa.array([pool, pool], pa.int64()),
            "island": pa.array(
                [number, (number + 1) % evolution.islands_per_pool], pa.int32()
            ),
            "migrant": [False, True],
            "lengths": pa.array([lengths, lengths], pa.list_(pa.int32())),
            "packings": pa.array(
                [survivors, survivors[:1]], pa.list_(pa.list_(pa.int32()))
            ),
        }
        return pa.table(columns)

    schema = "pool long, island int, migrant boolean, lengths array<int>, packings array<array<int>>"
    return islands.groupBy("pool", "island").applyInArrow(evolve, schema)
