"""Suffix array and LCP array construction over multiple sequences, using prefix doubling on DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from undertone.llm.frames import with_salt
from undertone.operators.numbering import number_rows
from undertone.sources.scratch import materialize, materialize_with_metric

# Number of bits of the LCP length resolved by each comparison pass.
_BITS_PER_COMPARISON = 4


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of all sequences.

    ``symbols`` has one row per element: ``sequence``, a contiguous 0-based ``position``, the
    number of elements ``remaining`` from that position, and a ``symbol`` of any orderable type.

    Returns ``sequence``, ``position``, the suffix's 1-based ``index`` in lexicographic order, and
    ``lcp``, the length of its longest common prefix with the previous suffix. Equal suffixes are
    adjacent, in arbitrary order. The iteration count is logarithmic in the longest repeat's length.
    """
    levels = _rank_by_doubling(symbols)
    suffixes = materialize(_collect_ranks_by_level(levels))
    ordered = number_rows(suffixes.drop("remaining"), [], ["ranks", "sequence"])
    indexed = ordered.selectExpr("sequence", "position", "row_index AS index")
    previous = indexed.selectExpr(
        "index + 1 AS index", "sequence AS other_sequence", "position AS other_position"
    )
    adjacent_pairs = indexed.join(previous, "index", "left").withColumn("lcp", F.lit(0))
    for level in reversed(range(0, len(levels) - 1, _BITS_PER_COMPARISON)):
        adjacent_pairs = _extend_common_prefixes(adjacent_pairs, suffixes, level)
    return adjacent_pairs.select("sequence", "position", "index", "lcp")


def _rank_by_doubling(symbols: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first 2^k elements at each level k, dropping sequences once they have no ties."""
    sequence_window = Window.partitionBy("sequence")
    pairs = symbols.selectExpr(
        "sequence", "position", "remaining", "symbol AS head", "0 AS tail"
    )
    levels = []
    while True:
        prefix_length = 2 ** len(levels)
        ranked, any_tied = materialize_with_metric(
            _rank_pairs(pairs, prefix_length), F.max("tied")
        )
        levels.append(ranked)
        if not any_tied:
            return levels
        pairs = ranked.select(
            "sequence",
            "position",
            "remaining",
            F.col("rank").alias("head"),
            F.lead("rank", prefix_length, -1)
            .over(sequence_window.orderBy("position"))
            .alias("tail"),
            F.max("tied").over(sequence_window).alias("has_ties"),
        ).filter("has_ties")


def _rank_pairs(pairs: DataFrame, prefix_length: int) -> DataFrame:
    """Replace each (head, tail) pair with an order-preserving ``rank``. Ranks are not contiguous.

    Only one row per pair and salt is sorted, regardless of frequency. The join back is also salted.
    """
    salted = with_salt(pairs, "sequence")
    pair_window = Window.partitionBy("head", "tail")
    ranks = (
        salted.groupBy("head", "tail", "salt")
        .count()
        .repartitionByRange("head", "tail")
        .sortWithinPartitions("head", "tail", "salt")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumns(
            {
                "rank": F.min("rank").over(pair_window),
                "count": F.sum("count").over(pair_window),
            }
        )
    )
    return salted.join(ranks, ["head", "tail", "salt"]).selectExpr(
        "sequence",
        "position",
        "remaining",
        "rank",
        f"count > 1 AND remaining >= {prefix_length:d} AS tied",
    )


def _collect_ranks_by_level(levels: list[DataFrame]) -> DataFrame:
    """Collect each suffix's ``ranks`` by level. Each level refines the previous one, so the array is a sort key."""
    tagged = (
        ranked.withColumn("level", F.lit(level)) for level, ranked in enumerate(levels)
    )
    by_suffix = reduce(DataFrame.unionByName, tagged).groupBy(
        "sequence", "position", "remaining"
    )
    return by_suffix.agg(
        F.expr("sort_array(collect_list(struct(level, rank))).rank AS ranks")
    )


def _extend_common_prefixes(
    adjacent_pairs: DataFrame, suffixes: DataFrame, level: int
) -> DataFrame:
    """Extend each ``lcp`` by the consecutive blocks of 2^level elements that match in both suffixes."""
    block_size = 2**level
    frame = f"ROWS BETWEEN CURRENT ROW AND {2**_BITS_PER_COMPARISON - 2} FOLLOWING"
    blocks = suffixes.filter(
        f"size(ranks) > {level} AND remaining >= {block_size}"
    ).selectExpr(
        "sequence",
        "position AS at",
        f"collect_list(ranks[{level}]) OVER (PARTITION BY sequence, position % {block_size} ORDER BY position {frame})",
    )
    joined = (
        adjacent_pairs.withColumns(
            {"at": F.expr("position + lcp"), "other_at": F.expr("other_position + lcp")}
        )
        .join(blocks.toDF("sequence", "at", "own"), ["sequence", "at"], "left")
        .join(
            blocks.toDF("other_sequence", "other_at", "other"),
            ["other_sequence", "other_at"],
            "left",
        )
    )
    block_matches = "array_append(zip_with(own, other, (a, b) -> a <=> b), false)"
    extended_lcp = F.expr(
        f"int(lcp + {block_size} * coalesce(array_position({block_matches}, false) - 1, 0))"
    )
    return joined.withColumn("lcp", extended_lcp).select(*adjacent_pairs.columns)
