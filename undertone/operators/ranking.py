"""Compute exact global ranks by score without moving all rows to a single partition.

Scores are rounded to nine decimals and compared as integer *levels*. Approximate quantiles split the
levels into *bands* with similar row counts, regardless of the score distribution. A rank is the
position within the band, computed by a per-band window, plus the total size of all higher bands.
The choice of boundaries does not affect the ranks.

Tied rows are aggregated before the window. A tie large enough to fill a band, such as videos with no
views, appears as a repeated quantile. Only these hot keys are salted when joining the ranks back.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.functions.numbers import quantize_score
from undertone.operators.skew import max_salts
from undertone.sources.scratch import materialize, materialize_with_metric

MAX_BANDS = 1000
_NULL_LEVEL = -1


def _level(score_col: str) -> Column:
    return F.coalesce(quantize_score(score_col), F.lit(_NULL_LEVEL))


def _bigint_array_sql(values: Sequence[int]) -> str:
    return f"cast(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"


def _band_boundaries(videos: DataFrame, ranks: Mapping[str, str]) -> Column:
    """Return a struct holding the ascending band boundaries for each rank column."""
    n_bands = min(max_salts(videos.sparkSession), MAX_BANDS)
    probabilities = F.expr(
        f"array({', '.join(f'{i / n_bands}D' for i in range(1, n_bands))})"
    )
    boundaries = {
        name: F.percentile_approx(_level(score_col), probabilities, 4 * n_bands)
        for name, score_col in ranks.items()
    }
    return F.struct(
        *(
            F.coalesce(levels, F.array()).alias(name)
            for name, levels in boundaries.items()
        )
    )


def _band(boundaries: Sequence[int]) -> Column:
    """Return the band index: the number of boundaries at or below ``_level``, found by binary search."""
    steps = _bigint_array_sql(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )
    boundary_reached = (
        f"get({_bigint_array_sql(boundaries)}, int(n + step - 1)) <= _level"
    )
    return F.expr(
        f"aggregate({steps}, 0L, (n, step) -> if({boundary_reached}, n + step, n))"
    )


def rank_levels(
    levels: DataFrame, boundaries: Sequence[int], within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_rank`` for each distinct ``_level`` as 1 + the total ``_weight`` of all higher levels."""
    banded = levels.withColumn("_band", _band(sorted(set(boundaries))))
    band_key = [*within, "_band"]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    band_offsets = (
        banded.groupBy(*band_key)
        .agg(F.expr("sum(_weight) AS _size"))
        .selectExpr(
            *band_key,
            f"sum(_size) OVER ({partition_clause} ORDER BY _band DESC) - _size AS _higher",
        )
    )
    offset_in_band = f"sum(_weight) OVER (PARTITION BY {', '.join(band_key)} ORDER BY _level DESC) - _weight AS _above"
    # At most MAX_BANDS rows per ranking are broadcast.
    with_offsets = banded.selectExpr("*", offset_in_band).join(
        F.broadcast(band_offsets), band_key
    )
    return with_offsets.selectExpr(*within, "_level", "1 + _higher + _above AS _rank")


def _with_rank(
    videos: DataFrame,
    name: str,
    score_col: str,
    level_ranks: DataFrame,
    boundaries: Sequence[int],
) -> DataFrame:
    quantized = videos.withColumn("_level", _level(score_col))
    if skewed_levels := [
        level for level, count in Counter(boundaries).items() if count > 1
    ]:
        n_salts = f"if(array_contains({_bigint_array_sql(skewed_levels)}, _level), {max_salts(videos.sparkSession)}L, 1L)"
        quantized = quantized.selectExpr(
            "*", f"pmod(xxhash64(bvid), {n_salts}) AS _salt"
        )
        level_ranks = level_ranks.selectExpr(
            "*", f"explode(sequence(0L, {n_salts} - 1)) AS _salt"
        )
    join_keys = [column for column in level_ranks.columns if column != "_rank"]
    return quantized.join(level_ranks, join_keys, "left").selectExpr(
        *videos.columns, f"_rank AS {name}"
    )


def with_dense_ranks(
    videos: DataFrame, ranks: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based dense rank for each ``{rank column: score column}``, highest score first.

    Equal scores share a rank, no rank is skipped, and null scores tie for last. ``within`` lists
    columns that partition the data into a small number of separate rankings, such as weight variants.
    The rows are checkpointed and shuffled, so they should be narrow.
    """
    checkpointed, boundaries = materialize_with_metric(
        videos, _band_boundaries(videos, ranks)
    )
    ranked = checkpointed
    for name, score_col in ranks.items():
        levels = checkpointed.select(
            *within, _level(score_col).alias("_level"), F.expr("1 AS _weight")
        ).distinct()
        ranked = _with_rank(
            ranked,
            name,
            score_col,
            rank_levels(levels, boundaries[name], within),
            boundaries[name],
        )
    return ranked


def with_ranks_against(
    videos: DataFrame, stored: DataFrame, ranks: Mapping[str, str], dense: bool = False
) -> DataFrame:
    """Add a rank for each ``{rank column: score column}``: 1 + the number of stored rows scoring higher.

    With ``dense``, equal stored scores count once, so a subset of stored videos can be dense-ranked without
    joining the full table. Rows in ``videos`` don't affect each other's ranks. Null scores get null ranks.
    """
    ranked = materialize(videos)
    score_cols = ranks.values()
    all_scores = ranked.selectExpr(*score_cols, "0 AS _weight").union(
        stored.selectExpr(*score_cols, "1")
    )
    boundaries = all_scores.agg(_band_boundaries(videos, ranks)).first()[0]
    weight = (F.max if dense else F.sum)("_weight").alias("_weight")
    for name, score_col in ranks.items():
        levels = all_scores.groupBy(_level(score_col).alias("_level")).agg(weight)
        ranked = _with_rank(
            ranked,
            name,
            score_col,
            rank_levels(levels, boundaries[name]),
            boundaries[name],
        )
    rank_exprs = (
        f"if({score_col} IS NULL, NULL, {name}) AS {name}"
        for name, score_col in ranks.items()
    )
    return ranked.selectExpr(*videos.columns, *rank_exprs)
