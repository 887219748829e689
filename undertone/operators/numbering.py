"""Exact row numbers and quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from undertone.sources.scratch import materialize_with_metric


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str = "1",
) -> DataFrame:
    """Add ``row_index``, the 1-based row number within the group, and the group size ``n_total``.

    A window over the group would sort a skewed group in a single task. Instead, rows are split into
    evenly sized range partitions that are numbered independently. Groups that span several
    partitions are then offset by their row count in the preceding partitions.

    With a ``weight`` column, each row represents that many rows and ``row_index`` is the number of
    the last one. Null group keys compare equal. With no group columns, all rows form one group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    # Range boundaries are sampled, so checkpoint to give both branches below the same partitions.
    checkpointed, n_partitions = materialize_with_metric(
        partitioned, F.expr("coalesce(max(_slice), 0) + 1")
    )
    keyed = checkpointed.withColumn(
        "_group", F.struct(*group_cols) if group_cols else F.lit(0)
    )
    partition_cols = ["_group", "_slice"]
    total_weight = F.expr(f"sum({weight})")

    offsets = (
        keyed.groupBy(*partition_cols)
        .agg(total_weight.alias("_here"))
        .selectExpr(
            *partition_cols,
            "sum(_here) OVER (PARTITION BY _group ORDER BY _slice) - _here AS _earlier",
            "sum(_here) OVER (PARTITION BY _group) - _here AS _elsewhere",
        )
        .filter("_elsewhere > 0")
    )

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    locally_numbered = keyed.repartitionById(n_partitions, "_slice").withColumns(
        {
            "_so_far": total_weight.over(running_window),
            "_here": total_weight.over(full_window),
        }
    )
    # Only a partition's first and last groups can span partitions, so at most two rows each are broadcast.
    return locally_numbered.join(
        F.broadcast(offsets), partition_cols, "left"
    ).selectExpr(
        *df.columns,
        "_so_far + coalesce(_earlier, 0) AS row_index",
        "_here + coalesce(_elsewhere, 0) AS n_total",
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of the non-null values.

    Quantile q is linearly interpolated at position ``q * (n - 1)``. This matches Spark's
    ``percentile`` but avoids holding all of a group's distinct values in one task's memory.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS _n"))
    )

    def value_at(position: str) -> str:
        return f"max(if({position} BETWEEN row_index - _n AND row_index - 1, {value_col}, NULL))"

    def interpolate_quantile(name: str, quantile: float) -> Column:
        position = f"double({quantile}) * (n_total - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        fraction = f"max({position} - floor({position}))"
        return F.expr(f"{lower} + ({upper} - {lower}) * {fraction} AS {name}")

    numbered = number_rows(counts, group_cols, [value_col], weight="_n")
    return numbered.groupBy(*group_cols).agg(
        *(interpolate_quantile(*item) for item in quantiles.items())
    )
