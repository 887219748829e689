"""Helpers for building reports with a fixed set of rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def summary_rows(
    df: DataFrame, row_exprs: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several report rows per group in one pass.

    Each item of ``row_exprs`` lists the aliased aggregates of one row. Without grouping columns,
    the rows are returned even if the input is empty.
    """
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return df.groupBy(*by).agg(F.expr(f"inline(array({structs}))"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def counts_by_table(
    spark: SparkSession, counts: dict[str, dict[str, int]]
) -> DataFrame:
    """Convert a job's counts to a DataFrame with one row per ``table_name``."""
    rows = [
        {"table_name": table, **table_counts} for table, table_counts in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
