"""Top-k selection, deduplication and key filtering, without sending all of a key's rows to one task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from undertone.operators.numbering import number_rows

# Largest per-key window limit that Spark also applies on the map side.
MAP_SIDE_LIMIT = 1000


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``rank_col``.

    Each task keeps at most ``k`` rows per key before the shuffle, so hot keys don't cause skew.
    If ``k`` exceeds ``MAP_SIDE_LIMIT``, the rows are numbered in slices by ``number_rows`` instead.
    """
    if k > MAP_SIDE_LIMIT:
        numbered = number_rows(df, key, order_by).filter(f"row_index <= {k:d}")
        return numbered.selectExpr(*df.columns, f"int(row_index) AS {rank_col}")
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k:d}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null keys are treated as equal."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def drop_exact_duplicates(df: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows with the same key must be identical.

    Streaming state holds only the keys. Spark would shuffle all duplicates of a row to a single
    state partition, so each task first deduplicates within each of its Arrow batches.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(key)
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows, numbered in ``place``. The limit is applied before the window."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``.

    An outer or anti join of a batch with a table always shuffles the table. With this pre-filter,
    the full table is only scanned, provided Spark finds the batch small enough to broadcast.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def find_new_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in ``table``. Avoids shuffling the table for a small batch."""
    return batch.join(
        filter_by_batch_keys(table.select(key), batch, key), key, "left_anti"
    )
