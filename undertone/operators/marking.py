"""Filter a wide Parquet table without shuffling its text columns.

Rows are selected using only the key columns and the row address (file and row number within it).
The selection is joined to a second scan as bitmaps, one bit per row, so it can still be broadcast
when the keys themselves would far exceed the broadcast limit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators import skew
from undertone.sources.scratch import materialize_with_metric

ROW_ADDRESS_COLUMNS = ("_file", "_row")
_BITMAP_BYTES = 4096
_BLOCK = "bitmap_bucket_number(_row) AS _block"


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS`` to a DataFrame read directly from Parquet files."""
    return df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index + 1 AS _row"
    )


def build_row_bitmaps(addressed: DataFrame) -> DataFrame:
    """Encode row addresses as one bitmap per file block, materialized to avoid recomputation."""
    blocks = addressed.selectExpr(*ROW_ADDRESS_COLUMNS, _BLOCK).groupBy(
        "_file", "_block"
    )
    binary_bitmaps = blocks.agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(_row)) AS bitmap")
    )
    word = "bigint(conv(hex(substring(bitmap, start, 8)), 16, -10))"
    words = f"transform(sequence(1, {_BITMAP_BYTES}, 8), start -> {word}) AS _words"
    bitmaps, n_blocks = materialize_with_metric(
        binary_bitmaps.selectExpr("_file", "_block", words), F.count("*")
    )
    return bitmaps.hint(
        "broadcast" if n_blocks * _BITMAP_BYTES <= skew.MAX_BROADCAST_BYTES else "merge"
    )


def with_bitmap_flag(
    addressed: DataFrame, bitmaps: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's bit is set in ``bitmaps``."""
    bit = "int(bitmap_bit_position(_row))"
    # Words are big-endian: the first byte occupies the most significant bits.
    flag_expr = f"nvl(getbit(_words[shiftright({bit}, 6)], ({bit} % 64) ^ 56) = 1, false) AS {flag_col}"
    joined = addressed.selectExpr("*", _BLOCK).join(
        bitmaps, ["_file", "_block"], "left"
    )
    return joined.selectExpr(*addressed.columns, flag_expr)


def filter_by_row_address(
    df: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``row_filter``, such as a semi join, shuffling only the columns it uses."""
    if not df.inputFiles():
        return df
    addressed = with_row_address(df)
    return (
        with_bitmap_flag(
            addressed, build_row_bitmaps(row_filter(addressed)), "_is_chosen"
        )
        .filter("_is_chosen")
        .select(*df.columns)
    )


def build_unique_key_bitmaps(addressed: DataFrame, key: str) -> DataFrame:
    """Build bitmaps of the rows whose key occurs exactly once. Hot keys are aggregated map-side."""
    key_counts = addressed.groupBy(key).agg(
        F.expr("count(*) AS _n"),
        *(F.min(name).alias(name) for name in ROW_ADDRESS_COLUMNS),
    )
    return build_row_bitmaps(key_counts.filter("_n = 1"))
