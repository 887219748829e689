"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.operators.skew import max_salts

MAX_ID = 2**63 - 1
MAX_BROADCAST_ROWS = 500_000


def document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable document key that handles duplicate and null ids.

    Rows with the same id and text are treated as one document. Keys sort by id, nulls last, and
    then by a hash of the text.
    """
    non_null_id = F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID))
    return F.struct(non_null_id.alias("id"), F.xxhash64(text_column).alias("digest"))


def sanitize_utf8(column: str) -> Column:
    """Prepare text for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for name in (f"_work{i}" for i in count()) if name not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_column = temp_column_name(df)
    struct_df = df.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within ``MAX_BROADCAST_ROWS``. Assumes narrow, fixed-width rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column that spreads each key across all partitions and is deterministic on task retry."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), max_salts(df.sparkSession))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group aggregates, such as ``first=(F.min, "id")``, to each row, for groups of any size.

    A window would shuffle a whole group to one task. This salted two-stage aggregation sends only one partial
    result per partition there, so the functions must be able to merge their own results, as ``min``, ``max``
    and ``sum`` can. Key columns must not be null.
    """
    salted = with_salt(df, spread_by)
    partial = salted.groupBy(*keys, "salt").agg(
        *(func(column).alias(name) for name, (func, column) in aggs.items())
    )
    merge_exprs = (func(name).alias(name) for name, (func, _) in aggs.items())
    merged = partial.groupBy(*keys).agg(
        F.collect_list("salt").alias("salt"), *merge_exprs
    )
    return salted.join(
        merged.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")
