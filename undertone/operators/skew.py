"""Joins for skewed data, where a few hot keys, such as viral videos, account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT = 10_000
MIN_ROWS_PER_SALT = 100
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 24


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting the hot keys of ``df`` to distribute them across partitions.

    An initial scan of the key columns detects hot keys, so ``df`` should be a table or a checkpoint.
    Each hot key gets salts in proportion to its row count, and only hot keys' ``lookup`` rows are
    replicated. The salt is a hash of the id column ``spread_by``, so task retries are deterministic.
    Other keys have few rows, or less than ``1 / MAX_HOT_KEYS`` of the total, and are not salted.
    Each salt covers about ``rows_per_salt`` rows, or the average rows per partition if that is lower.

    If ``df`` is expensive to compute, pass its source table as ``counted_in`` to count keys there.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    key_hash = f"xxhash64({', '.join(key)})"
    salt_counts = _get_hot_key_salt_counts(
        df if counted_in is None else counted_in, key_hash, rows_per_salt
    )
    if not salt_counts:
        return df.join(lookup, list(key), how)

    map_entries = ", ".join(
        f"{hashed}, {n_salts}" for hashed, n_salts in salt_counts.items()
    )
    n_salts = f"if({key_hash} IN ({', '.join(salt_counts)}), map({map_entries})[{key_hash}], 1)"
    salted = df.selectExpr("*", f"pmod(xxhash64({spread_by}), {n_salts}) AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0L, {n_salts} - 1L)) AS _salt"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def _get_hot_key_salt_counts(
    df: DataFrame, key_hash: str, rows_per_salt: int
) -> dict[str, int]:
    """Map each hot key's hash, as a SQL literal, to the number of salts it needs."""
    counts = df.selectExpr(f"{key_hash} AS hashed").rollup("hashed").count()
    candidates = counts.filter(
        F.col("count") >= 2 * min(rows_per_salt, MIN_ROWS_PER_SALT)
    )
    # The rollup's grand total has a null hash, so it sorts first.
    top_counts = dict(
        candidates.orderBy(F.desc("count"), "hashed").take(1 + MAX_HOT_KEYS)
    )
    rows_per_partition = top_counts.pop(None, 0) // _get_shuffle_partitions(
        df.sparkSession
    )
    per_salt = min(rows_per_salt, max(rows_per_partition, MIN_ROWS_PER_SALT))
    salt_limit = max_salts(df.sparkSession)
    return {
        f"{hashed}L": min(n // per_salt, salt_limit)
        for hashed, n in top_counts.items()
        if n >= 2 * per_salt
    }


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is small enough, otherwise fall back to ``salted_join``.

    The lookup is scanned to estimate its size, so it should be cheap to read. If it is broadcast,
    ``df`` is read only once.
    """
    size_exprs = (
        f"{_BYTES_PER_FIELD}L + nvl(octet_length(string(`{name}`)), 0)"
        for name in lookup.columns
    )
    if (
        lookup.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, how, spread_by)


def max_salts(spark: SparkSession) -> int:
    """Return the per-key salt limit, which is enough to reach nearly every shuffle partition."""
    return 4 * _get_shuffle_partitions(spark)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
