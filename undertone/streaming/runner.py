"""Shared streaming helpers: exactly-once commits to a store and deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from undertone.operators.selection import (
    drop_exact_duplicates,
    first_per_key,
    find_new_rows,
)
from undertone.session import session_settings
from undertone.sources.store import Store

# Duplicates can arrive months apart, so state can't be evicted by a watermark. Keep it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that commits each micro-batch to the store atomically with its batch ID.

    A stream restarted with the same name resumes from its checkpoint in the store, and replayed
    batches are not applied twice. With a trigger ``interval`` such as ``"1 minute"`` it runs
    until stopped; otherwise it processes the available data and terminates.
    """
    checkpoint = f"streams/{name}"
    if store.note(checkpoint) is not None and not store.folder.exists(checkpoint):
        # Batch IDs would reset, and new batches would be skipped as already applied.
        raise RuntimeError(
            f"the checkpoint of stream {name} is gone; start it in a new store"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply_once(checkpoint, batch_id, lambda: apply_batch(batch_df)):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        store.merge_small_folders()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.folder.path_of(checkpoint))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(commit_batch)
    )
    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.start()


def materialize_batch(store: Store, name: str, batch_df: DataFrame) -> DataFrame:
    """Materialize a batch so queries can reuse it with size statistics. Clean up superseded batches."""
    table = f"{name}.batch"
    store.release(table)
    return store.replace(table, batch_df)


def append_deduplicated(
    store: Store,
    table: str,
    stream_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    interval: str | None,
    unless_in: DataFrame | None = None,
) -> StreamingQuery:
    """Append one row per key: the first by ``order_by`` in the batch where the key first appears.

    ``dropDuplicates`` alone would keep an arbitrary row of that batch, and joining to the table would
    scan all stored keys on every batch. Instead, each row gets a key-only marker row, and the markers
    left after ``dropDuplicates`` identify the batch's new keys. The input is read once, and a single
    state store holds only IDs. The ``order_by`` columns must be non-null, and rows that match on ``key``
    and ``order_by`` must be exact duplicates.

    Keys present in ``unless_in`` are excluded.
    """
    masked_columns = (
        name if name == key else f"if(is_mark, NULL, {name}) AS {name}"
        for name in stream_df.columns
    )
    with_markers = stream_df.selectExpr(
        "*", "explode(array(true, false)) AS is_mark"
    ).selectExpr(*masked_columns, "is_mark")

    def append_batch(batch_df: DataFrame) -> None:
        staged_df = materialize_batch(store, table, batch_df)
        new_keys = staged_df.filter("is_mark").select(key)
        if unless_in is not None:
            new_keys = find_new_rows(unless_in, new_keys, key)
        store.append(
            table,
            first_per_key(staged_df.filter("NOT is_mark"), [key], order_by).join(
                new_keys, key, "left_semi"
            ),
        )

    store.ensure(table, stream_df.schema)
    return start_stream(
        store,
        table,
        drop_exact_duplicates(with_markers, key, *order_by),
        append_batch,
        interval,
    )
