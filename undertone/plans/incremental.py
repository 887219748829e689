"""Incremental jobs that merge a new batch into a stored table, writing only the affected rows."""

from pyspark.sql import DataFrame

from undertone import tables
from undertone.operators import cleaning, quality, sentiment
from undertone.operators.selection import (
    first_per_key,
    find_new_rows,
    filter_by_batch_keys,
)
from undertone.schemas import VIDEO
from undertone.sources.store import Store, count_written


def insert_ignore(
    store: Store,
    table: str,
    batch: DataFrame,
    key: str,
    order_by: str,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Append the first row for each key not already in the table. Returns the inserted rows.

    If given, ``existing_keys`` is read instead of the table, so it must contain every stored key
    that also appears in the batch.
    """
    new_rows = first_per_key(batch.filter(f"{key} IS NOT NULL"), [key], [order_by])
    with store.transaction():
        if table in store:
            new_rows = find_new_rows(
                store.read(table) if existing_keys is None else existing_keys,
                new_rows,
                key,
            )
        return store.append(table, new_rows)


def add_fetched_comments(store: Store, raw_comments: DataFrame, batch_no: int) -> int:
    """Append raw comments tagged with ``batch_no``, skipping existing ids. Returns the inserted row count."""
    batch = raw_comments.selectExpr("*", f"{batch_no:d} AS batch_no")
    written = insert_ignore(store, tables.FETCHED_COMMENTS, batch, "rpid", "arrival_id")
    return count_written(tables.FETCHED_COMMENTS, written)


def merge_recrawl(store: Store, raw_videos: DataFrame, batch_no: int) -> bool:
    """Upsert a crawl's valid videos, replacing whole rows. Returns False if the batch was already applied.

    A late-arriving batch overwrites only rows with a lower ``batch_no``.
    """
    latest_videos = cleaning.get_latest_valid_videos(
        cleaning.flatten_videos(raw_videos)
    )
    updates = latest_videos.selectExpr(
        *VIDEO.names, "fetch_id", f"{batch_no:d} AS batch_no"
    )
    table = tables.CRAWLED_VIDEOS
    return store.apply_once(
        table, batch_no, lambda: store.upsert(table, updates, ["bvid"], "batch_no")
    )


def refresh_quality(store: Store, outputs: DataFrame, batch_no: int) -> bool:
    """Merge newly scored comments into the quality table. Returns False if the batch was already applied.

    The table stores each video's moments, so earlier comments are never reread. Batches may arrive
    in any order but must not overlap; splitting by ``scored_at`` keeps duplicates in the same batch.
    A row's ``batch_no``, ``n_added`` and ``previous_q`` describe its latest update.
    """
    table = tables.VIDEO_QUALITY
    batch_moments = quality.compute_moments(sentiment.comment_sentiment(outputs))
    stored = (
        store.read(table)
        if table in store
        else quality.with_quality(batch_moments).limit(0)
    )
    merged = quality.with_quality(
        quality.merge_moments(
            batch_moments, filter_by_batch_keys(stored, outputs, "bvid")
        )
    )
    updates = merged.selectExpr(
        "*", f"{batch_no:d} AS batch_no", f"{store.n_applied(table):d} AS revision"
    )
    return store.apply_once(
        table, batch_no, lambda: store.upsert(table, updates, ["bvid"], "revision")
    )
