"""Incrementally update every layer, from cleaned to serving, from batches that arrive in any order.

The store retains the valid rows of every batch, because a late-arriving row can supersede a stored
comment and thereby restore one that the spam rule had filtered out. Only the current batch's text is
cleaned. Existing comments are scanned and filtered by key; their text is shuffled only if they have a
potential duplicate or their model output arrives. Comment tables are appended to, and a folder is
rewritten only if it contains a row to delete. All videos are rescored and reranked, since a single new
minimum or maximum changes every score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from undertone import tables
from undertone.operators import cleaning, sentiment, serving
from undertone.operators.marking import (
    filter_by_row_address,
    build_row_bitmaps,
    with_row_address,
    with_bitmap_flag,
)
from undertone.operators.selection import filter_by_batch_keys
from undertone.operators.taxonomy import Taxonomy
from undertone.plans import rebuild
from undertone.plans.incremental import insert_ignore
from undertone.plans.serving import (
    SCHEMAS,
    check_serving_tables,
    replace_videos_and_scores,
)
from undertone.schemas import ANALYZED_COMMENT, COMMENT, VIDEO
from undertone.sources.store import Store

_BATCHES = "delivered batches"
_LAST_SERVED = "served after the last batch"
_ANALYZED_TABLE = tables.analyzed_comments(sentiment.CURRENT_MODEL)
_LAYERS = (
    tables.CLEANED_VIDEOS,
    tables.CLEANED_COMMENTS,
    _ANALYZED_TABLE,
    *tables.SERVING_KEYS,
)


@dataclass(frozen=True)
class Batch:
    """Incoming rows for the three raw tables. Any of the DataFrames may be empty."""

    raw_videos: DataFrame
    raw_comments: DataFrame
    model_outputs: DataFrame


@dataclass(frozen=True)
class _ChangeSet:
    """Result of applying a batch to a comment table: deleted ids, retained rows and inserted rows."""

    displaced: DataFrame
    staying: DataFrame
    added: DataFrame


def update_all_layers(
    store: Store, batch: Batch, batch_id: int, taxonomy: Taxonomy
) -> bool:
    """Merge a batch into all layers in one transaction. Returns False if it was already applied.

    The resulting tables match a full rebuild from all rows ingested so far. A store populated by
    another job is rejected because it lacks the rows that cleaning filtered out.
    """
    has_history = (
        tables.DELIVERED_VIDEOS in store and tables.DELIVERED_COMMENTS in store
    )
    if not has_history and any(table in store for table in _LAYERS):
        raise ValueError(
            f"{store.folder.path} wasn't filled by batches; deliver its rows to a new store first"
        )

    def apply_batch() -> None:
        _update_videos(store, batch.raw_videos, taxonomy)
        cleaned_changes = _update_cleaned_comments(store, batch.raw_comments)
        analyzed_changes = _update_analyzed_comments(
            store, batch.model_outputs, cleaned_changes
        )
        rebuild.build_scored_layer(store)
        _update_serving_tables(store, analyzed_changes)
        store.merge_small_folders()
        store.set_note(_LAST_SERVED, _get_serving_paths(store))

    return store.apply_once(_BATCHES, batch_id, apply_batch)


def _update_videos(store: Store, raw_videos: DataFrame, taxonomy: Taxonomy) -> None:
    latest_videos = cleaning.get_latest_valid_videos(
        cleaning.flatten_videos(raw_videos)
    ).select(*VIDEO.names, "fetch_id")
    store.upsert(tables.DELIVERED_VIDEOS, latest_videos, ["bvid"], "fetch_id")
    repaired = taxonomy.repair(store.read(tables.DELIVERED_VIDEOS))
    store.replace(tables.CLEANED_VIDEOS, repaired.select(*VIDEO.names))


def _update_cleaned_comments(store: Store, raw_comments: DataFrame) -> _ChangeSet:
    incoming = cleaning.with_post_hash(cleaning.first_fetches(raw_comments))
    store.ensure(tables.DELIVERED_COMMENTS, incoming.schema)
    store.ensure(tables.CLEANED_COMMENTS, COMMENT)
    existing = store.read(tables.DELIVERED_COMMENTS)
    changes = cleaning.find_changed_comments(
        existing, store.append(tables.DELIVERED_COMMENTS, incoming)
    )
    keys_to_delete = changes.filter("NOT comes").select("rpid")
    retained = _delete_rows(store, tables.CLEANED_COMMENTS, keys_to_delete)
    inserts = serving.cluster_by_video(
        cleaning.select_comment_columns(changes.filter("comes"))
    )
    return _ChangeSet(
        keys_to_delete, retained, store.append(tables.CLEANED_COMMENTS, inserts)
    )


def _update_analyzed_comments(
    store: Store, model_outputs: DataFrame, changes: _ChangeSet
) -> _ChangeSet:
    """Propagate deletes and insert the comments that now have both their text and their model output."""
    margins = sentiment.margins(model_outputs, model=sentiment.CURRENT_MODEL)
    new_margins = insert_ignore(
        store, tables.DELIVERED_ANSWERS, margins, "rpid", "margin"
    )
    backfill = filter_by_row_address(
        changes.staying, lambda df: filter_by_batch_keys(df, new_margins, "rpid")
    )
    comments = changes.added.unionByName(backfill)
    matched_margins = filter_by_batch_keys(
        store.read(tables.DELIVERED_ANSWERS), comments, "rpid"
    )
    store.ensure(_ANALYZED_TABLE, ANALYZED_COMMENT)
    retained = _delete_rows(store, _ANALYZED_TABLE, changes.displaced)
    inserts = serving.sort_partitions_by_video(
        sentiment.attach_sentiment(
            comments, matched_margins, sentiment.NEUTRAL_THRESHOLD
        )
    )
    return _ChangeSet(
        changes.displaced, retained, store.append(_ANALYZED_TABLE, inserts)
    )


def _update_serving_tables(store: Store, changes: _ChangeSet) -> None:
    """Publish new comments for existing videos and backfill all comments for newly published videos.

    Falls back to a full reload if another job has modified the serving tables since the last batch.
    """
    if store.note(_LAST_SERVED, []) != _get_serving_paths(store):
        rebuild.build_serving_layer(store)
        return
    for table, schema in SCHEMAS.items():
        store.ensure(table, schema)
    published_videos = store.read(tables.VIDEOS)
    scored_videos = store.read(tables.SCORED_VIDEOS)
    backfill = _filter_by_videos(
        changes.staying, scored_videos.join(published_videos, "bvid", "left_anti")
    )
    inserts = _filter_by_videos(changes.added, scored_videos).unionByName(backfill)
    replace_videos_and_scores(store, scored_videos, scored_videos)
    _delete_rows(store, tables.COMMENTS, changes.displaced)
    store.append(
        tables.COMMENTS,
        serving.sort_partitions_by_video(serving.to_serving_comments(inserts)),
    )
    check_serving_tables(store)


def _filter_by_videos(comments: DataFrame, videos: DataFrame) -> DataFrame:
    return filter_by_row_address(
        comments, lambda df: serving.filter_by_videos(df, videos, "_row")
    )


def _get_serving_paths(store: Store) -> list[str]:
    return [
        path
        for table in (tables.VIDEOS, tables.COMMENTS)
        if table in store
        for path in store.paths(table)
    ]


def _delete_rows(store: Store, table: str, keys_to_delete: DataFrame) -> DataFrame:
    """Delete rows by ``rpid``, rewriting only the affected folders, and return all remaining rows."""
    existing = store.read(table)
    if keys_to_delete.isEmpty():
        return existing
    row_addresses = with_row_address(existing.selectExpr("rpid", "_metadata.file_path"))
    delete_bitmaps = build_row_bitmaps(
        filter_by_batch_keys(row_addresses, keys_to_delete, "rpid")
    )
    rows_to_delete = with_bitmap_flag(row_addresses, delete_bitmaps, "goes").filter(
        "goes"
    )
    affected_folders = (
        rows_to_delete.selectExpr("split_part(file_path, '/', -2)").distinct().collect()
    )

    def apply_deletes(df: DataFrame) -> DataFrame:
        return serving.sort_partitions_by_video(
            with_bitmap_flag(with_row_address(df), delete_bitmaps, "goes").filter(
                "NOT goes"
            )
        )

    store.rewrite_folders(table, {name for (name,) in affected_folders}, apply_deletes)
    return store.read(table)
