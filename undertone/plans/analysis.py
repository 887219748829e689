"""Resumable sentiment analysis jobs for cleaned comments."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from undertone import tables
from undertone.models.loading import load_model
from undertone.operators import sentiment
from undertone.schemas import ANALYZED_COMMENT
from undertone.sources.store import Store

log = logging.getLogger(__name__)

COMMENTS_PER_CHUNK = 100_000_000


def analyze_from_outputs(
    store: Store,
    comments: DataFrame,
    outputs: DataFrame,
    model_name: str = sentiment.CURRENT_MODEL,
    threshold: float | None = None,
    chunk_size: int = COMMENTS_PER_CHUNK,
) -> DataFrame:
    """Append the comments that have a stored prediction in ``outputs`` to the model's analyzed table."""
    if threshold is None:
        threshold = sentiment.neutral_threshold(model_name)
    _reconcile_settings(store, model_name, threshold)

    def analyze(comments: DataFrame, margins: DataFrame) -> DataFrame:
        return sentiment.attach_sentiment(comments, margins, threshold)

    margins = sentiment.margins(outputs, model=model_name)
    return analyze_in_chunks(
        store, model_name, analyze, chunk_size, comments, margins=margins
    )


def analyze_with_model(
    store: Store,
    comments: DataFrame,
    model_path: str,
    model_name: str,
    threshold: float = sentiment.NEUTRAL_THRESHOLD,
    chunk_size: int = COMMENTS_PER_CHUNK,
) -> DataFrame:
    """Score comments with the text model at ``model_path`` and append them to its analyzed table."""
    model = load_model(store.spark, model_path)
    _reconcile_settings(store, model_name, threshold, model_path)

    def analyze(comments: DataFrame) -> DataFrame:
        return sentiment.with_sentiment(
            model.predict(comments), "p_positive", threshold
        )

    return analyze_in_chunks(store, model_name, analyze, chunk_size, comments)


def analyze_in_chunks(
    store: Store,
    model_name: str,
    analyze: Callable[..., DataFrame],
    chunk_size: int,
    comments: DataFrame,
    **side_inputs: DataFrame,
) -> DataFrame:
    """Append ``analyze(comments, **side_inputs)`` in chunks and return the model's analyzed table.

    Unanalyzed comments and the side inputs are first staged, partitioned by a hash of ``rpid``. Each
    chunk reads only its own partition, so more chunks don't add scans. A chunk has about ``chunk_size``
    comments, and its output and progress are committed atomically. If the previous run was
    interrupted, this call resumes it and reprocesses at most one chunk.
    """
    if chunk_size < 1:
        raise ValueError("a chunk needs at least one comment")
    table = tables.analyzed_comments(model_name)
    staging = {name: f"{table}.work.{name}" for name in ("comments", *side_inputs)}

    if not store.note(table):
        with store.transaction():
            if table in store:
                comments = comments.join(
                    store.read(table).select("rpid"), "rpid", "left_anti"
                )
            else:
                store.create(table, ANALYZED_COMMENT)
            n_chunks = max(math.ceil(comments.count() / chunk_size), 1)
            for name, df in {"comments": comments, **side_inputs}.items():
                chunked = df.selectExpr(
                    "*", f"pmod(xxhash64(rpid), {n_chunks:d}) AS chunk"
                )
                store.replace(staging[name], chunked, partition_by="chunk")
            store.set_note(table, {"finished": 0, "chunks": n_chunks})

    progress = store.note(table)
    for chunk in range(progress["finished"], progress["chunks"]):
        chunk_inputs = {
            name: store.read(staging[name]).filter(f"chunk = {chunk}").drop("chunk")
            for name in staging
        }
        with store.transaction():
            store.append(table, analyze(**chunk_inputs))
            store.set_note(table, {**progress, "finished": chunk + 1})
        log.info("%s: finished chunk %d of %d", table, chunk + 1, progress["chunks"])

    with store.transaction():
        for name in staging.values():
            store.drop(name)
        store.set_note(table, None)
    store.release(*staging.values())
    return store.read(table)


def reset_analysis(store: Store, model_name: str) -> None:
    """Drop a model's analyzed table and any saved progress, so that the next run starts from scratch."""
    with store.transaction():
        store.drop(tables.analyzed_comments(model_name))
        store.set_note(tables.analyzed_comments(model_name), None)


def _reconcile_settings(
    store: Store, model_name: str, threshold: float, model_path: str | None = None
) -> None:
    """Avoid mixing settings in a table: reset it if the model changed, relabel it if only the threshold did."""
    table = tables.analyzed_comments(model_name)
    settings = {"threshold": threshold, "model_path": model_path}
    stored_settings = store.note(f"{table}.settings")
    if stored_settings != settings:
        with store.transaction():
            if (
                table in store
                and stored_settings
                and stored_settings.get("model_path") == model_path
            ):
                store.replace(table, sentiment.relabel(store.read(table), threshold))
            else:
                reset_analysis(store, model_name)
            store.set_note(f"{table}.settings", settings)
