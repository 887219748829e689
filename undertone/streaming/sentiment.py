"""Streaming jobs over sentiment model predictions. See ``start_stream`` for ``interval``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from undertone import tables
from undertone.functions.numbers import precise_mean
from undertone.functions.times import DAY, local_day
from undertone.operators import quality, sentiment
from undertone.operators.selection import drop_exact_duplicates, filter_by_batch_keys
from undertone.operators.skew import salted_join
from undertone.sources.store import Store
from undertone.streaming.runner import materialize_batch, start_stream

MAX_WAIT_SECONDS = DAY
_MICROSECONDS = 1_000_000


def _match_within_max_wait(joined_df: DataFrame) -> DataFrame:
    """Return the sentiment and latency of comments scored within ``MAX_WAIT_SECONDS`` after the fetch."""
    latency_expr = "(unix_micros(scored_at) - unix_micros(fetched_at))"
    on_time_df = joined_df.filter(
        f"{latency_expr} >= 0 AND {latency_expr} <= {MAX_WAIT_SECONDS * _MICROSECONDS}"
    )
    return sentiment.with_sentiment(on_time_df).selectExpr(
        *("arrival_id", "rpid", "bvid", "sentiment_label", "sentiment_score"),
        f"{latency_expr} DIV {_MICROSECONDS} AS wait_seconds",
    )


def join_comments_with_predictions(
    store: Store,
    raw_comments: DataFrame,
    model_outputs: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each comment fetch that the current model scores within a day, along with its latency.

    Either side may arrive first or arbitrarily late. A single state store holds IDs for deduplication.
    Each prediction is stored once, and a fetch is buffered only until its prediction arrives. They are
    matched in a salted batch join, which spreads hot keys across all partitions.
    """
    fetches = raw_comments.filter("rpid IS NOT NULL").select(
        "arrival_id", "rpid", "bvid", "fetched_at"
    )
    predictions = sentiment.margins(
        model_outputs, "scored_at", model=sentiment.CURRENT_MODEL
    )
    combined_stream = fetches.unionByName(predictions, allowMissingColumns=True)
    table = tables.ANSWERED_COMMENTS

    def join_batch(batch_df: DataFrame) -> None:
        store.release(tables.WAITING_COMMENTS)
        staged_df = materialize_batch(store, table, batch_df)
        store.append(tables.MODEL_ANSWERS, staged_df.filter("arrival_id IS NULL"))
        new_fetches = staged_df.filter("arrival_id IS NOT NULL").select(
            *fetches.columns
        )
        pending_fetches = store.read(tables.WAITING_COMMENTS).union(new_fetches)
        matching_predictions = filter_by_batch_keys(
            store.read(tables.MODEL_ANSWERS), pending_fetches, "rpid"
        )
        joined_df = salted_join(
            pending_fetches, matching_predictions, ["rpid"], "left", "arrival_id"
        )
        store.append(table, _match_within_max_wait(joined_df))
        store.replace(
            tables.WAITING_COMMENTS,
            joined_df.filter("margin IS NULL").select(*fetches.columns),
        )

    with store.transaction():
        store.ensure(table, _match_within_max_wait(combined_stream).schema)
        store.ensure(tables.MODEL_ANSWERS, predictions.schema)
        store.ensure(tables.WAITING_COMMENTS, fetches.schema)
    return start_stream(
        store,
        table,
        drop_exact_duplicates(combined_stream, "arrival_id", "rpid"),
        join_batch,
        interval,
    )


def _upsert_aggregates(
    store: Store,
    table: str,
    aggregates: DataFrame,
    key: list[str],
    count_col: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the groups updated by each batch. ``count_col`` only increases, so it acts as the row version."""
    store.ensure(table, aggregates.schema)
    return start_stream(
        store,
        table,
        aggregates,
        lambda batch_df: store.upsert(table, batch_df, key, count_col),
        interval,
        "update",
    )


def follow_video_quality(
    store: Store, model_outputs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-video quality metrics. Each batch writes only the videos with comments in that batch."""
    aggregates = quality.compute_comment_quality(
        sentiment.comment_sentiment(model_outputs)
    )
    return _upsert_aggregates(
        store, tables.LIVE_QUALITY, aggregates, ["bvid"], "comment_count_used", interval
    )


def follow_daily_labels(
    store: Store, model_outputs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain label counts and means per model and site-local day. Late rows count toward their event day."""
    key = ["local_day", "model_name", "sentiment_label"]
    with_local_day = model_outputs.withColumn("local_day", local_day("scored_at"))
    aggregates = (
        sentiment.sentiment_from_logits(with_local_day, "local_day")
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_comments"),
            precise_mean("sentiment_score").alias("avg_score"),
            precise_mean("confidence").alias("avg_confidence"),
        )
    )
    return _upsert_aggregates(
        store, tables.DAILY_LABELS, aggregates, key, "n_comments", interval
    )
