"""Streaming jobs that update the serving layer. See ``start_stream`` for ``interval``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from undertone import tables
from undertone.functions.numbers import quantize_score
from undertone.operators import cleaning, ondemand, scoring
from undertone.operators.selection import (
    first_per_key,
    find_new_rows,
    top_rows,
    filter_by_batch_keys,
)
from undertone.plans.incremental import insert_ignore
from undertone.plans.ondemand import (
    RESULT_COLUMNS,
    Backlog,
    Baseline,
    FetchedData,
    add_to_serving_tables,
    analyze,
)
from undertone.schemas import ADDED_VIDEO
from undertone.sources.scratch import materialize
from undertone.sources.store import Store
from undertone.streaming.runner import materialize_batch, start_stream

LEADERBOARD_SIZE = 20


def _get_baseline_snapshot(store: Store) -> Baseline:
    """Return the corpus baseline, snapshotted when the stream first starts on the current load."""
    if tables.BASELINE_SCORES not in store:
        baseline = Baseline.of(store)
        with store.transaction():
            store.replace(tables.BASELINE_RANGES, baseline.ranges)
            store.replace(tables.BASELINE_SCORES, baseline.scores)
    return Baseline(
        store.read(tables.BASELINE_RANGES), store.read(tables.BASELINE_SCORES)
    )


def process_requests(
    store: Store, requests: DataFrame, fetched: FetchedData, interval: str | None = None
) -> StreamingQuery:
    """Add each newly requested video to the store's serving tables exactly once.

    New videos are scored against a baseline snapshot, so results don't depend on batch boundaries or
    restarts. All fetched videos are therefore analyzed once at startup, and each batch only filters
    those results, without reading the raw comments or model outputs.
    """
    new_videos = ondemand.get_new_videos(fetched.videos, store.read(tables.VIDEOS))
    analysis = analyze(new_videos, fetched, _get_baseline_snapshot(store))

    def process_batch(batch_df: DataFrame) -> None:
        requested_videos = ondemand.requested_videos(batch_df).join(
            analysis.videos, "bvid", "left_semi"
        )
        videos_to_add = materialize(
            find_new_rows(store.read(tables.VIDEOS), requested_videos, "bvid")
        )
        if not videos_to_add.isEmpty():
            add_to_serving_tables(store, analysis.of_only(videos_to_add), videos_to_add)

    store.ensure(tables.ADDED_ON_DEMAND, ADDED_VIDEO)
    return start_stream(
        store, tables.ADDED_ON_DEMAND, requests, process_batch, interval
    )


def serve_when_fetched(
    store: Store, requests: DataFrame, fetched: FetchedData, interval: str | None = None
) -> StreamingQuery:
    """Buffer each request until its video is fetched, then add the video to the serving tables.

    ``fetched.videos`` is also a stream here. Either side may arrive first and nothing expires. Each
    video's first fetch is scored against the same baseline snapshot as in ``process_requests``.

    The first batch that serves a video analyzes the comments of all videos not yet stored. Later batches
    reuse those results without reading the raw comments, model outputs or previously stored comments.
    """
    baseline, valid_requests = _get_baseline_snapshot(store), ondemand.with_video_id(
        requests
    ).filter("bvid IS NOT NULL")
    backlog: Backlog | None = None

    def upsert_request_counts(new_requests: DataFrame) -> None:
        counts = new_requests.selectExpr(
            "bvid", "request_id AS first_request_id", "1L AS n_requests"
        )
        counts = counts.unionByName(
            filter_by_batch_keys(
                store.read(tables.REQUESTED_VIDEOS), new_requests, "bvid"
            )
        )
        agg_exprs = F.expr("min(first_request_id) AS first_request_id"), F.expr(
            "sum(n_requests) AS n_requests"
        )
        store.upsert(
            tables.REQUESTED_VIDEOS,
            counts.groupBy("bvid").agg(*agg_exprs),
            ["bvid"],
            "n_requests",
        )

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal backlog
        staged_df = materialize_batch(store, tables.REQUESTED_VIDEOS, batch_df)
        upsert_request_counts(staged_df.filter("request_id IS NOT NULL"))
        fetches = staged_df.filter("request_id IS NULL").drop("request_id")
        insert_ignore(store, tables.FIRST_FETCHES, fetches, "bvid", "fetch_id")
        affected_videos = filter_by_batch_keys(
            store.read(tables.FIRST_FETCHES), staged_df, "bvid"
        )
        requested_videos = filter_by_batch_keys(
            store.read(tables.REQUESTED_VIDEOS), staged_df, "bvid"
        )
        videos_to_add = materialize(
            ondemand.get_new_videos(affected_videos, store.read(tables.VIDEOS)).join(
                requested_videos, "bvid"
            )
        )
        if not videos_to_add.isEmpty():
            if backlog is None or not backlog.holds_for(store):
                backlog = Backlog.of(store, fetched)
            add_to_serving_tables(
                store,
                analyze(videos_to_add, fetched, baseline, backlog),
                videos_to_add,
                backlog,
            )

    store.ensure(tables.ADDED_ON_DEMAND, ADDED_VIDEO)
    store.ensure(tables.REQUESTED_VIDEOS, ondemand.requested_videos(requests).schema)
    store.ensure(tables.FIRST_FETCHES, fetched.videos.schema)
    combined_stream = valid_requests.unionByName(
        fetched.videos, allowMissingColumns=True
    )
    return start_stream(
        store, tables.REQUESTED_VIDEOS, combined_stream, process_batch, interval
    )


def request_outcomes(store: Store) -> DataFrame:
    """Return the status (served or waiting) of each requested video not stored before ``serve_when_fetched``."""
    added_videos = store.read(tables.ADDED_ON_DEMAND).select("bvid")
    served_videos = added_videos.join(
        store.read(tables.FIRST_FETCHES).select("bvid", "fetch_id"), "bvid"
    )
    stored_videos = (
        store.read(tables.VIDEOS)
        .join(store.read(tables.VIDEO_SCORES), "bvid")
        .join(served_videos, "bvid", "left")
    )
    return (
        store.read(tables.REQUESTED_VIDEOS)
        .join(stored_videos.withColumn("status", F.lit("served")), "bvid", "left")
        .filter("status IS NULL OR fetch_id IS NOT NULL")
        .fillna({"status": "waiting"})
        .select(
            "bvid",
            "status",
            "n_requests",
            "first_request_id",
            "fetch_id",
            "category",
            "title",
            *RESULT_COLUMNS
        )
    )


def follow_leaderboard(
    store: Store,
    raw_videos: DataFrame,
    interval: str | None = None,
    top_n: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Publish the top videos by static score after each batch of crawls.

    A single crawl can change a counter's range and therefore every score, so the leaderboard is recomputed
    over all videos seen so far. Only their IDs and five counters are stored for this. That table holds just
    the latest row per video, so a small batch scans it without shuffling it.
    """

    def update_leaderboard(batch_df: DataFrame) -> None:
        crawled_videos = cleaning.get_latest_valid_videos(
            cleaning.flatten_videos(batch_df)
        )
        store.release(tables.LEADERBOARD_VIDEOS)
        latest_df = materialize_batch(
            store,
            tables.LEADERBOARD,
            crawled_videos.select("bvid", "fetch_id", *scoring.SCORED_COUNTERS),
        )
        if tables.LEADERBOARD_VIDEOS in store:
            existing_df = store.read(tables.LEADERBOARD_VIDEOS)
            upserts_df = first_per_key(
                filter_by_batch_keys(existing_df, latest_df, "bvid").union(latest_df),
                ["bvid"],
                [F.desc("fetch_id")],
            )
            latest_df = existing_df.join(latest_df, "bvid", "left_anti").union(
                upserts_df
            )
        scored_videos = scoring.compute_static_scores(
            store.replace(tables.LEADERBOARD_VIDEOS, latest_df)
        )
        top_videos = top_rows(
            scored_videos, [quantize_score("score_static").desc(), "bvid"], top_n
        )
        store.replace(
            tables.LEADERBOARD,
            top_videos.select("place", "bvid", "view_count", "score_static"),
        )

    return start_stream(
        store, tables.LEADERBOARD, raw_videos, update_leaderboard, interval
    )
