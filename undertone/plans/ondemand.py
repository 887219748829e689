"""On-demand analysis job that adds requested videos to the serving tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from undertone import tables
from undertone.operators import cleaning, ondemand, scoring, serving
from undertone.operators.selection import filter_by_batch_keys
from undertone.operators.skew import join_lookup
from undertone.operators.taxonomy import Taxonomy
from undertone.plans.incremental import insert_ignore
from undertone.schemas import RANKS, SCORES, SENTIMENT
from undertone.sources.scratch import materialize, scratch_table
from undertone.sources.store import Store

RESULT_COLUMNS = ("quality_q", "comment_count_used", *SCORES.names, *RANKS.names)


@dataclass(frozen=True)
class FetchedData:
    """Data fetched by the web service for requested videos, plus the taxonomy used to categorize them."""

    videos: DataFrame
    comments: DataFrame
    model_outputs: DataFrame
    taxonomy: Taxonomy


@dataclass(frozen=True)
class Baseline:
    """Counter ranges and scores of the reference corpus used to score and rank new videos."""

    ranges: DataFrame
    scores: DataFrame

    @classmethod
    def of(cls, store: Store) -> "Baseline":
        scores = store.read(tables.VIDEO_SCORES).select(*SCORES.names)
        return cls(scoring.counter_ranges(store.read(tables.VIDEOS)), scores)


@dataclass(frozen=True)
class Analysis:
    """Rows to append to the three serving tables for new videos."""

    videos: DataFrame
    scores: DataFrame
    comments: DataFrame

    def of_only(self, requested_videos: DataFrame) -> "Analysis":
        return Analysis(
            filter_by_batch_keys(self.videos, requested_videos, "bvid"),
            filter_by_batch_keys(self.scores, requested_videos, "bvid"),
            serving.filter_by_videos(self.comments, requested_videos, "arrival_id"),
        )


@dataclass(frozen=True)
class Backlog:
    """Analyzed comments for all videos not yet in the store, precomputed for reuse across batches.

    ``stored_ids`` holds the ids of these comments that were already stored when the backlog was built.
    ``paths`` is a snapshot of the video and comment table paths at that time.
    """

    comments: DataFrame
    stored_ids: DataFrame
    paths: frozenset[str]

    @classmethod
    def of(cls, store: Store, fetched: FetchedData) -> "Backlog":
        new_videos = ondemand.get_known_videos(
            store.read(tables.VIDEOS), fetched.comments
        ).filter("status = 'new'")
        comments = _analyze_comments(scratch_table(new_videos), fetched)
        stored_ids = filter_by_batch_keys(
            store.read(tables.COMMENTS).select("rpid"), comments, "rpid"
        )
        return cls(comments, scratch_table(stored_ids), _get_serving_paths(store))

    def holds_for(self, store: Store) -> bool:
        """Return whether the video and comment tables have only been appended to since the snapshot."""
        return self.paths <= _get_serving_paths(store)

    def taken_ids(self, store: Store) -> DataFrame:
        """Return ``stored_ids`` plus the ids of comments appended since the snapshot."""
        new_paths = [
            path for path in store.paths(tables.COMMENTS) if path not in self.paths
        ]
        return self.stored_ids.union(
            store.spark.read.schema(self.stored_ids.schema).parquet(*new_paths)
        )


def _get_serving_paths(store: Store) -> frozenset[str]:
    return frozenset(store.paths(tables.VIDEOS) + store.paths(tables.COMMENTS))


def _analyze_comments(videos: DataFrame, fetched: FetchedData) -> DataFrame:
    analyzed = ondemand.analyzed_comments(
        videos, fetched.comments, fetched.model_outputs
    )
    return scratch_table(
        cleaning.select_comment_columns(analyzed, *SENTIMENT.names, "arrival_id")
    )


def analyze(
    new_videos: DataFrame,
    fetched: FetchedData,
    baseline: Baseline,
    backlog: Backlog | None = None,
) -> Analysis:
    """Categorize new videos, clean their comments, and compute their scores and estimated ranks.

    If ``backlog`` is given, it supplies the comments, and raw comments and model outputs are not read.
    """
    videos = scratch_table(
        fetched.taxonomy.lookup(new_videos).withColumnRenamed("main_name", "category")
    )
    if backlog is None:
        comments = _analyze_comments(videos, fetched)
    else:
        comments = join_lookup(
            backlog.comments, videos.select("bvid"), ["bvid"], "left_semi", "arrival_id"
        )
    counters = videos.select("bvid", *scoring.SCORED_COUNTERS)
    scored = ondemand.score_new_videos(counters, comments, baseline.ranges)
    return Analysis(
        videos,
        scratch_table(scoring.with_estimated_ranks(scored, baseline.scores)),
        comments,
    )


def add_to_serving_tables(
    store: Store,
    analysis: Analysis,
    first_requests: DataFrame,
    backlog: Backlog | None = None,
) -> None:
    """Append new videos, scores and comments in one transaction, leaving existing rows unchanged."""
    comments = serving.to_serving_comments(analysis.comments)
    with store.transaction():
        store.append(tables.VIDEOS, serving.to_serving_videos(analysis.videos))
        store.append(tables.VIDEO_SCORES, serving.to_serving_scores(analysis.scores))
        existing_ids = None if backlog is None else backlog.taken_ids(store)
        insert_ignore(
            store, tables.COMMENTS, comments, "rpid", "arrival_id", existing_ids
        )
        store.append(
            tables.ADDED_ON_DEMAND, first_requests.select("bvid", "first_request_id")
        )


def analyze_on_demand(
    store: Store, requests: DataFrame, fetched: FetchedData
) -> DataFrame:
    """Process analysis requests and return each requested video with its status before the run."""
    stored_videos = store.read(tables.VIDEOS)
    requested_videos = ondemand.requested_videos(requests)
    new_videos = materialize(
        ondemand.get_new_videos(fetched.videos, stored_videos).join(
            requested_videos, "bvid"
        )
    )
    if not new_videos.isEmpty():
        add_to_serving_tables(
            store, analyze(new_videos, fetched, Baseline.of(store)), new_videos
        )
    return (
        requested_videos.join(
            ondemand.get_known_videos(stored_videos, fetched.videos), "bvid", "left"
        )
        .join(store.read(tables.VIDEOS), "bvid", "left")
        .join(store.read(tables.VIDEO_SCORES), "bvid", "left")
        .selectExpr(
            "bvid",
            "coalesce(status, 'not_found') AS status",
            "n_requests",
            "category",
            "title",
            *RESULT_COLUMNS,
        )
    )
