"""Shared data layers, derived from the raw tables without being persisted."""

from pyspark.sql import DataFrame

from undertone.operators import cleaning, ondemand, quality, scoring, sentiment, serving
from undertone.operators.taxonomy import Taxonomy
from undertone.plans.ondemand import FetchedData
from undertone.plans.serving import load_serving_tables
from undertone.sources.raw import RawTables
from undertone.sources.scratch import materialize, scratch_table
from undertone.sources.store import Store
from undertone.tables import SERVING_KEYS


class Layers(RawTables):
    """Reader for a directory of raw tables, with a method for each derived layer."""

    def taxonomy(self) -> Taxonomy:
        return Taxonomy(self.read("category_map"), self.read("category_ranges"))

    def videos(self) -> DataFrame:
        return cleaning.clean_videos(self.read("raw_videos"))

    def counters(self, *columns: str) -> DataFrame:
        """Select the video ID, scoring counters and given columns from the cleaned videos."""
        return self.videos().selectExpr("bvid", *scoring.SCORED_COUNTERS, *columns)

    def comments(self) -> DataFrame:
        return cleaning.clean_comments(self.read("raw_comments"))

    def analyzed(self) -> DataFrame:
        """Return cleaned comments with the current model's sentiment."""
        return sentiment.clean_and_analyze(
            self.read("raw_comments"), self.read("model_outputs")
        )

    def sentiment(self) -> DataFrame:
        """Return the current model's sentiment for all comments it scored, even those cleaning drops."""
        return sentiment.comment_sentiment(self.read("model_outputs"))

    def quality(self) -> DataFrame:
        return quality.compute_comment_quality(self.sentiment())

    def unranked(self, *columns: str) -> DataFrame:
        """Return scored, unranked videos with their counters and the given cleaned columns."""
        return scoring.compute_unranked_scores(self.counters(*columns), self.quality())

    def scored(self, *columns: str) -> DataFrame:
        """Return the same data as ``unranked``, with ranks added."""
        return scoring.score_videos(self.counters(*columns), self.quality())

    def scored_in_full(self) -> DataFrame:
        return scoring.score_videos(self.videos(), self.quality())

    def served(self, *columns: str) -> DataFrame:
        """Return the same data as ``scored``, with the given columns in serving format."""
        return scoring.score_videos(
            serving.with_serving_format(self.counters(*columns)), self.quality()
        )

    def fetched(self) -> FetchedData:
        tables = map(self.read, ("ondemand_videos", "raw_comments", "model_outputs"))
        return FetchedData(*tables, self.taxonomy())

    def online_comments(self) -> DataFrame:
        """Return analyzed comments for the videos fetched on demand."""
        video_ids = self.read("ondemand_videos").select("bvid").distinct()
        comments = self.read("raw_comments").select(
            "arrival_id", "rpid", "bvid", "like_count", "message"
        )
        return ondemand.analyzed_comments(
            video_ids, comments, self.read("model_outputs")
        )

    def new_scores(self) -> DataFrame:
        """Return quality and scores for videos fetched on demand but never crawled."""
        crawled_videos = scratch_table(self.counters())
        new_videos = ondemand.get_new_videos(
            self.read("ondemand_videos"), crawled_videos
        ).selectExpr(*crawled_videos.columns)
        return ondemand.score_new_videos(
            new_videos, self.online_comments(), scoring.counter_ranges(crawled_videos)
        )

    def load_into(self, store: Store) -> dict[str, dict[str, int]]:
        """Load the serving tables into ``store`` and return the load's row counts."""
        scores = materialize(self.scored())
        return load_serving_tables(
            store, self.videos(), scores, self.analyzed(), self.read("raw_comments")
        )

    def serving_store(self, store_dir: str | None = None) -> Store:
        """Open the store in ``store_dir``, loading the serving tables if any are missing."""
        store = Store(self.spark, store_dir)
        if not all(table in store for table in SERVING_KEYS):
            self.load_into(store)
        return store
