"""Incremental queries that load the rows before a cutoff, then merge in later batches."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone import tables
from undertone.operators.audits import classify_recrawl_outcomes
from undertone.plans import incremental as jobs
from undertone.plans import rebuild, update
from undertone.queries.layers import Layers
from undertone.sources.raw import RawTables
from undertone.sources.store import Store

DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
DEFAULT_SECOND_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)
_ARRIVAL_TIME_COLUMNS = {
    "raw_videos": "fetched_at",
    "raw_comments": "fetched_at",
    "model_outputs": "scored_at",
}


def _split_at_cutoff(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time_column) < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def insert_ignore_comments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Insert two comment batches, ignoring existing IDs, and count the skipped duplicates per comment."""
    comments = RawTables(spark, data_dir, checked=True).read("raw_comments")
    store = Store(spark, store_dir)
    for batch_no, batch in enumerate(
        _split_at_cutoff(comments, "fetched_at", cutoff), start=1
    ):
        jobs.add_fetched_comments(store, batch, batch_no)
    duplicate_counts = comments.groupBy("rpid").agg(
        F.expr("count(DISTINCT arrival_id) - 1 AS n_skipped")
    )
    stored_comments = store.read(tables.FETCHED_COMMENTS).join(duplicate_counts, "rpid")
    return stored_comments.select(
        "rpid", "batch_no", "arrival_id", "bvid", "like_count", "message", "n_skipped"
    )


def upsert_recrawled_videos(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert a later crawl into the stored videos and label each as kept, inserted or updated."""
    videos = RawTables(spark, data_dir, checked=True).read("raw_videos")
    store = Store(spark, store_dir)
    initial_batch, recrawl_batch = _split_at_cutoff(videos, "fetched_at", cutoff)
    jobs.merge_recrawl(store, initial_batch, batch_no=1)
    previous_videos = store.read(tables.CRAWLED_VIDEOS)
    jobs.merge_recrawl(store, recrawl_batch, batch_no=2)
    return classify_recrawl_outcomes(previous_videos, store.read(tables.CRAWLED_VIDEOS))


def refresh_changed_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh stored comment quality with newly scored comments and return the affected videos."""
    model_outputs = RawTables(spark, data_dir, checked=True).read("model_outputs")
    store = Store(spark, store_dir)
    for batch_no, batch in enumerate(
        _split_at_cutoff(model_outputs, "scored_at", cutoff), start=1
    ):
        jobs.refresh_quality(store, batch, batch_no)
    updated_quality = store.read(tables.VIDEO_QUALITY).filter("batch_no = 2")
    return updated_quality.select(
        "bvid", "n_added", "previous_q", "quality_q", "comment_count_used"
    )


def update_all_layers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    second_cutoff: datetime = DEFAULT_SECOND_CUTOFF,
) -> DataFrame:
    """Apply batches 1, 3 and 2 to all layers and compare the ranking before and after the late batch."""
    layers = Layers(spark, data_dir, checked=True)
    store = Store(spark, store_dir)

    def assign_batch_no(time_column: str) -> Column:
        return (
            F.when(F.col(time_column) < cutoff, 1)
            .when(F.col(time_column) < second_cutoff, 2)
            .otherwise(3)
        )

    def apply_batch(batch_no: int) -> None:
        batch_tables = {
            table: layers.read(table).filter(assign_batch_no(time_column) == batch_no)
            for table, time_column in _ARRIVAL_TIME_COLUMNS.items()
        }
        update.update_all_layers(
            store, update.Batch(**batch_tables), batch_no, layers.taxonomy()
        )

    apply_batch(1)
    apply_batch(3)
    previous_scores = store.read(tables.VIDEO_SCORES).selectExpr(
        "bvid",
        "quality_q AS previous_q",
        "comment_count_used AS previous_count",
        "rank_dynamic AS previous_rank",
    )
    apply_batch(2)
    return rebuild.read_serving_ranking(store).join(previous_scores, "bvid", "left")
