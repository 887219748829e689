"""Dashboard queries that read directly from a store's serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone import tables
from undertone.operators import pages, reports
from undertone.operators.pages import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from undertone.plans.statements import run_statement
from undertone.sources.store import Store


def _read_scored_videos(store: Store) -> DataFrame:
    return store.read(tables.VIDEOS).join(store.read(tables.VIDEO_SCORES), "bvid")


def _join_video_records(store: Store, page: DataFrame) -> DataFrame:
    """Join video records to a page of scores, broadcasting the page (at most ``MAX_PAGE_SIZE`` rows)."""
    return F.broadcast(page).join(store.read(tables.VIDEOS), "bvid")


def _read_video_comments(store: Store, bvid: str) -> DataFrame:
    return store.read(tables.COMMENTS).filter(F.col("bvid") == bvid)


def show_overview(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return summary metrics for the whole store."""
    store = Store(spark, store_dir)
    return reports.overview(_read_scored_videos(store), store.read(tables.COMMENTS))


def show_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the mean quality and mean dynamic score per category, largest category first."""
    return reports.category_stats(_read_scored_videos(Store(spark, store_dir))).orderBy(
        "place_by_size"
    )


def show_ranking(
    spark: SparkSession,
    store_dir: str,
    mode: str = "dynamic",
    category: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of videos ranked by static or dynamic score."""
    store = Store(spark, store_dir)
    scores = store.read(tables.VIDEO_SCORES)
    if category:
        scores = scores.join(
            store.read(tables.VIDEOS).select("bvid", "category"), "bvid"
        )
    page = pages.get_ranking_page(scores, mode, category, size, offset).drop("category")
    return _join_video_records(store, page).orderBy("row_index")


def show_video(spark: SparkSession, store_dir: str, bvid: str) -> DataFrame:
    """Return a video's record, quality breakdown, scores and ranks, or no rows if it is not found."""
    return _read_scored_videos(Store(spark, store_dir)).filter(F.col("bvid") == bvid)


def show_labels(spark: SparkSession, store_dir: str, bvid: str) -> DataFrame:
    """Return a video's comment count, share and mean score per sentiment label."""
    return reports.label_distribution(
        _read_video_comments(Store(spark, store_dir), bvid)
    )


def show_histogram(spark: SparkSession, store_dir: str, bvid: str) -> DataFrame:
    """Return a histogram of a video's sentiment scores."""
    comments = _read_video_comments(Store(spark, store_dir), bvid)
    return reports.sentiment_histogram(comments).orderBy("score_bucket")


def show_comments(
    spark: SparkSession,
    store_dir: str,
    bvid: str,
    sort_by: str = "hot",
    label: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a video's comments, sorted by hot, latest, sentiment_pos or sentiment_neg."""
    comments = Store(spark, store_dir).read(tables.COMMENTS)
    return pages.get_comment_page(comments, bvid, sort_by, label, size, offset).orderBy(
        "row_index"
    )


def show_movers(
    spark: SparkSession,
    store_dir: str,
    direction: str = "up",
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the videos with the largest rank gain or loss due to comment quality."""
    store = Store(spark, store_dir)
    page = reports.get_top_movers(
        store.read(tables.VIDEO_SCORES), direction, min(size, MAX_PAGE_SIZE)
    )
    return _join_video_records(store, page).orderBy("place")


def show_scatter(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return video counts per category, binned by comment quality and rank change."""
    return reports.quality_scatter(_read_scored_videos(Store(spark, store_dir)))


def show_sql(
    spark: SparkSession, store_dir: str, statement: str, *values: str
) -> DataFrame:
    """Query the store's tables by name with Spark SQL, binding values to ``?`` placeholders in order."""
    return run_statement(Store(spark, store_dir), statement, list(values))
