"""Jobs that load and maintain the three serving tables: videos, video scores and comments."""

import logging

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from undertone import tables
from undertone.functions.numbers import quantize_score
from undertone.operators import scoring, serving
from undertone.operators.skew import salted_join
from undertone.operators.summaries import summary_rows, union_all
from undertone.schemas import ANALYZED_COMMENT, DOUBLE, STORED_SCORE, VIDEO
from undertone.session import run_concurrently
from undertone.sources.database import Database, TableDefinition
from undertone.sources.scratch import materialize
from undertone.sources.store import Store, count_written

log = logging.getLogger(__name__)

DEFINITIONS = (
    TableDefinition(
        tables.VIDEOS,
        VIDEO,
        "bvid",
        required=("aid", "category", "title"),
        indexed=("category", "pubdate", "view_count"),
    ),
    TableDefinition(
        tables.VIDEO_SCORES,
        STORED_SCORE,
        "bvid",
        indexed=("quality_q", "score_dynamic", "rank_change"),
        parent=tables.VIDEOS,
    ),
    TableDefinition(
        tables.COMMENTS,
        ANALYZED_COMMENT,
        "rpid",
        required=("bvid", "message"),
        indexed=("bvid", "sentiment_label", "like_count"),
        parent=tables.VIDEOS,
    ),
)
SCHEMAS = {table.name: table.schema for table in DEFINITIONS}
REQUIRED_COLUMNS = {table.name: (table.key, *table.required) for table in DEFINITIONS}
_PARTITION_COLUMNS = {
    tables.VIDEOS: "aid",
    tables.VIDEO_SCORES: "rank_dynamic",
    tables.COMMENTS: "rpid",
}


class ConstraintViolation(ValueError):
    """Raised when rows violate a primary key, NOT NULL or foreign key constraint of the serving tables."""


def _overwrite_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    with store.transaction():
        store.create(table, SCHEMAS[table])
        return store.append(table, df)


def _overwrite_comments(
    store: Store,
    comments: DataFrame,
    videos: DataFrame,
    source_comments: DataFrame | None,
) -> int:
    """Write the comments that match ``videos`` and return the orphan count, computed in the same pass."""
    # A shuffle hash join avoids sorting the comment text twice: once for the join and again for the write.
    video_keys = (
        videos.selectExpr("bvid", "true AS has_video").distinct().hint("shuffle_hash")
    )
    observation = Observation()
    joined = salted_join(
        comments, video_keys, ["bvid"], "left", "rpid", counted_in=source_comments
    )
    matched = joined.observe(
        observation, F.expr("count_if(has_video IS NULL) AS rejected")
    ).filter("has_video")
    _overwrite_table(
        store,
        tables.COMMENTS,
        serving.sort_partitions_by_video(serving.to_serving_comments(matched)),
    )
    return observation.get["rejected"]


def publish_videos(store: Store, videos: DataFrame) -> int:
    """Overwrite the serving videos table and return the number of rows written."""
    written = _overwrite_table(store, tables.VIDEOS, serving.to_serving_videos(videos))
    return count_written(tables.VIDEOS, written)


def publish_comments(
    store: Store, comments: DataFrame, videos: DataFrame, source_comments: DataFrame
) -> dict[str, int]:
    """Overwrite the serving comments with those matching ``videos``, computing and writing the text once.

    ``source_comments`` is the upstream table of the analyzed ``comments``; its ``bvid`` column is used to
    detect hot keys. Returns counts of rows joined with a sentiment, rejected as orphans, and written.
    """
    n_rejected = _overwrite_comments(store, comments, videos, source_comments)
    n_written = store.read(tables.COMMENTS).count()
    counts = {
        "joined": n_written + n_rejected,
        "rejected": n_rejected,
        "written": n_written,
    }
    log.info("serving comments: %s", counts)
    return counts


def build_schema_ddl(is_mysql: bool = True) -> str:
    """Return the DDL for the serving tables, including keys, NOT NULL constraints and indexes."""
    return "".join(
        f"{statement};\n"
        for table in DEFINITIONS
        for statement in table.statements(is_mysql)
    )


def describe_constrained_columns(store: Store) -> DataFrame:
    """Return the role and exact row, null and distinct counts of each key, required or indexed column."""

    def profile_column(table: TableDefinition, column: str) -> DataFrame:
        value = (
            quantize_score(column)
            if table.schema[column].dataType == DOUBLE
            else F.col(column)
        )
        frequencies = store.read(table.name).groupBy(value.alias("value")).count()
        return frequencies.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column == table.key} AS is_key",
            f"{column in REQUIRED_COLUMNS[table.name]} AS is_required",
            f"{column in table.indexed} AS is_indexed",
            "nvl(sum(count), 0) AS n_rows",
            "nvl(sum(count) FILTER (WHERE value IS NULL), 0) AS n_nulls",
            "count(value) AS n_distinct",
        )

    return union_all(
        profile_column(table, column)
        for table in DEFINITIONS
        for column in sorted({table.key, *table.required, *table.indexed})
    )


def _compute_table_counts(store: Store) -> DataFrame:
    """Return one row of counts per serving table. Aggregating by video detects orphans without a join."""
    unioned = union_all(
        store.read(table).selectExpr(
            "bvid",
            *(f"{int(other == table)} AS {other}" for other in SCHEMAS),
            f"{' OR '.join(f'{name} IS NULL' for name in required)} AS is_incomplete",
        )
        for table, required in REQUIRED_COLUMNS.items()
    )
    counts_by_video = unioned.groupBy("bvid").agg(
        *(F.expr(f"sum({table}) AS {table}") for table in SCHEMAS),
        *(
            F.expr(f"sum({table} * int(is_incomplete)) AS incomplete_{table}")
            for table in SCHEMAS
        ),
    )
    summary_exprs = (
        f"""'{table}' AS name, sum({table}) AS n_rows, count_if({table} > 0) AS n_videos,
            sum(incomplete_{table}) AS n_incomplete,
            sum({table}) FILTER (WHERE {tables.VIDEOS} = 0) AS n_without_video"""
        for table in SCHEMAS
    )
    return summary_rows(counts_by_video, summary_exprs).fillna(0)


def check_serving_tables(store: Store) -> dict[str, Row]:
    """Raise ``ConstraintViolation`` if a primary key, NOT NULL or foreign key constraint is violated.

    Returns each table's ``n_rows`` and ``n_videos``, computed in the same pass.
    """
    comment_ids = store.read(tables.COMMENTS).select("rpid").distinct()
    table_stats, n_comment_ids = run_concurrently(
        store.spark, _compute_table_counts(store).collect, comment_ids.count
    )
    violations = []
    for stats in table_stats:
        n_keys = n_comment_ids if stats.name == tables.COMMENTS else stats.n_videos
        counts = {
            "repeat a key": stats.n_rows - n_keys,
            "lack a required value": stats.n_incomplete,
            "have no video": stats.n_without_video,
        }
        violations += [
            f"{n} rows of {stats.name} {reason}" for reason, n in counts.items() if n
        ]
    if violations:
        raise ConstraintViolation("; ".join(violations))
    return {stats.name: stats for stats in table_stats}


def replace_videos_and_scores(
    store: Store, videos: DataFrame, scores: DataFrame
) -> DataFrame:
    """Overwrite the video and score tables, drop stale derived tables, and return the stored videos."""
    with store.transaction():
        stored_videos = _overwrite_table(
            store, tables.VIDEOS, serving.to_serving_videos(videos)
        )
        _overwrite_table(
            store,
            tables.VIDEO_SCORES,
            serving.cluster_by_rank(serving.to_serving_scores(scores)),
        )
        for stale_table in (
            tables.ADDED_ON_DEMAND,
            tables.BASELINE_RANGES,
            tables.BASELINE_SCORES,
        ):
            store.drop(stale_table)
        return stored_videos


def load_serving_tables(
    store: Store,
    videos: DataFrame,
    scores: DataFrame,
    comments: DataFrame,
    source_comments: DataFrame | None = None,
) -> dict[str, dict[str, int]]:
    """Overwrite all three tables in one transaction, committing only if the constraint checks pass.

    See ``publish_comments`` for ``source_comments``. If it is omitted, ``comments`` is read twice and should
    be a table or a checkpoint. Returns each table's offered, rejected and written row counts and video count.
    """
    with store.transaction():
        n_orphans = _overwrite_comments(
            store,
            comments,
            replace_videos_and_scores(store, videos, scores),
            source_comments,
        )
        table_stats = check_serving_tables(store)
    counts = {}
    for table, stats in table_stats.items():
        n_rejected = n_orphans if table == tables.COMMENTS else 0
        counts[table] = {
            "rows_offered": stats.n_rows + n_rejected,
            "rows_rejected": n_rejected,
            "rows_written": stats.n_rows,
            "n_videos": stats.n_videos,
        }
    log.info("serving load: %s", counts)
    return counts


def copy_to_database(
    store: Store, database: Database, replace: bool = False
) -> dict[str, dict[str, int]]:
    """Load the serving tables into a database, parent tables first, skipping existing keys.

    ``replace`` empties the target tables before loading, child tables first. Returns each table's
    offered, skipped and written row counts. A failed load can be completed by rerunning it.
    """
    for definition in DEFINITIONS:
        database.ensure_table(definition)
    if replace:
        database.empty(list(reversed(tables.SERVING_KEYS)))
    counts = {}
    for table, key in tables.SERVING_KEYS.items():
        df = store.read(table)
        n_input = df.count()
        n_written = database.insert_ignore(table, df, key, _PARTITION_COLUMNS[table])
        counts[table] = {
            "rows_offered": n_input,
            "rows_skipped": n_input - n_written,
            "rows_written": n_written,
        }
    log.info("database load: %s", counts)
    return counts


def rerank_all(store: Store) -> DataFrame:
    """Replace estimated and stale ranks with exact ranks and return the rows with a ``changed`` flag."""
    reranked = materialize(scoring.rerank(store.read(tables.VIDEO_SCORES)))
    updated_at = F.expr("if(changed, current_timestamp(), updated_at)")
    _overwrite_table(
        store,
        tables.VIDEO_SCORES,
        serving.cluster_by_rank(reranked.withColumn("updated_at", updated_at)),
    )
    log.info("reranking changed %d rows", reranked.filter("changed").count())
    return reranked


def delete_videos(store: Store, videos: DataFrame) -> DataFrame:
    """Delete videos and their scores and comments in one transaction. Returns row counts per table."""
    keys_to_delete = materialize(
        store.read(tables.VIDEOS).select("bvid").join(videos, "bvid", "left_semi")
    )
    snapshots = {table: store.read(table) for table in tables.SERVING_KEYS}
    if not keys_to_delete.isEmpty():
        with store.transaction():
            comments = salted_join(
                snapshots[tables.COMMENTS],
                keys_to_delete,
                ["bvid"],
                "left_anti",
                "rpid",
            )
            _overwrite_table(
                store, tables.COMMENTS, serving.sort_partitions_by_video(comments)
            )
            for table in (tables.VIDEO_SCORES, tables.VIDEOS):
                _overwrite_table(
                    store,
                    table,
                    snapshots[table].join(keys_to_delete, "bvid", "left_anti"),
                )
    return union_all(
        snapshot.selectExpr("true AS is_before")
        .union(store.read(table).selectExpr("false"))
        .selectExpr(
            f"'{table}' AS table_name",
            "count_if(is_before) AS rows_before",
            "count_if(is_before) - count_if(NOT is_before) AS rows_deleted",
            "count_if(NOT is_before) AS rows_after",
        )
        for table, snapshot in snapshots.items()
    )
