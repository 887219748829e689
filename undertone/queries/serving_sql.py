"""DuckDB SQL equivalents of the serving queries."""

from undertone.queries.categories_sql import with_category_names
from undertone.queries.cleaning_sql import CLEAN_VIDEOS
from undertone.queries.crawl_sql import DELETED_VIDEOS
from undertone.queries.scoring_sql import SCORES, quality_sql, scores_sql
from undertone.queries.sentiment_sql import ANALYZED

PUBLISH_VIDEOS = f"""
SELECT * REPLACE (
    coalesce(aid, 0) AS aid, coalesce(category, '') AS category, left(title, 250) AS title,
    coalesce(left(description, 5000), '') AS description, coalesce(tname, '') AS tname,
    coalesce(left(owner_name, 100), '') AS owner_name)
FROM ({CLEAN_VIDEOS})
"""

SERVED_VIDEOS = f"SELECT * FROM ({PUBLISH_VIDEOS}) JOIN ({SCORES}) USING (bvid)"

PUBLISH_COMMENTS = f"""
SELECT * REPLACE (coalesce(left(uname, 100), '') AS uname)
FROM ({ANALYZED}) SEMI JOIN ({CLEAN_VIDEOS}) USING (bvid)
"""

# For each serving table: (name, query for the source rows, query for its contents after the load).
_LOADS = (
    ("videos", CLEAN_VIDEOS, PUBLISH_VIDEOS),
    ("video_scores", SCORES, SCORES),
    ("comments", ANALYZED, PUBLISH_COMMENTS),
)

LOAD_SERVING_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM ({source_query})) AS rows_offered,
           (SELECT count(*) FROM ({source_query}) ANTI JOIN ({CLEAN_VIDEOS}) USING (bvid))
               AS rows_rejected,
           count(*) AS rows_written, count(DISTINCT bvid) AS n_videos
    FROM ({target_query})
    """ for table, source_query, target_query in _LOADS)

DELETE_GONE_VIDEOS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(gone.bvid) AS rows_deleted,
           rows_before - rows_deleted AS rows_after
    FROM ({target_query}) LEFT JOIN ({DELETED_VIDEOS}) gone USING (bvid)
    """ for table, _, target_query in _LOADS)

REBUILD_ALL_LAYERS = f"""
SELECT bvid,
       CASE WHEN category <> '' THEN category
            WHEN matched_by IN ('exact', 'range') THEN main_name ELSE '' END AS category,
       quality_q, comment_count_used, score_static, score_dynamic,
       rank_static, rank_dynamic, rank_change
FROM ({with_category_names(CLEAN_VIDEOS)}) JOIN ({scores_sql(quality_sql(ANALYZED))}) USING (bvid)
"""

EXPORT_ANONYMOUS_COMMENTS = f"""
SELECT 'R_' || sha256(rpid::VARCHAR)[:8] AS rpid_anon,
       'U_' || sha256(uid::VARCHAR)[:8] AS author_anon,
       bvid, like_count, message, sentiment_label, sentiment_score, confidence
FROM ({ANALYZED})
"""

EXPORT_ANONYMOUS_SCORES = f"""
SELECT bvid, aid, title, view_count, 'UP_' || sha256(owner_uid::VARCHAR)[:8] AS owner_anon,
       quality_q, score_static, score_dynamic, rank_static, rank_dynamic, rank_change
FROM ({CLEAN_VIDEOS}) JOIN ({SCORES}) USING (bvid)
"""

PURGE_REPLACED_DATA = f"""
SELECT bvid, 1::BIGINT AS video_rows, 1::BIGINT AS score_rows, count(rpid) AS comment_rows
FROM ({PUBLISH_VIDEOS}) ANTI JOIN ({DELETED_VIDEOS}) USING (bvid) LEFT JOIN ({PUBLISH_COMMENTS}) USING (bvid)
GROUP BY bvid
"""

SQL_PARAM_QUERY = f"""
SELECT bvid, title, category, quality_q, rank_change, count(*) AS n_comments, max(c.like_count) AS max_likes
FROM ({SERVED_VIDEOS}) JOIN ({PUBLISH_COMMENTS}) c USING (bvid)
WHERE sentiment_label = 'negative' AND c.like_count > 100 AND epoch(pubdate) >= epoch(DATE '2025-01-01')
  AND category <> 'x'' OR ''1''=''1'
GROUP BY ALL
"""

# For each serving table: (primary key, other NOT NULL columns, indexed columns).
_COLUMN_ROLES = {
    "videos": ("bvid", "aid category title", "category pubdate view_count"),
    "video_scores": ("bvid", "", "quality_q score_dynamic rank_change"),
    "comments": ("rpid", "bvid message", "bvid sentiment_label like_count"),
}

_SERVING_TABLES = ", ".join(
    f"held_{table} AS MATERIALIZED ({target_query})"
    for table, _, target_query in _LOADS
)

DEFINE_SERVING_SCHEMA = f"WITH {_SERVING_TABLES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column == key} AS is_key,
           {column in (key, *required.split())} AS is_required, {column in indexed.split()} AS is_indexed,
           count(*) AS n_rows, count(*) - count({column}) AS n_nulls,
           count(DISTINCT {f"round({column}, 9)" if column in ("quality_q", "score_dynamic") else column}) AS n_distinct
    FROM held_{table}
    """
    for table, (key, required, indexed) in _COLUMN_ROLES.items()
    for column in sorted({key, *required.split(), *indexed.split()})
)
