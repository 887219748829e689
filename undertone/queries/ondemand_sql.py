"""DuckDB SQL equivalents of the on-demand queries."""

from undertone.queries import scoring_sql
from undertone.queries.categories_sql import with_category_names
from undertone.queries.cleaning_sql import CLEAN_COMMENTS_ONLINE, CLEAN_VIDEOS
from undertone.queries.scoring_sql import COUNTER_BY_NORM_COLUMN, SCORES, dense_rank
from undertone.queries.sentiment_sql import CURRENT_SENTIMENT
from undertone.queries.serving_sql import SERVED_VIDEOS

TRIAGE_ANALYZE_REQUESTS = f"""
SELECT *, CASE WHEN bvid IS NULL THEN 'invalid'
               WHEN bvid IN (SELECT bvid FROM ({CLEAN_VIDEOS})) THEN 'cached'
               WHEN bvid IN (SELECT bvid FROM ondemand_videos) THEN 'new'
               ELSE 'not_found' END AS status
FROM (SELECT request_id, nullif(regexp_extract(user_input, 'BV[A-Za-z0-9]{{10}}'), '') AS bvid
      FROM analyze_requests)
"""

_ONLINE_COMMENTS = f"""
SELECT c.*, sentiment_score, confidence
FROM ({CLEAN_COMMENTS_ONLINE}) c JOIN ({CURRENT_SENTIMENT}) USING (rpid)
"""

COMMENT_QUALITY_ONLINE = f"""
SELECT bvid, coalesce(s_score, 0) AS s_score, coalesce(c_score, 1) AS c_score,
       coalesce(d_score, 0) AS d_score, coalesce(quality_q, 0.5) AS quality_q,
       coalesce(comment_count_used, 0) AS comment_count_used
FROM (SELECT DISTINCT bvid FROM ondemand_videos)
LEFT JOIN ({scoring_sql.quality_sql(_ONLINE_COMMENTS, "stddev_pop")}) USING (bvid)
"""

NEW_VIDEOS = f"""
SELECT * FROM ondemand_videos ANTI JOIN ({CLEAN_VIDEOS}) USING (bvid)
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY bvid)
"""


def _normalize_sql(counter: str) -> str:
    log_count = f"ln(1 + greatest(stat.{counter}, 0)::DOUBLE)"
    return f"""(
    SELECT CASE WHEN hi - lo < 1e-9 THEN 0
                WHEN hi > lo THEN least(greatest(({log_count} - lo) / (hi - lo), 0), 1) END
    FROM (SELECT min(y) AS lo, max(y) AS hi
          FROM (SELECT ln(1 + greatest({counter}, 1)::DOUBLE) AS y
                FROM crawled WHERE {counter} IS NOT NULL)))"""


SCORE_NEW_VIDEOS = f"""
WITH crawled AS ({CLEAN_VIDEOS})
SELECT bvid, quality_q, comment_count_used, {scoring_sql.STATIC_SCORE} AS score_static,
       {scoring_sql.dynamic_score_sql("quality_q")} AS score_dynamic
FROM (SELECT bvid, {", ".join(f"{_normalize_sql(counter)} AS {norm_column}" for norm_column, counter in COUNTER_BY_NORM_COLUMN.items())}
      FROM ({NEW_VIDEOS}))
JOIN ({COMMENT_QUALITY_ONLINE}) USING (bvid)
"""


def _place(score_column: str) -> str:
    count_higher_sql = f"SELECT count(*) FROM corpus c WHERE round(c.{score_column}, 9) > round(n.{score_column}, 9)"
    return f"if(n.{score_column} IS NULL, NULL, 1 + ({count_higher_sql}))"


_ESTIMATED_RANKS = f"""
WITH corpus AS ({SCORES})
SELECT *, rank_static - rank_dynamic AS rank_change
FROM (SELECT *, {_place("score_static")} AS rank_static, {_place("score_dynamic")} AS rank_dynamic
      FROM ({SCORE_NEW_VIDEOS}) n)
"""

ESTIMATE_NEW_RANKS = (
    f"SELECT bvid, rank_static, rank_dynamic, rank_change FROM ({_ESTIMATED_RANKS})"
)

ANALYZE_ON_DEMAND = f"""
SELECT bvid, status, n_requests, category, title, quality_q, comment_count_used,
       score_static, score_dynamic, rank_static, rank_dynamic, rank_change
FROM (SELECT bvid, status, count(*) AS n_requests FROM ({TRIAGE_ANALYZE_REQUESTS})
      WHERE bvid IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    {SERVED_VIDEOS}
    UNION ALL BY NAME
    SELECT p.*, main_name AS category, coalesce(left(title, 250), '') AS title
    FROM ({_ESTIMATED_RANKS}) p JOIN ({with_category_names(NEW_VIDEOS)}) USING (bvid)
) USING (bvid)
"""

RERANK_ALL = f"""
SELECT bvid, is_new, score_static, score_dynamic, by_static AS rank_static,
       by_dynamic AS rank_dynamic, by_static - by_dynamic AS rank_change,
       coalesce(by_static <> s.rank_static OR by_dynamic <> s.rank_dynamic, true) AS changed
FROM (SELECT *, {dense_rank("score_static")} AS by_static,
             {dense_rank("score_dynamic")} AS by_dynamic
      FROM (SELECT *, false AS is_new FROM ({SCORES})
            UNION ALL BY NAME SELECT *, true AS is_new FROM ({_ESTIMATED_RANKS}))) s
"""
