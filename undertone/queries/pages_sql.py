"""DuckDB SQL equivalents of the page queries."""

from undertone.queries.sentiment_sql import ANALYZED
from undertone.queries.serving_sql import PUBLISH_COMMENTS, SERVED_VIDEOS

TOP_VIDEOS = f"""
SELECT row_number() OVER (ORDER BY rank_dynamic, bvid) AS row_index, bvid, title, category,
       owner_name, view_count, quality_q, score_static, score_dynamic,
       rank_static, rank_dynamic, rank_change, count(*) OVER () AS n_total
FROM ({SERVED_VIDEOS})
QUALIFY row_index <= 1000
"""

_VIDEOS_BY_SCORE_MODE = f"""
SELECT *, unnest(['static', 'dynamic']) AS score_mode,
       unnest([rank_static, rank_dynamic]) AS current_rank,
       unnest([score_static, score_dynamic]) AS score
FROM ({SERVED_VIDEOS})
"""

_REQUESTS = """
SELECT *, least(coalesce(page_size, 20), 1000) AS n_wanted,
       coalesce(page_offset, 0)::BIGINT AS n_passed
FROM page_requests WHERE n_wanted >= 0 AND n_passed >= 0
"""

RANK_PAGES = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY current_rank, v.bvid) AS row_index,
       v.bvid, current_rank, score, rank_change, count(*) OVER (PARTITION BY request_id) AS n_total
FROM ({_REQUESTS}) r JOIN ({_VIDEOS_BY_SCORE_MODE}) v ON score_mode = coalesce(sort_by, 'dynamic')
WHERE route = 'rank' AND coalesce(r.category, '') IN ('', v.category)
QUALIFY row_index > n_passed AND row_index <= n_passed + n_wanted
"""

CATEGORY_LEADERBOARDS = f"""
SELECT category, score_mode,
       row_number() OVER (PARTITION BY category, score_mode ORDER BY current_rank, bvid)::INT
           AS place,
       bvid, title, current_rank, score, quality_q
FROM ({_VIDEOS_BY_SCORE_MODE})
QUALIFY place <= 20
"""

VIDEO_DETAILS = f"""
SELECT request_id, r.bvid, v.bvid IS NOT NULL AS is_found, title, v.category, owner_name, pubdate,
       view_count, s_score, c_score, d_score, quality_q, comment_count_used,
       score_static, score_dynamic, rank_static, rank_dynamic, rank_change
FROM page_requests r LEFT JOIN ({SERVED_VIDEOS}) v ON r.bvid = v.bvid
WHERE route = 'detail'
"""

_COMMENT_ORDER = """
ORDER BY if(sort_by = 'latest', ctime, NULL) DESC NULLS LAST,
         if(sort_by = 'sentiment_pos', round(sentiment_score, 9), NULL) DESC,
         if(sort_by = 'sentiment_neg', round(sentiment_score, 9), NULL),
         if(sort_by IN ('latest', 'sentiment_pos', 'sentiment_neg'), NULL, like_count)
             DESC NULLS LAST,
         rpid
"""

COMMENT_PAGES = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id {_COMMENT_ORDER}) AS row_index,
       rpid, uname, ctime, like_count, message, sentiment_label, sentiment_score,
       count(*) OVER (PARTITION BY request_id) AS n_total
FROM ({_REQUESTS}) JOIN ({PUBLISH_COMMENTS}) USING (bvid)
WHERE route = 'comments'
  AND if(label_filter IN ('positive', 'negative', 'neutral'), sentiment_label = label_filter, true)
QUALIFY row_index > n_passed AND row_index <= n_passed + n_wanted
"""

TOP_COMMENTS_PER_VIDEO = f"""
SELECT bvid, sort_by, row_number() OVER (PARTITION BY bvid, sort_by {_COMMENT_ORDER})::INT AS place,
       rpid, like_count, sentiment_score
FROM (SELECT *, unnest(['hot', 'latest', 'sentiment_pos', 'sentiment_neg']) AS sort_by
      FROM ({ANALYZED}))
QUALIFY place <= 20
"""
