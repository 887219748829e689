"""DuckDB SQL equivalents of the dashboard queries."""

from undertone.queries.scoring_sql import COMMENT_QUALITY
from undertone.queries.serving_sql import PUBLISH_COMMENTS, SERVED_VIDEOS

CATEGORY_STATS = f"""
SELECT category, count(*) AS n_videos, avg(quality_q) AS avg_q, avg(score_dynamic) AS avg_score,
       row_number() OVER (ORDER BY n_videos DESC, category) AS place_by_size,
       row_number() OVER (ORDER BY round(avg_q, 9) DESC NULLS LAST, category) AS place_by_q
FROM ({SERVED_VIDEOS}) GROUP BY category
"""

OVERVIEW_STATS = f"""
WITH published AS ({PUBLISH_COMMENTS})
SELECT count(*) AS total_videos, (SELECT count(*) FROM published) AS total_comments,
       count(DISTINCT category) AS total_categories,
       avg(quality_q) AS avg_q, avg(view_count) AS avg_view,
       (SELECT count(*) FROM published WHERE sentiment_label = 'positive') AS n_positive,
       (SELECT count(*) FROM published WHERE sentiment_label = 'negative') AS n_negative,
       (SELECT count(*) FROM published WHERE sentiment_label = 'neutral') AS n_neutral
FROM ({SERVED_VIDEOS})
"""

VIDEO_DISPLAY_COLUMNS = f"""
SELECT bvid, if(length(title) > 18, left(title, 18) || '..', title) AS short_title,
       if(view_count < 10000, format('{{:,}}', view_count),
          (tenths // 10) || '.' || (tenths % 10) || if(unit = 10000, '万', '亿')) AS view_text,
       if(duration > 0, printf('%d:%02d', duration // 60, duration % 60), '-') AS duration_text,
       CASE WHEN quality_q >= 0.7 THEN 'high' WHEN quality_q >= 0.55 THEN 'mid'
            ELSE 'low' END AS quality_band,
       CASE WHEN rank_change > 30 THEN 'underrated' WHEN rank_change < -30 THEN 'overrated'
            ELSE 'stable' END AS verdict,
       ['↓ ', '— ', '↑ '][sign(rank_change) + 2] || abs(rank_change) AS change_text,
       (coalesce(s_score, 0) + 1) / 2 AS radar_s,
       coalesce(c_score, 0) AS radar_c, coalesce(d_score, 0) AS radar_d
FROM (SELECT *, if(view_count < 100000000, 10000, 100000000) AS unit,
             (view_count::HUGEINT * 10 + unit // 2) // unit AS tenths
      FROM ({SERVED_VIDEOS}))
"""

COMMENT_DISPLAY_TIMES = """
SELECT arrival_id, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time,
       CASE WHEN clock IS NULL THEN '-'
            WHEN age < 60 THEN '刚刚'
            WHEN age < 3600 THEN (age // 60) || ' 分钟前'
            WHEN age < 86400 THEN (age // 3600) || ' 小时前'
            WHEN age < 7 * 86400 THEN (age // 86400) || ' 天前'
            WHEN age < 30 * 86400 THEN (age // (7 * 86400)) || ' 周前'
            WHEN year(clock) = 2025 THEN strftime(clock, '%-m 月 %-d 日')
            ELSE strftime(clock, '%Y 年 %-m 月 %-d 日') END AS age_text
FROM (SELECT DISTINCT arrival_id, if(ctime BETWEEN 0 AND 253402271999, ctime, NULL) AS usable,
             timezone('Asia/Shanghai', make_timestamptz(usable * 1000000)) AS clock,
             epoch(TIMESTAMP '2025-06-30 12:00:00')::BIGINT - usable AS age
      FROM raw_comments)
"""

RANK_MOVERS = f"""
SELECT direction,
       row_number() OVER (PARTITION BY direction ORDER BY sign * rank_change, bvid)::INT AS place,
       bvid, title, category, view_count, quality_q, rank_static, rank_dynamic, rank_change
FROM (SELECT *, unnest(['up', 'down']) AS direction, unnest([-1, 1]) AS sign FROM ({SERVED_VIDEOS}))
QUALIFY place <= 20
"""

MOVERS_MEAN_QUALITY = f"""
SELECT direction, count(*) AS n_videos, count(quality_q) AS n_with_q, avg(quality_q) AS avg_q,
       avg(rank_change) AS avg_rank_change
FROM ({RANK_MOVERS}) WHERE place <= 10 GROUP BY direction
"""

QUALITY_VS_RANK_CHANGE = f"""
SELECT category, count(*) AS n_videos, avg(quality_q) AS avg_q, avg(rank_change) AS avg_rank_change,
       if(count(DISTINCT quality_q) > 1 AND count(DISTINCT rank_change) > 1,
          corr(quality_q, rank_change), NULL) AS correlation,
       count(*) FILTER (rank_change > 30) AS n_underrated,
       count(*) FILTER (rank_change < -30) AS n_overrated
FROM ({SERVED_VIDEOS}) WHERE quality_q IS NOT NULL GROUP BY category
"""

QUALITY_SCATTER = f"""
SELECT category, least(floor(quality_q * 20), 19) / 20 AS quality_from,
       (sign(rank_change) * 2 ** floor(log2(abs(rank_change) + 0.5)))::BIGINT AS move_from,
       count(*) AS n_videos
FROM ({SERVED_VIDEOS}) WHERE quality_q IS NOT NULL GROUP BY ALL
"""

QUALITY_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, count(*) AS n_videos, avg({metric}) AS mean_value,
           stddev_samp({metric}) AS stddev_value, min({metric}) AS min_value, max({metric}) AS max_value
    FROM ({COMMENT_QUALITY})
    """ for metric in ("s_score", "c_score", "d_score", "quality_q"))
