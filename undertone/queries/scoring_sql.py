"""DuckDB SQL equivalents of the scoring queries."""

from undertone.queries.cleaning_sql import CLEAN_VIDEOS
from undertone.queries.sentiment_sql import CURRENT_SENTIMENT, RETIRED_SENTIMENT

COUNTER_BY_NORM_COLUMN = {
    "norm_view": "view_count",
    "norm_like": "like_count",
    "norm_coin": "coin_count",
    "norm_fav": "favorite_count",
    "norm_share": "share_count",
}

STATIC_SCORE = """
0.30 * norm_view + 0.25 * norm_like + 0.20 * norm_coin + 0.15 * norm_fav + 0.10 * norm_share
"""

_WEIGHTS = """[0.30 * (1 - 0.30 * {0}), 0.25 * (1 + 0.10 * {0}), 0.20 * (1 + 0.20 * {0}),
               0.15 * (1 + 0.15 * {0}), 0.10 * (1 + 0.15 * {0}), 0.20 * {0}]"""


def dynamic_score_sql(quality_column: str) -> str:
    quality_expr = f"coalesce({quality_column}, 0.5)"
    weights = _WEIGHTS.format(quality_expr)
    terms = (
        f"{weights}[{i}] * {x}"
        for i, x in enumerate([*COUNTER_BY_NORM_COLUMN, quality_expr], start=1)
    )
    return f"({' + '.join(terms)}) / list_sum({weights})"


def dense_rank(score_expr: str, partition_clause: str = "") -> str:
    return f"dense_rank() OVER ({partition_clause} ORDER BY round({score_expr}, 9) DESC NULLS LAST)"


def quality_sql(comments_query: str, stddev_func: str = "stddev_samp") -> str:
    return f"""
    SELECT bvid, coalesce(fsum(w * sentiment_score) / nullif(fsum(w), 0), 0) AS s_score,
           greatest(1 - coalesce({stddev_func}(sentiment_score), 0), 0) AS c_score,
           avg((confidence > 0.7)::INT) AS d_score,
           0.5 / (1 + exp(-2 * s_score)) + 0.25 * c_score + 0.25 * d_score AS quality_q,
           count(*) AS comment_count_used
    FROM (SELECT *, ln(1 + greatest(like_count, 0)::DOUBLE) AS w FROM ({comments_query}))
    GROUP BY bvid
    """


COMMENT_QUALITY = quality_sql(CURRENT_SENTIMENT)


def _normalize_sql(counter: str) -> str:
    log_count = f"ln(1 + greatest({counter}, 0)::DOUBLE)"
    log_range = f"max({log_count}) OVER () - min({log_count}) OVER ()"
    return f"({log_count} - min({log_count}) OVER ()) / if({log_range} > 1e-9, {log_range}, 1)"


STATIC_SCORES = f"""
SELECT *, {STATIC_SCORE} AS score_static
FROM (SELECT bvid, {", ".join(f"{_normalize_sql(c)} AS {name}" for name, c in COUNTER_BY_NORM_COLUMN.items())}
      FROM ({CLEAN_VIDEOS}))
"""


def scores_sql(quality_query: str) -> str:
    return f"""
    SELECT *, {dense_rank("score_static")} AS rank_static,
           {dense_rank("score_dynamic")} AS rank_dynamic, rank_static - rank_dynamic AS rank_change
    FROM (SELECT bvid, s_score, c_score, d_score, quality_q, comment_count_used, score_static,
                 {dynamic_score_sql("quality_q")} AS score_dynamic
          FROM ({STATIC_SCORES}) LEFT JOIN ({quality_query}) USING (bvid))
    """


SCORES = scores_sql(COMMENT_QUALITY)

SCORE_VIDEOS = f"""
SELECT * FROM (SELECT bvid, category FROM ({CLEAN_VIDEOS})) JOIN ({SCORES}) USING (bvid)
"""

DYNAMIC_WEIGHTS = f"""
SELECT bvid, has_comments, q_used,
       w[1] / list_sum(w) AS w_view, w[2] / list_sum(w) AS w_like, w[3] / list_sum(w) AS w_coin,
       w[4] / list_sum(w) AS w_fav, w[5] / list_sum(w) AS w_share, w[6] / list_sum(w) AS w_quality
FROM (SELECT bvid, quality_q IS NOT NULL AS has_comments, coalesce(quality_q, 0.5) AS q_used,
             {_WEIGHTS.format("q_used")} AS w
      FROM ({CLEAN_VIDEOS}) LEFT JOIN ({COMMENT_QUALITY}) USING (bvid))
"""


def _shared_comment_scores_sql(predictions: str, other_predictions: str) -> str:
    return scores_sql(
        quality_sql(
            f"FROM ({predictions}) SEMI JOIN ({other_predictions}) USING (rpid)"
        )
    )


MODEL_RANK_SHIFT = f"""
SELECT bvid, a.quality_q AS q_v1, b.quality_q AS q_v2,
       a.rank_dynamic AS rank_v1, b.rank_dynamic AS rank_v2, rank_v1 - rank_v2 AS rank_shift
FROM ({_shared_comment_scores_sql(RETIRED_SENTIMENT, CURRENT_SENTIMENT)}) a
JOIN ({_shared_comment_scores_sql(CURRENT_SENTIMENT, RETIRED_SENTIMENT)}) b USING (bvid)
"""

QUALITY_WEIGHT_SENSITIVITY = f"""
WITH toned AS (
    SELECT *, unnest(range(0, 101, 25))::INT AS tone_pct
    FROM ({SCORES}) JOIN ({STATIC_SCORES}) USING (bvid)),
gridded AS (SELECT *, unnest(range(0, 101 - tone_pct, 25))::INT AS consistency_pct FROM toned),
blended AS (
    SELECT *, 100 - tone_pct - consistency_pct AS depth_pct,
           (tone_pct / (1 + exp(-2 * s_score)) + consistency_pct * c_score + depth_pct * d_score)
               / 100 AS q
    FROM gridded),
ranked AS (
    SELECT *, {dense_rank(dynamic_score_sql("q"), "PARTITION BY tone_pct, consistency_pct")} AS place,
           abs(place - rank_dynamic) AS shift
    FROM blended)
SELECT tone_pct, consistency_pct, depth_pct, avg(q) AS avg_q, avg(shift) AS mean_shift,
       max(shift) AS max_shift, count(*) FILTER (shift > 30) AS n_moved
FROM ranked GROUP BY ALL
"""

_MOST_LIKED_COMMENTS = f"""
FROM ({CURRENT_SENTIMENT})
QUALIFY row_number() OVER (PARTITION BY bvid ORDER BY greatest(like_count, 0) DESC, rpid) <= 300
"""

QUALITY_FROM_TOP_COMMENTS = f"""
SELECT bvid, a.comment_count_used AS n_all, a.quality_q AS q_all,
       t.comment_count_used AS n_top, t.quality_q AS q_top
FROM ({COMMENT_QUALITY}) a JOIN ({quality_sql(_MOST_LIKED_COMMENTS)}) t USING (bvid)
"""
