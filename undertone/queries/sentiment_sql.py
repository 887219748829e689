"""DuckDB SQL equivalents of the sentiment queries."""

from undertone.queries.cleaning_sql import CLEAN_COMMENTS

SENTIMENT_FROM_LOGITS = """
SELECT rpid, model_name, bvid, like_count,
       CASE WHEN greatest(p, 1 - p) < if(model_name = 'v1', 0.60, 0.65) THEN 'neutral'
            WHEN p > 0.5 THEN 'positive' ELSE 'negative' END AS sentiment_label,
       2 * p - 1 AS sentiment_score, greatest(p, 1 - p) AS confidence
FROM (SELECT DISTINCT *, 1 / (1 + exp(logit_neg - logit_pos)) AS p
      FROM model_outputs WHERE isfinite(logit_neg) AND isfinite(logit_pos))
"""

CURRENT_SENTIMENT = f"SELECT * FROM ({SENTIMENT_FROM_LOGITS}) WHERE model_name = 'v2'"
RETIRED_SENTIMENT = f"SELECT * FROM ({SENTIMENT_FROM_LOGITS}) WHERE model_name = 'v1'"

ANALYZED = f"""
SELECT c.*, sentiment_label, sentiment_score, confidence
FROM ({CLEAN_COMMENTS}) c JOIN ({CURRENT_SENTIMENT}) USING (rpid)
"""

ANALYZE_COMMENTS = f"""
SELECT rpid, bvid, uid, like_count, message, sentiment_label, sentiment_score, confidence
FROM ({ANALYZED})
"""

SENTIMENT_CHECK_REPORT = f"""
WITH answers AS ({SENTIMENT_FROM_LOGITS}),
labelled AS (
    SELECT model_name, 'labels' AS section, sentiment_label FROM answers
    UNION ALL SELECT model_name, 'hot_labels', sentiment_label FROM answers WHERE like_count > 100),
measured AS (
    SELECT model_name, 'sentiment_score' AS section, sentiment_score AS x FROM answers
    UNION ALL SELECT model_name, 'confidence', confidence FROM answers)
SELECT model_name, 'totals' AS section, unnest(['comments', 'hot_comments']) AS item,
       unnest([count(*), count(*) FILTER (like_count > 100)])::DOUBLE AS figure
FROM answers GROUP BY model_name
UNION ALL
SELECT model_name, section, sentiment_label,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, section)
FROM labelled GROUP BY model_name, section, sentiment_label
UNION ALL
SELECT model_name, section, unnest(['mean', 'stddev', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5),
               quantile_cont(x, 0.75), max(x)])
FROM measured GROUP BY model_name, section
"""

VIDEO_LABEL_DISTRIBUTION = f"""
SELECT bvid, sentiment_label, count(*) AS n_comments, avg(sentiment_score) AS avg_score,
       count(*) / sum(count(*)) OVER (PARTITION BY bvid) AS label_share
FROM ({CURRENT_SENTIMENT}) GROUP BY bvid, sentiment_label
"""

VIDEO_SENTIMENT_HISTOGRAM = f"""
SELECT bvid, floor((sentiment_score + 1) * 5)::INT AS score_bucket, count(*) AS n_comments
FROM ({CURRENT_SENTIMENT}) GROUP BY ALL
"""

EXTREME_COMMENTS = f"""
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY sign * round(sentiment_score, 9), rpid)::INT
           AS place,
       rpid, message, sentiment_score, confidence
FROM (SELECT *, unnest(['positive', 'negative']) AS side, unnest([-1, 1]) AS sign FROM ({ANALYZED}))
QUALIFY place <= 5
"""

_PAIRED_PREDICTIONS = f"""
SELECT a.sentiment_label AS label_v1, b.sentiment_label AS label_v2,
       a.sentiment_score AS score_v1, b.sentiment_score AS score_v2
FROM ({RETIRED_SENTIMENT}) a FULL JOIN ({CURRENT_SENTIMENT}) b USING (rpid)
"""

_MODEL_METRICS = """
unnest([avg((label_{0} = 'negative')::INT), avg((label_{0} = 'neutral')::INT),
        avg((label_{0} = 'positive')::INT), avg(score_{0}), stddev_samp(score_{0})]) AS {0}_value
"""

MODEL_COMPARISON = f"""
SELECT *, v2_value - v1_value AS difference
FROM (SELECT unnest(['negative_share', 'neutral_share', 'positive_share',
                     'score_mean', 'score_stddev']) AS metric,
             count(*) AS n_comments, {_MODEL_METRICS.format("v1")}, {_MODEL_METRICS.format("v2")}
      FROM ({_PAIRED_PREDICTIONS}) WHERE label_v1 IS NOT NULL AND label_v2 IS NOT NULL)
"""

MODEL_LABEL_CONFUSION = f"""
SELECT coalesce(s.label_v1, 'missing') AS label_v1, coalesce(s.label_v2, 'missing') AS label_v2,
       count(*) AS n_comments, count(*) / sum(count(*)) OVER (PARTITION BY s.label_v1) AS row_share,
       avg(abs(score_v1 - score_v2)) AS mean_abs_gap
FROM ({_PAIRED_PREDICTIONS}) s GROUP BY s.label_v1, s.label_v2
"""

NEUTRAL_THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, count(*) AS n_labelled,
       count(*) FILTER (confidence >= threshold_pct / 100) AS n_decided,
       count(*) FILTER (confidence >= threshold_pct / 100 AND (sentiment_score > 0) = is_positive)
           AS n_correct,
       n_correct / nullif(n_decided, 0) AS accuracy
FROM (SELECT *, unnest(range(50, 100, 5))::INT AS threshold_pct FROM ({SENTIMENT_FROM_LOGITS}))
JOIN comment_labels USING (rpid)
WHERE is_positive IS NOT NULL
GROUP BY model_name, threshold_pct
"""
