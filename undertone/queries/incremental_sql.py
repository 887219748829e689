"""DuckDB SQL equivalents of the incremental queries."""

from undertone.queries.cleaning_sql import VALID_RECORDS
from undertone.queries.scoring_sql import COMMENT_QUALITY, quality_sql
from undertone.queries.sentiment_sql import CURRENT_SENTIMENT
from undertone.queries.serving_sql import REBUILD_ALL_LAYERS

_CUTOFF = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
_SECOND_CUTOFF = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"

INSERT_IGNORE_COMMENTS = f"""
SELECT rpid, if(fetched_at < {_CUTOFF}, 1, 2) AS batch_no, arrival_id, bvid, like_count, message,
       count(*) OVER (PARTITION BY rpid) - 1 AS n_skipped
FROM (SELECT DISTINCT * FROM raw_comments WHERE rpid IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY rpid ORDER BY batch_no, arrival_id) = 1
"""

UPSERT_RECRAWLED_VIDEOS = f"""
WITH sides AS (
    SELECT *, fetched_at >= {_CUTOFF} AS is_incoming FROM ({VALID_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY bvid, is_incoming ORDER BY fetch_id DESC) = 1)
SELECT bvid,
       CASE WHEN count(*) OVER (PARTITION BY bvid) = 2 THEN 'updated'
            WHEN is_incoming THEN 'inserted' ELSE 'kept' END AS outcome,
       fetch_id, title, stat.view_count, stat.like_count,
       lag(stat.view_count) OVER (PARTITION BY bvid ORDER BY is_incoming) AS previous_view_count
FROM sides
QUALIFY is_incoming = max(is_incoming) OVER (PARTITION BY bvid)
"""

_SCORED_BEFORE_CUTOFF = f"""
FROM ({CURRENT_SENTIMENT})
SEMI JOIN (FROM model_outputs WHERE scored_at < {_CUTOFF}) USING (rpid, model_name)
"""

REFRESH_CHANGED_QUALITY = f"""
SELECT bvid, whole.comment_count_used - coalesce(earlier.comment_count_used, 0) AS n_added,
       earlier.quality_q AS previous_q, whole.quality_q, whole.comment_count_used
FROM ({COMMENT_QUALITY}) whole LEFT JOIN ({quality_sql(_SCORED_BEFORE_CUTOFF)}) earlier USING (bvid)
WHERE n_added > 0
"""

_WITHOUT_MIDDLE_BATCH = ", ".join(
    f"{table} AS (FROM {table} WHERE {time_column} < {_CUTOFF} OR {time_column} >= {_SECOND_CUTOFF})"
    for table, time_column in (
        ("raw_videos", "fetched_at"),
        ("raw_comments", "fetched_at"),
        ("model_outputs", "scored_at"),
    )
)

UPDATE_ALL_LAYERS = f"""
SELECT whole.*, earlier.quality_q AS previous_q, earlier.comment_count_used AS previous_count,
       earlier.rank_dynamic AS previous_rank
FROM ({REBUILD_ALL_LAYERS}) whole
LEFT JOIN (WITH {_WITHOUT_MIDDLE_BATCH} {REBUILD_ALL_LAYERS}) earlier USING (bvid)
"""
