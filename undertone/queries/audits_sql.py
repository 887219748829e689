"""DuckDB SQL equivalents of the audit queries."""

from undertone.queries.cleaning_sql import CLEAN_COMMENTS, FIRST_FETCHES, clean_text

COMMENT_CLEANING_YIELD = f"""
WITH judged AS (
    SELECT arrival_id, {clean_text("message")} AS cleaned,
           CASE WHEN row_number() OVER (PARTITION BY arrival_id) > 1 THEN 'repeated_row'
                WHEN rpid IS NULL THEN 'no_rpid'
                WHEN cleaned IS NULL THEN 'empty'
                WHEN length(cleaned) < 3 THEN 'too_short'
                WHEN length(cleaned) > 500 THEN 'too_long'
                WHEN arrival_id NOT IN (SELECT arrival_id FROM ({FIRST_FETCHES}))
                    THEN 'repeated_rpid'
                WHEN rpid NOT IN (SELECT rpid FROM ({CLEAN_COMMENTS})) THEN 'repeated_text'
                ELSE 'kept' END AS reason
    FROM raw_comments)
SELECT reason, count(arrival_id) AS n_rows,
       n_rows / (SELECT nullif(count(*), 0) FROM raw_comments) AS row_share
FROM (SELECT unnest(['repeated_row', 'no_rpid', 'empty', 'too_short', 'too_long',
                     'repeated_rpid', 'repeated_text', 'kept']) AS reason)
LEFT JOIN judged USING (reason)
GROUP BY reason
"""

REPEAT_POSTERS = f"""
SELECT uid, sum(n)::BIGINT AS n_comments, sum(n - 1)::BIGINT AS n_removed,
       count(DISTINCT bvid) FILTER (n > 1) AS n_videos, max(n) AS largest_group
FROM (SELECT uid, bvid, count(*) AS n FROM ({FIRST_FETCHES}) GROUP BY uid, bvid, message)
WHERE uid IS NOT NULL
GROUP BY uid HAVING max(n) > 1
"""

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(id) AS n_null_keys,
           count(DISTINCT id) AS n_keys, count(DISTINCT id) FILTER (n > 1) AS n_repeated_keys,
           n_rows - n_null_keys - n_keys AS n_surplus
    FROM (SELECT {key} AS id, count(*) OVER (PARTITION BY {key}) AS n FROM {table})
    """
    for table, key in (
        ("raw_videos", "bvid"),
        ("raw_comments", "rpid"),
        ("model_outputs", "rpid || ' ' || model_name"),
        ("done_log", "bvid"),
    )
)

CONSTRAINT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS n_checked, count(*) FILTER (broken) AS n_violations
    FROM (SELECT {violation_expr} AS broken FROM raw_{rule.split("_")[0]}s checked)
    """
    for rule, violation_expr in {
        "video_bvid_null": "bvid IS NULL",
        "video_aid_null": "aid IS NULL",
        "video_category_null": "category IS NULL",
        "video_title_null": "title IS NULL",
        "video_category_long": "length(category) > 20",
        "video_title_long": "length(title) > 255",
        "video_owner_long": "length(uploader.uname) > 100",
        "video_key_repeated": "bvid IS NOT NULL AND row_number() OVER (PARTITION BY bvid) > 1",
        "comment_rpid_null": "rpid IS NULL",
        "comment_message_null": "message IS NULL",
        "comment_uname_long": "length(uname) > 100",
        "comment_key_repeated": "rpid IS NOT NULL AND row_number() OVER (PARTITION BY rpid) > 1",
        "comment_without_video": "NOT EXISTS (FROM raw_videos v WHERE v.bvid = checked.bvid)",
    }.items()
)

CASE_TWIN_KEYS = """
SELECT bvid, folded, count(*) OVER (PARTITION BY folded) AS n_twins, n_rows
FROM (SELECT bvid, count(*) AS n_rows,
             translate(bvid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM raw_videos WHERE bvid IS NOT NULL GROUP BY bvid)
QUALIFY n_twins > 1
"""

PSEUDONYM_COLLISIONS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS id_kind, count(*) AS n_ids, count(DISTINCT digest) AS n_pseudonyms,
           count(*) FILTER (n > 1) AS n_colliding_ids
    FROM (SELECT sha256(id::VARCHAR)[:8] AS digest, count(*) OVER (PARTITION BY digest) AS n
          FROM (SELECT DISTINCT {column} AS id FROM {table}) WHERE id IS NOT NULL)
    """
    for kind, table, column in (
        ("user", "raw_comments", "uid"),
        ("comment", "raw_comments", "rpid"),
        ("owner", "raw_videos", "uploader.mid"),
    )
)
