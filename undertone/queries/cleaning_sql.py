"""DuckDB SQL equivalents of the cleaning queries."""

_WHITESPACE_CHARS = r"\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}"


def epoch_to_timestamp(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN 0 AND 253402300799 THEN make_timestamp({epoch} * 1000000) END"


def clean_text(text_expr: str) -> str:
    for noise_pattern in (
        rf"^回复[{_WHITESPACE_CHARS}]*@[^{_WHITESPACE_CHARS}:：]+[{_WHITESPACE_CHARS}]*[:：][{_WHITESPACE_CHARS}]*",
        r"\[[^\[\]]{1,15}\]",
        rf"(https?://|www\.)[^{_WHITESPACE_CHARS}]+",
        r"@[\p{L}\p{N}_-]{1,30}",
    ):
        text_expr = f"regexp_replace({text_expr}, '{noise_pattern}', '', 'g')"
    return f"nullif(trim(regexp_replace({text_expr}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' '), '')"


VALID_RECORDS = """
SELECT * FROM raw_videos WHERE bvid IS NOT NULL AND title IS NOT NULL AND stat.view_count > 0
"""

CLEAN_VIDEOS = f"""
SELECT bvid, aid, category, title, description, tname, tid, duration,
       {epoch_to_timestamp("pubdate")} AS pubdate, uploader.mid AS owner_uid, uploader.uname AS owner_name,
       stat.view_count, stat.like_count, stat.coin_count, stat.favorite_count, stat.share_count,
       stat.reply_count, stat.danmaku_count
FROM ({VALID_RECORDS})
QUALIFY row_number() OVER (PARTITION BY bvid ORDER BY fetch_id DESC) = 1
"""

CLEANED_FETCHES = f"""
SELECT * REPLACE ({clean_text("message")} AS message) FROM (SELECT DISTINCT * FROM raw_comments)
"""

CLEAN_COMMENT_TEXT = f"""
SELECT arrival_id, message, length(message)::INT AS n_chars FROM ({CLEANED_FETCHES})
"""

VALID_FETCHES = f"""
SELECT * FROM ({CLEANED_FETCHES}) WHERE rpid IS NOT NULL AND length(message) BETWEEN 3 AND 500
"""

FIRST_FETCHES = f"""
SELECT * FROM ({VALID_FETCHES}) QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY rpid)
"""

CLEAN_COMMENTS = f"""
SELECT rpid, bvid, aid, uid, uname, user_level, {epoch_to_timestamp("ctime")} AS ctime,
       like_count, reply_count, message
FROM ({FIRST_FETCHES})
QUALIFY rpid = min(rpid) OVER (PARTITION BY bvid, uid, message)
"""

CLEAN_COMMENTS_ONLINE = f"""
SELECT arrival_id, rpid, bvid, uid, like_count, message
FROM ({VALID_FETCHES})
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY bvid, message)
"""

REJECTED_VIDEOS = f"""
SELECT DISTINCT fetch_id, bvid,
       CASE WHEN bvid IS NULL THEN 'no_bvid'
            WHEN coalesce(stat.view_count, 0) <= 0 THEN 'no_views'
            WHEN title IS NULL THEN 'no_title' ELSE 'superseded' END AS reason,
       kept_fetch_id
FROM raw_videos
LEFT JOIN (SELECT bvid, max(fetch_id) AS kept_fetch_id FROM ({VALID_RECORDS}) GROUP BY bvid)
    USING (bvid)
WHERE fetch_id IS DISTINCT FROM kept_fetch_id
"""

ORPHAN_COMMENTS = f"""
SELECT rpid, bvid, uid,
       CASE WHEN bvid IN (SELECT bvid FROM raw_videos) THEN 'video_rejected'
            ELSE 'video_missing' END AS reason
FROM ({CLEAN_COMMENTS})
WHERE bvid NOT IN (SELECT bvid FROM ({VALID_RECORDS}))
"""
