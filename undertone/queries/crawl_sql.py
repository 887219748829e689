"""DuckDB SQL equivalents of the crawl queries."""

JSON_OBJECT = (
    "CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END"
)


def json_text(json_column: str, path: str) -> str:
    json_args = f"{json_column}, '$.{path}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"


def json_integer(json_column: str, path: str, sql_type: str = "BIGINT") -> str:
    json_args = f"{json_column}, '$.{path}'"
    cast_expr = f"try_cast(json_extract_string({json_args}) AS {sql_type})"
    return f"CASE WHEN json_type({json_args}) IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def explode_json_array(source_sql: str, path: str) -> str:
    """Build SQL that explodes a JSON array in ``doc`` into ``element`` and its 1-based index, ``slot``."""
    return f"""
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS slot
    FROM (SELECT *, json_extract(doc, '$.{path}[*]') AS elements FROM ({source_sql}))
    """


PARSED_RESPONSES = f"""
SELECT *, {json_integer("doc", "code")} AS code
FROM (SELECT *, {JSON_OBJECT} AS doc FROM api_responses WHERE http_status = 200)
"""

_PRIORITIES = """
(VALUES ('weekly', 1), ('precious', 2), ('popular', 3), ('ranking', 4)) kinds(endpoint, priority)
"""

LISTINGS = f"""
SELECT * FROM (
    SELECT {json_text("element", "bvid")} AS bvid, {json_integer("element", "aid")} AS aid,
           if(endpoint = 'precious' OR page_no IS NULL, endpoint, endpoint || '#' || page_no)
               AS source_tag,
           endpoint, priority, page_no, call_id, slot
    FROM ({explode_json_array(PARSED_RESPONSES, "data.list")}) JOIN {_PRIORITIES} USING (endpoint)
    WHERE code = 0)
WHERE bvid IS NOT NULL AND aid IS NOT NULL
"""

MERGE_SOURCE_LISTS = f"""
SELECT bvid, aid, source_tag, count(*) OVER (PARTITION BY bvid) AS n_listings
FROM ({LISTINGS})
QUALIFY row_number() OVER (
    PARTITION BY bvid
    ORDER BY priority, if(endpoint = 'weekly', page_no, NULL) DESC NULLS LAST,
             if(endpoint = 'popular', page_no, NULL) NULLS LAST, call_id, slot) = 1
"""

SOURCE_CONTRIBUTION = f"""
WITH listed AS (SELECT *, min(priority) OVER (PARTITION BY bvid) AS earliest FROM ({LISTINGS}))
SELECT endpoint, priority, count(bvid) AS n_listings, count(DISTINCT bvid) AS n_videos,
       count(DISTINCT bvid) FILTER (earliest = priority) AS n_new,
       (sum(n_new) OVER (ORDER BY priority))::BIGINT AS n_cumulative
FROM {_PRIORITIES} LEFT JOIN listed USING (endpoint, priority)
GROUP BY endpoint, priority
"""

_VALID_REPLY_PAGES = f"""
WITH pages AS (
    SELECT * FROM ({PARSED_RESPONSES})
    WHERE endpoint = 'reply' AND code = 0 AND bvid IS NOT NULL AND page_no BETWEEN 1 AND 50
    QUALIFY call_id = min(call_id) OVER (PARTITION BY bvid, page_no))
SELECT * FROM pages
WHERE json_array_length(doc, '$.data.replies') > 0
QUALIFY page_no = count(*) OVER (PARTITION BY bvid ORDER BY page_no)
"""

FLATTEN_REPLY_PAGES = f"""
SELECT * FROM (
    SELECT bvid, page_no, slot::INT AS slot,
           {json_integer("element", "rpid")} AS rpid,
           {json_integer("element", "mid")} AS uid,
           {json_text("element", "member.uname")} AS uname,
           {json_integer("element", "member.level_info.current_level", "INT")} AS user_level,
           {json_integer("element", "ctime")} AS ctime,
           {json_integer("element", "like")} AS like_count,
           coalesce({json_integer("element", "rcount")}, 0) AS reply_count,
           {json_text("element", "content.message")} AS message
    FROM ({explode_json_array(_VALID_REPLY_PAGES, "data.replies")}))
WHERE COLUMNS(*) IS NOT NULL
"""

LAND_CRAWLED_VIDEOS = f"""
WITH details AS (
    SELECT bvid, doc FROM ({PARSED_RESPONSES})
    WHERE endpoint = 'view' AND code = 0
    QUALIFY call_id = min(call_id) OVER (PARTITION BY bvid) AND len(json_keys(doc, '$.data')) > 0),
replies AS (SELECT bvid, count(*) AS n FROM ({FLATTEN_REPLY_PAGES}) GROUP BY bvid)
SELECT bvid, aid, source_tag, if(doc IS NULL, 'failed', 'landed') AS status,
       if(doc IS NULL, NULL, coalesce({json_text("doc", "data.tname")}, '未分类')) AS category,
       {json_text("doc", "data.title")} AS title,
       {json_integer("doc", "data.stat.view")} AS view_count,
       if(doc IS NULL, NULL, coalesce(n, 0)) AS n_comments
FROM ({MERGE_SOURCE_LISTS}) LEFT JOIN details USING (bvid) LEFT JOIN replies USING (bvid)
WHERE bvid NOT IN (SELECT bvid FROM done_log)
"""

NEST_COMMENTS_BY_VIDEO = """
WITH numbered AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY bvid ORDER BY arrival_id) / 1000)::INT AS doc_no
    FROM (SELECT DISTINCT * FROM raw_comments))
SELECT bvid, doc_no, min(aid) AS aid, count(*) AS n_comments,
       coalesce(string_agg(rpid::VARCHAR, ',' ORDER BY arrival_id), '') AS rpids,
       coalesce(sum(length(message)), 0)::BIGINT AS n_chars
FROM numbered GROUP BY bvid, doc_no
"""

DELETED_VIDEOS = f"""
SELECT bvid FROM ({PARSED_RESPONSES})
WHERE endpoint = 'view' AND code IN (0, -404) AND bvid IS NOT NULL
GROUP BY bvid HAVING arg_max(code, call_id) = -404
"""

CRAWL_CALL_OUTCOMES = f"""
SELECT timezone('Asia/Shanghai', called_at)::DATE AS local_day, endpoint,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 412 THEN 'throttled'
            WHEN http_status <> 200 THEN 'http_error' WHEN code = 0 THEN 'success'
            WHEN code = -404 THEN 'taken_down' WHEN code <> 0 THEN 'refused'
            ELSE 'unreadable' END AS outcome,
       count(*) AS n_calls, count(*) / sum(count(*)) OVER (PARTITION BY local_day, endpoint) AS share
FROM api_responses LEFT JOIN (SELECT call_id, code FROM ({PARSED_RESPONSES})) USING (call_id)
GROUP BY local_day, endpoint, outcome
"""
