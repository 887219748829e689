"""DuckDB SQL equivalents of the category queries."""

from undertone.queries.cleaning_sql import CLEAN_VIDEOS
from undertone.queries.crawl_sql import JSON_OBJECT, json_integer, json_text


def with_category_names(subquery: str) -> str:
    return f"""
    SELECT v.*,
           CASE WHEN m.tid IS NOT NULL THEN 'exact' WHEN by_rule IS NOT NULL THEN 'range'
                WHEN tname <> '' THEN 'tname' ELSE 'none' END AS matched_by,
           coalesce(m.main_name, by_rule, nullif(tname, ''), '未分类') AS main_name,
           CASE matched_by WHEN 'exact' THEN m.sub_name
                           WHEN 'range' THEN '未知子分区(tid=' || v.tid || ')'
                           ELSE coalesce(tname, '') END AS sub_name
    FROM (SELECT *, (SELECT arg_min(main_name, rule_id) FROM category_ranges
                     WHERE tid_from <= tid AND tid < tid_to) AS by_rule
          FROM ({subquery})) v
    LEFT JOIN category_map m ON m.tid = v.tid
    """


LOOKUP_CATEGORIES = f"""
SELECT bvid, tid, matched_by, main_name, sub_name FROM ({with_category_names(CLEAN_VIDEOS)})
"""

_VIDEO_FILES = f"""
SELECT file_id, doc, {json_text("doc", "bvid")} AS bvid, {json_integer("doc", "tid")} AS tid,
       {json_text("doc", "category")} AS category, {json_text("doc", "tname")} AS tname
FROM (SELECT file_id, {JSON_OBJECT} AS doc FROM landing_files WHERE folder = 'videos')
"""

REPAIR_CATEGORY_FILES = f"""
SELECT file_id,
       CASE WHEN doc IS NULL THEN 'error' WHEN tid IS NULL THEN 'no_tid'
            WHEN category <> '' THEN 'already_set'
            WHEN matched_by IN ('exact', 'range') THEN 'fixed' ELSE 'unknown_tid' END AS status,
       bvid, tid,
       if(status = 'fixed', main_name, category) AS category,
       if(status = 'fixed', sub_name, tname) AS tname
FROM ({with_category_names(_VIDEO_FILES)})
"""

CATEGORY_REPAIR_REPORT = f"""
WITH repaired AS ({REPAIR_CATEGORY_FILES}),
counts(section, item, n_files) AS (
    SELECT 'status', status, count(file_id)
    FROM (SELECT unnest(['fixed', 'already_set', 'no_tid', 'unknown_tid', 'error']) AS status)
    LEFT JOIN repaired USING (status) GROUP BY status
    UNION ALL
    SELECT 'fixed_category', category, count(*) FROM repaired WHERE status = 'fixed' GROUP BY 2
    UNION ALL
    SELECT status, tid::VARCHAR, count(*) FROM repaired WHERE status = 'unknown_tid' GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY section ORDER BY n_files DESC, item) AS place FROM counts
"""
