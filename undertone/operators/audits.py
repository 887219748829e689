"""Data-quality audits: rows dropped by cleaning, and constraint violations that would break a load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.identifiers import fold_ascii_case, pseudonymize
from undertone.operators import cleaning
from undertone.operators.summaries import summary_rows, union_all

# Predicates matching rows that violate the serving schema's NOT NULL and length constraints.
RAW_VIDEO_VIOLATIONS = {
    "video_bvid_null": "bvid IS NULL",
    "video_aid_null": "aid IS NULL",
    "video_category_null": "category IS NULL",
    "video_title_null": "title IS NULL",
    "video_category_long": "length(category) > 20",
    "video_title_long": "length(title) > 255",
    "video_owner_long": "length(uploader.uname) > 100",
}
RAW_COMMENT_VIOLATIONS = {
    "comment_rpid_null": "rpid IS NULL",
    "comment_message_null": "message IS NULL",
    "comment_uname_long": "length(uname) > 100",
}

_COMMENT_DEFECTS = {
    "no_rpid": "rpid IS NULL",
    "empty": "message IS NULL",
    "too_short": f"length(message) < {cleaning.MIN_MESSAGE_LENGTH}",
    "too_long": f"length(message) > {cleaning.MAX_MESSAGE_LENGTH}",
}


def count_cleaning_outcomes(raw_comments: DataFrame) -> DataFrame:
    """Count the raw comment rows that cleaning keeps, and those it drops for each reason.

    Each of the three deduplication rules is one aggregation that carries the earlier counts
    forward, so messages are read and cleaned only once.
    """
    defect_cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _COMMENT_DEFECTS.items()
    )
    per_arrival = raw_comments.groupBy(
        "arrival_id", "rpid", "uid", "bvid", "message"
    ).count()
    per_comment = (
        cleaning.with_clean_message(per_arrival)
        .selectExpr("*", f"CASE {defect_cases} END AS defect")
        .groupBy("rpid", "defect")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_arrivals"),
            F.expr(
                "min_by(if(defect IS NULL, struct(uid, bvid, message), NULL), arrival_id) AS post"
            ),
        )
    )
    per_post = per_comment.groupBy("defect", "post").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_arrivals) AS n_arrivals"),
        F.expr("count(*) AS n_comments"),
    )
    count_exprs = {
        "repeated_row": "sum(n_rows - n_arrivals)",
        **{
            name: f"sum(n_arrivals) FILTER (WHERE defect = '{name}')"
            for name in _COMMENT_DEFECTS
        },
        "repeated_rpid": "sum(n_arrivals - n_comments) FILTER (WHERE defect IS NULL)",
        "repeated_text": "sum(n_comments - 1) FILTER (WHERE defect IS NULL)",
        "kept": "count_if(defect IS NULL)",
    }
    row_exprs = (
        f"""'{reason}' AS reason, coalesce({count_expr}, 0) AS n_rows,
            coalesce({count_expr}, 0) / sum(n_rows) AS row_share"""
        for reason, count_expr in count_exprs.items()
    )
    return summary_rows(per_post, row_exprs)


def find_repeat_posters(raw_comments: DataFrame) -> DataFrame:
    """Return the users whose comments are dropped as duplicate posts, with duplicate counts for each."""
    comments = cleaning.first_fetches(raw_comments).filter("uid IS NOT NULL")
    per_post = comments.groupBy("uid", "bvid", "message").agg(
        F.expr("count(*) AS copies")
    )
    per_user = per_post.groupBy("uid").agg(
        F.expr("sum(copies) AS n_comments"),
        F.expr("sum(copies - 1) AS n_removed"),
        F.expr("count(DISTINCT if(copies > 1, bvid, NULL)) AS n_videos"),
        F.expr("max(copies) AS largest_group"),
    )
    return per_user.filter("n_removed > 0")


def classify_recrawl_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each video as kept, inserted or updated by a merge, with the previous view count for updates."""
    previous = before.selectExpr(
        "bvid", "batch_no AS earlier_batch", "view_count AS earlier_views"
    )
    return after.join(previous, "bvid", "left").selectExpr(
        "bvid",
        """CASE WHEN earlier_batch IS NULL THEN 'inserted'
                WHEN earlier_batch = batch_no THEN 'kept' ELSE 'updated' END AS outcome""",
        "fetch_id",
        "title",
        "view_count",
        "like_count",
        "if(earlier_batch < batch_no, earlier_views, NULL) AS previous_view_count",
    )


def audit_keys(table_name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row counting a table's null, distinct and duplicate keys."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    per_key = df.groupBy(*key_cols).agg(F.expr("count(*) AS n"))
    counts = per_key.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(n) FILTER (WHERE NOT ({key_not_null})), 0) AS n_null_keys",
        f"count_if({key_not_null}) AS n_keys",
        f"count_if({key_not_null} AND n > 1) AS n_repeated_keys",
        f"coalesce(sum(n - 1) FILTER (WHERE {key_not_null}), 0) AS n_surplus",
    )
    return counts.select(F.lit(table_name).alias("table_name"), "*")


def count_violations(
    df: DataFrame, violations: Mapping[str, str], unique_keys: Mapping[str, str]
) -> DataFrame:
    """Count violations per rule. ``violations`` maps rules to predicates, ``unique_keys`` to key columns."""
    count_exprs = {
        rule: f"count_if({condition})" for rule, condition in violations.items()
    }
    count_exprs |= {
        rule: f"count({key}) - count(DISTINCT {key})"
        for rule, key in unique_keys.items()
    }
    row_exprs = (
        f"'{rule}' AS rule_name, count(*) AS n_checked, {count_expr} AS n_violations"
        for rule, count_expr in count_exprs.items()
    )
    return summary_rows(df, row_exprs)


def count_orphans(rule: str, df: DataFrame, videos: DataFrame) -> DataFrame:
    """Count rows whose ``bvid`` is missing from ``videos``, as one row in the ``count_violations`` schema."""
    combined = df.selectExpr("bvid", "1 AS n", "false AS is_video").union(
        videos.selectExpr("bvid", "0", "true")
    )
    per_video = combined.groupBy("bvid").agg(
        F.expr("sum(n) AS n"), F.expr("bool_or(is_video) AS known")
    )
    return per_video.selectExpr(
        f"'{rule}' AS rule_name",
        "coalesce(sum(n), 0) AS n_checked",
        "coalesce(sum(n) FILTER (WHERE NOT known), 0) AS n_violations",
    )


def constraint_report(raw_videos: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Count the raw rows that violate each constraint of the serving schema."""
    return union_all(
        [
            count_violations(
                raw_videos, RAW_VIDEO_VIOLATIONS, {"video_key_repeated": "bvid"}
            ),
            count_violations(
                raw_comments, RAW_COMMENT_VIOLATIONS, {"comment_key_repeated": "rpid"}
            ),
            count_orphans("comment_without_video", raw_comments, raw_videos),
        ]
    )


def find_case_collisions(videos: DataFrame) -> DataFrame:
    """Return video ids that differ only in case and would collide in a case-insensitive database."""
    ids = (
        videos.filter("bvid IS NOT NULL")
        .groupBy("bvid")
        .agg(F.expr("count(*) AS n_rows"))
    )
    # Window partitions are bounded: ids are distinct, and 12 characters have at most 4096 case variants.
    case_variants = ids.withColumn("folded", fold_ascii_case("bvid")).selectExpr(
        "bvid", "folded", "count(*) OVER (PARTITION BY folded) AS n_twins", "n_rows"
    )
    return case_variants.filter("n_twins > 1")


def pseudonym_collisions(id_kind: str, df: DataFrame, id_col: str) -> DataFrame:
    """Return one row counting a column's distinct ids, distinct pseudonyms and ids with colliding pseudonyms."""
    ids = df.selectExpr(f"{id_col} AS id").filter("id IS NOT NULL").distinct()
    per_pseudonym = ids.groupBy(pseudonymize("id")).agg(F.expr("count(*) AS n"))
    counts = per_pseudonym.selectExpr(
        "coalesce(sum(n), 0) AS n_ids",
        "count(*) AS n_pseudonyms",
        "coalesce(sum(n) FILTER (WHERE n > 1), 0) AS n_colliding_ids",
    )
    return counts.select(F.lit(id_kind).alias("id_kind"), "*")
