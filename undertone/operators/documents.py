"""Parse, flatten, repair and build the crawler's JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from undertone.functions.json_values import (
    conform_to_schema,
    is_json_object,
    set_json_fields,
    parse_variant_struct,
)
from undertone.functions.text import prevent_filter_pushdown
from undertone.functions.times import epoch_to_timestamp
from undertone.operators import cleaning
from undertone.operators.numbering import number_rows
from undertone.operators.selection import first_per_key
from undertone.operators.taxonomy import Taxonomy
from undertone.schemas import ENGAGEMENTS, VIDEO, VIDEO_DOCUMENT
from undertone.sources.scratch import materialize

COMMENTS_PER_DOCUMENT = 1000
REPAIR_STATUSES = ("fixed", "already_set", "no_tid", "unknown_tid", "error")

# Converts a flat comment row to an element of a document's comments array.
COMMENT_ELEMENT = """struct(rpid, uid, uname, user_level AS level, ctime, like_count AS `like`,
                            reply_count AS rcount, message)"""


def parse_bodies(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``is_readable`` (whether ``body`` is a single valid JSON object) and ``doc``, parsed with ``schema``.

    All fields of a malformed body are null. For duplicate keys, the last value is used.
    """
    return (
        df.withColumn("is_readable", prevent_filter_pushdown(is_json_object("body")))
        .withColumn(
            "doc",
            prevent_filter_pushdown(
                F.when(F.col("is_readable"), parse_variant_struct("body", schema))
            ),
        )
        .withColumn("doc", conform_to_schema("doc", schema))
    )


def clean_video_documents(parsed: DataFrame) -> DataFrame:
    """Return cleaned videos from parsed video files, each with its source ``file_id``."""
    flattened = (
        parsed.selectExpr("file_id", "file_name", "doc.*")
        .selectExpr(
            "*",
            "`desc` AS description",
            "owner.mid AS owner_uid",
            "owner.name AS owner_name",
            *(f"stat.`{name}` AS {name}_count" for name in ENGAGEMENTS),
        )
        .withColumn("pubdate", epoch_to_timestamp("pubdate"))
    )
    latest_valid = cleaning.get_latest_valid_videos(
        flattened, newest_by=["file_id", "file_name"]
    )
    return latest_valid.selectExpr(*VIDEO.names, "file_id")


def clean_comment_documents(parsed: DataFrame) -> DataFrame:
    """Return cleaned comments from parsed comment files."""
    flattened = (
        parsed.filter("doc.bvid IS NOT NULL")
        .selectExpr(
            "file_id", "file_name", "doc.bvid", "doc.aid", "posexplode(doc.comments)"
        )
        .selectExpr("* EXCEPT (col)", "col.*")
        .withColumnsRenamed(
            {"level": "user_level", "like": "like_count", "rcount": "reply_count"}
        )
    )
    return cleaning.clean_comments(
        flattened, arrival=["file_id", "file_name", "pos", "bvid"]
    )


def repair_video_files(files: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Backfill empty categories in each video file's ``body`` and record the outcome.

    Adds ``status`` and the document's ``bvid``, ``tid``, ``category`` and ``tname`` after the
    repair. Bodies that aren't repaired are preserved byte for byte.
    """
    parsed = parse_bodies(files, VIDEO_DOCUMENT).selectExpr(
        *files.columns,
        "is_readable",
        "doc.bvid",
        "doc.tid",
        "doc.category",
        "doc.tname",
    )
    fixed_body = set_json_fields(
        F.expr("if(status = 'fixed', body, NULL)"), "category", "tname"
    )
    column_updates = {
        "status": F.expr("if(is_readable, status, 'error')"),
        "body": F.coalesce(fixed_body, "body"),
    }
    # Taxonomy.repair scans its input twice; materialize it so the files are read and parsed only once.
    return (
        taxonomy.repair(materialize(parsed))
        .withColumns(column_updates)
        .drop("is_readable")
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Count files per status, per backfilled category and per ``tid`` missing from the taxonomy."""
    unpivoted = repaired.selectExpr(
        """stack(3, 'status', status,
                    'fixed_category', if(status = 'fixed', category, NULL),
                    'unknown_tid', if(status = 'unknown_tid', string(tid), NULL)) AS (section, item)""",
        "1 AS n_files",
    ).filter("item IS NOT NULL")
    all_statuses = repaired.sparkSession.sql(
        "SELECT 'status', explode(:statuses), 0",
        args={"statuses": list(REPAIR_STATUSES)},
    )
    counts = (
        unpivoted.union(all_statuses)
        .groupBy("section", "item")
        .agg(F.expr("sum(n_files) AS n_files"))
    )
    ranked = number_rows(counts, ["section"], [F.desc("n_files"), "item"])
    return ranked.selectExpr(*counts.columns, "row_index AS place")


def nest_comments(
    comments: DataFrame, comments_per_document: int = COMMENTS_PER_DOCUMENT
) -> DataFrame:
    """Group each video's fetched comments into numbered documents, in arrival order.

    Group size is capped at ``comments_per_document``, however many comments a video has.
    """
    deduplicated = first_per_key(comments, ["arrival_id"], ["fetched_at"])
    comment_structs = deduplicated.selectExpr(
        "arrival_id", "aid", f"{COMMENT_ELEMENT} AS comment"
    )
    # Sort and checkpoint only the ids; the messages are joined back on arrival_id.
    numbered = number_rows(
        comments.select("bvid", "arrival_id").distinct(), ["bvid"], ["arrival_id"]
    )
    document_assignments = numbered.selectExpr(
        "arrival_id",
        "bvid",
        f"int((row_index - 1) DIV {comments_per_document:d} + 1) AS doc_no",
    )
    return (
        comment_structs.join(document_assignments, "arrival_id")
        .groupBy("bvid", "doc_no")
        .agg(
            F.expr("min(aid) AS aid"),
            F.expr(
                "sort_array(collect_list(struct(arrival_id, comment))).comment AS comments"
            ),
        )
    )


def describe_comment_documents(documents: DataFrame) -> DataFrame:
    """Return each document's comment count, comment ids and total message length."""
    return documents.selectExpr(
        "bvid",
        "doc_no",
        "aid",
        "bigint(size(comments)) AS n_comments",
        "array_join(comments.rpid, ',') AS rpids",
        "aggregate(comments.message, 0L, (n, text) -> n + coalesce(length(text), 0)) AS n_chars",
    )
