"""Queries that audit the raw tables before a load."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import audits
from undertone.operators.summaries import union_all
from undertone.sources.raw import RawTables

_RAW_KEYS = {
    "raw_videos": ["bvid"],
    "raw_comments": ["rpid"],
    "model_outputs": ["rpid", "model_name"],
    "done_log": ["bvid"],
}
_PERSONAL_IDS = {
    "user": ("raw_comments", "uid"),
    "comment": ("raw_comments", "rpid"),
    "owner": ("raw_videos", "uploader.mid"),
}


def comment_cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw comment rows by cleaning outcome: kept, or the reason they were dropped."""
    return audits.count_cleaning_outcomes(
        RawTables(spark, data_dir).read("raw_comments")
    )


def repeat_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose duplicate comments are removed by the spam rule."""
    return audits.find_repeat_posters(RawTables(spark, data_dir).read("raw_comments"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null keys in each input table."""
    raw = RawTables(spark, data_dir)
    return union_all(
        audits.audit_keys(table, raw.read(table), key_columns)
        for table, key_columns in _RAW_KEYS.items()
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw rows against the serving schema's NOT NULL, length, primary key and foreign key constraints."""
    raw = RawTables(spark, data_dir)
    return audits.constraint_report(raw.read("raw_videos"), raw.read("raw_comments"))


def case_twin_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video ids that would collide in a case-insensitive database, causing data loss."""
    return audits.find_case_collisions(RawTables(spark, data_dir).read("raw_videos"))


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among the short pseudonyms exported for user, comment and owner ids."""
    raw = RawTables(spark, data_dir)
    return union_all(
        audits.pseudonym_collisions(kind, raw.read(table), column)
        for kind, (table, column) in _PERSONAL_IDS.items()
    )
