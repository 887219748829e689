"""Tests for the JDBC load, using Spark's bundled Derby as an embedded in-memory database."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from undertone import tables
from undertone.plans import serving
from undertone.queries.layers import Layers
from undertone.session import session_settings
from undertone.sources.database import SETTINGS_PREFIX, Database, TableDefinition

# Dummy credentials for testing.
CREDENTIALS = {"user": "tester", "password": "made-up-password"}


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_options = {
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        **CREDENTIALS,
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        return Database.from_settings(spark)


def test_credentials_load_from_settings_and_repr_omits_password(database):
    assert database.credentials == CREDENTIALS
    assert CREDENTIALS["password"] not in repr(database)


def test_serving_table_load_preserves_rows_and_is_idempotent(
    spark, sample_dir, database
):
    store = Layers(spark, sample_dir).serving_store()

    def load_and_verify(**options):
        counts = serving.copy_to_database(store, database, **options)
        for table in tables.SERVING_KEYS:
            assert_same_rows(database.read(table), store.read(table))
        return counts.values()

    assert all(
        counts["rows_written"] == counts["rows_offered"] > 0
        for counts in load_and_verify()
    )
    assert all(
        counts["rows_skipped"] == counts["rows_offered"] for counts in load_and_verify()
    )
    serving.delete_videos(store, store.read(tables.VIDEOS).filter("view_count > 1000"))
    assert all(counts["rows_skipped"] == 0 for counts in load_and_verify(replace=True))


def test_insert_ignore_recovers_from_partial_write(spark, database, monkeypatch):
    df = make_df(
        spark, "bvid string, n int", [("BVa", 1), ("BVa", 1), ("BVA", 2), ("BVb", 3)]
    )
    database.ensure_table(TableDefinition("things", df.schema, "bvid"))

    def write_one_row_and_fail(_, *args):
        monkeypatch.undo()
        df.filter("n = 3").write.jdbc(*args)
        raise PySparkException("failure made by the test")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_one_row_and_fail)
    assert database.insert_ignore("things", df, "bvid", split_by="n") == 3
    assert collect_sorted_rows(database.read("things")) == [
        ("BVA", 2),
        ("BVa", 1),
        ("BVb", 3),
    ]


def test_mysql_uses_indexes_constraints_and_batched_statements():
    ddl = serving.build_schema_ddl(is_mysql=True)
    assert (
        ddl.count("CREATE INDEX"),
        ddl.count("NOT NULL"),
        ddl.count("ON DELETE CASCADE"),
    ) == (9, 8, 2)
    assert ddl.count("bvid VARCHAR(100) COLLATE utf8mb4_bin NOT NULL") == 3
    assert "CREATE INDEX comments_by_like_count ON comments (like_count);" in ddl
    mysql = Database(None, "jdbc:mysql://made.up/db", CREDENTIALS)
    assert mysql.write_properties() == CREDENTIALS | {
        "rewriteBatchedStatements": "true"
    }
