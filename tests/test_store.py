"""Test store commits and reader validation."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.faults import crash_after_writing
from undertone.sources import store as store_module
from undertone.sources.raw import RawTables, SchemaMismatch
from undertone.sources.scratch import CHECKPOINT_SETTING, scratch_folder
from undertone.sources.store import Store


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, version int", list(rows))


def test_table_can_be_overwritten_from_itself(spark, store, store_dir, pairs):
    original_df = store.replace("t", pairs(("a", 1), ("b", 2)))
    store.replace("t", store.read("t").filter("key = 'b'"))
    assert collect_sorted_rows(Store(spark, store_dir).read("t")) == [("b", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 2)]


def test_failed_transaction_rolls_back_all_tables(spark, store, store_dir, pairs):
    store.replace("first", pairs(("a", 1)))
    with crash_after_writing("second"), store.transaction():
        store.append("first", pairs(("b", 2)))
        store.set_note("progress", 1)
        store.append("second", pairs(("c", 3)))
    for reader in (store, Store(spark, store_dir)):
        assert (reader.tables(), reader.note("progress")) == (["first"], None)
        assert collect_sorted_rows(reader.read("first")) == [("a", 1)]


def test_replaced_and_uncommitted_directories_are_listed_but_not_deleted(store, pairs):
    store.replace("t", pairs(("a", 1)))
    store.replace("t", pairs(("a", 2)))
    with crash_after_writing("t"):
        store.append("t", pairs(("a", 3)))
    unused_paths = store.unused_paths()
    assert len(unused_paths) == 2 and all(map(os.path.isdir, unused_paths))
    assert not set(unused_paths) & set(store.paths("t"))


def test_concurrent_writer_fails_without_overwriting_commit(
    spark, store, store_dir, pairs
):
    concurrent_store = Store(spark, store_dir)
    store.replace("t", pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        concurrent_store.replace("t", pairs(("b", 1)))
    assert collect_sorted_rows(Store(spark, store_dir).read("t")) == [("a", 1)]


def test_upsert_keeps_latest_version_across_compactions(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_BETWEEN_COMPACTIONS", 2)
    for rows in ([("a", 5), ("b", 1)], [("a", 3)], [("b", 2)], [("a", 4), ("c", 1)]):
        store.upsert("t", pairs(*rows), ["key"], "version")
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("b", 2), ("c", 1)]
    assert len(store.paths("t")) == 2


def test_apply_once_is_idempotent_per_batch_number(store, pairs):
    applied = [
        store.apply_once("s", batch_no, lambda: store.append("t", pairs(("a", 1))))
        for batch_no in (1, 3, 1, 2, 2)
    ]
    assert applied == [True, True, False, True, False]
    assert store.read("t").count() == 3 and store.note("s") == [[1, 3]]


def test_release_deletes_only_replaced_directories_from_current_run(
    spark, store, store_dir, pairs
):
    store.replace("t", pairs(("earlier run", 1)))
    reopened_store = Store(spark, store_dir)
    reopened_store.replace("t", pairs(("replaced", 2)))
    reopened_store.replace("t", pairs(("current", 3)))
    reopened_store.release("t")
    assert collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/tables/t/*"), "key"
    ) == [("current",), ("earlier run",)]


def test_merging_small_directories_bounds_commit_size(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for version in range(4):
        store.append("t", pairs(("a", version)))
        store.merge_small_folders()
    assert len(store.paths("t")) == 2 and collect_sorted_rows(
        store.read("t"), "version"
    ) == [(0,), (1,), (2,), (3,)]


def test_append_rejects_schema_mismatch(spark, store, pairs):
    store.create("t", pairs().schema)
    assert store.read("t").isEmpty()
    with pytest.raises(SchemaMismatch, match="version should be int but is string"):
        store.append("t", make_df(spark, "key string, version string", [("a", "1")]))


def test_rejects_path_traversal_in_table_name(store, pairs):
    with pytest.raises(ValueError, match="name of a table"):
        store.replace("../outside", pairs())


def test_rejects_raw_table_with_missing_column(spark, sample_dir, tmp_path):
    videos_df = RawTables(spark, sample_dir).read_checked("raw_videos")
    without_views_df = videos_df.withColumn(
        "stat", videos_df["stat"].dropFields("view_count")
    )
    without_views_df.write.parquet(str(tmp_path / "raw_videos.parquet"))
    with pytest.raises(
        SchemaMismatch, match="stat.view_count should be bigint but is absent"
    ):
        RawTables(spark, str(tmp_path)).read_checked("raw_videos")


def test_scratch_directories_are_unique_and_under_checkpoint_directory(spark):
    first_dir = scratch_folder(spark)
    second_dir = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and Path(first_dir).parent == Path(
        second_dir
    ).parent == Path(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
