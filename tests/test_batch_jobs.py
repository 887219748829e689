"""Tests for crash recovery and idempotency of the batch jobs that write tables."""

import inspect
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FIRST,
    NEW,
    SECOND,
    comment,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    small_site,
    video,
    write_raw_tables,
)
from tests.compare import assert_same_rows
from tests.faults import crash_after_writing, watching_writes
from undertone import tables
from undertone.plans import analysis, incremental, ondemand, rebuild, serving
from undertone.queries.layers import Layers
from undertone.sources import scratch
from undertone.sources.store import Store

ANALYZED_TABLE = tables.analyzed_comments("v2")


@pytest.fixture
def layers(spark, small_site_dir):
    return Layers(spark, small_site_dir)


def read_serving_rows(store):
    return {
        table: collect_sorted_rows(store.read(table)) for table in tables.SERVING_KEYS
    }


def test_analysis_resumes_after_last_committed_chunk(spark, store_dir, awkward_dir):
    layers = Layers(spark, awkward_dir)
    chunk_size = layers.comments().count() // 4 + 1

    def analyze():
        inputs = layers.comments(), layers.read("model_outputs")
        return analysis.analyze_from_outputs(
            Store(spark, store_dir), *inputs, chunk_size=chunk_size
        )

    with crash_after_writing(ANALYZED_TABLE, nth=3):
        analyze()
    with watching_writes() as written_tables:
        assert_same_rows(analyze(), layers.analyzed())
    assert written_tables == [ANALYZED_TABLE] * 2
    assert_same_rows(analyze(), layers.analyzed())


def test_analysis_adds_new_comments_and_relabels_on_threshold_change(store, layers):
    def compute_labels(comments_df, threshold):
        outputs_df = layers.read("model_outputs")
        analyzed_df = analysis.analyze_from_outputs(
            store, comments_df, outputs_df, "v2", threshold
        )
        return dict(collect_sorted_rows(analyzed_df, "rpid", "sentiment_label"))

    two_comments_df = layers.comments().filter("rpid <= 2")
    assert compute_labels(two_comments_df.filter("rpid = 1"), 0.65) == {1: "positive"}
    assert compute_labels(two_comments_df, 0.65) == {1: "positive", 2: "negative"}
    assert compute_labels(two_comments_df.limit(0), 0.999) == {
        1: "neutral",
        2: "neutral",
    }


def test_resumed_rebuild_skips_completed_stages(spark, store_dir, layers):
    with crash_after_writing(tables.VIDEO_SCORES):
        rebuild.rebuild_all_layers(Store(spark, store_dir), layers)
    store = Store(spark, store_dir)
    assert tables.SCORED_VIDEOS in store and tables.VIDEOS not in store
    with watching_writes() as written_tables:
        rebuild.rebuild_all_layers(store, layers)
    assert written_tables == list(tables.SERVING_KEYS)

    resumed_dfs = {
        table: store.read(table).drop("updated_at") for table in tables.SERVING_KEYS
    }
    with watching_writes() as written_tables:
        rebuild.rebuild_all_layers(store, layers)
    assert written_tables[0] == tables.CLEANED_VIDEOS
    for table, resumed_df in resumed_dfs.items():
        assert_same_rows(store.read(table), resumed_df)


def test_constraint_violation_leaves_existing_tables_unchanged(store_dir, layers):
    store = layers.serving_store(store_dir)
    before = read_serving_rows(store)
    videos_df, scores_df, comments_df = map(store.read, tables.SERVING_KEYS)
    with pytest.raises(serving.ConstraintViolation) as exc_info:
        serving.load_serving_tables(
            store,
            videos_df.filter(f"bvid = '{FIRST}'"),
            scores_df,
            comments_df.union(comments_df.filter("rpid = 1").replace("讲得真好", None)),
        )
    assert str(exc_info.value).split("; ") == [
        "1 rows of video_scores have no video",
        "1 rows of comments repeat a key",
        "1 rows of comments lack a required value",
    ]
    assert read_serving_rows(store) == before


def test_load_writes_comment_text_once(store_dir, layers, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _: tempfile.mkdtemp(dir=tmp_path)
    )
    store = layers.serving_store(store_dir)
    message_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "message" in pq.read_schema(path).names
    ]
    assert (
        sum(pq.read_metadata(path).num_rows for path in message_files)
        == store.read(tables.COMMENTS).count()
        == 3
    )


@pytest.mark.parametrize(
    ("emptied", "expected"),
    [
        ("done_log", (4, 1, 3)),
        ("raw_videos", (4, 4, 0)),
        ("raw_comments", (0, 0, 0)),
        ("model_outputs", (0, 0, 0)),
    ],
)
def test_load_counts_orphaned_comments(spark, store, tmp_path, emptied, expected):
    data_dir = write_raw_tables(tmp_path / "site", **small_site() | {emptied: []})
    counts = Layers(spark, data_dir).load_into(store)[tables.COMMENTS]
    assert (
        counts["rows_offered"],
        counts["rows_rejected"],
        counts["rows_written"],
    ) == expected


def test_on_demand_analysis_updates_serving_tables_atomically(spark, store_dir, layers):
    store = layers.serving_store(store_dir)
    before = read_serving_rows(store)

    def process_requests():
        responses_df = ondemand.analyze_on_demand(
            store, layers.read("analyze_requests"), layers.fetched()
        )
        return dict(collect_sorted_rows(responses_df, "bvid", "status"))

    with crash_after_writing(tables.COMMENTS):
        process_requests()
    assert read_serving_rows(Store(spark, store_dir)) == before

    assert process_requests() == {FIRST: "cached", NEW: "new"}
    after = read_serving_rows(store)
    inserted_keys = {
        table: [row[0] for row in after[table] if row not in before[table]]
        for table in after
    }
    assert inserted_keys == {
        tables.VIDEOS: [NEW],
        tables.VIDEO_SCORES: [NEW],
        tables.COMMENTS: [4],
    }
    assert all(len(after[table]) == len(before[table]) + 1 for table in after)

    assert process_requests() == {FIRST: "cached", NEW: "cached"}
    assert read_serving_rows(store) == after

    assert collect_sorted_rows(serving.rerank_all(store).filter("changed"), "bvid") == [
        (SECOND,)
    ]
    reranked = read_serving_rows(store)
    assert serving.rerank_all(store).filter("changed").isEmpty()
    assert read_serving_rows(store) == reranked


def test_video_delete_cascades_to_scores_and_comments(spark, store_dir, layers):
    store = layers.serving_store(store_dir)
    expected = {
        table: [r for r in rows if SECOND in r]
        for table, rows in read_serving_rows(store).items()
    }
    delete_keys_df = make_df(spark, "bvid string", [(FIRST,), (SECOND.upper(),)])
    assert collect_sorted_rows(
        serving.delete_videos(store, delete_keys_df), "rows_deleted"
    ) == [(1,), (1,), (2,)]
    with watching_writes() as written_tables:
        assert (
            collect_sorted_rows(
                serving.delete_videos(store, delete_keys_df), "rows_deleted"
            )
            == [(0,)] * 3
        )
    assert not written_tables
    assert read_serving_rows(store) == expected


def test_fetched_comments_are_insert_only(spark, store):
    # Synthetic comments.
    first_batch = [
        comment(5, "v", 1, "as first seen"),
        comment(6, "v", 1, "edited"),
        comment(7, "v", None, "?"),
    ]
    second_batch = [comment(1, "v", 1, "came late"), comment(8, "v", 2, "another")]
    batches = [
        make_raw_df(spark, "raw_comments", rows)
        for rows in (first_batch, second_batch, second_batch)
    ]
    insert_counts = [
        incremental.add_fetched_comments(store, batch_df, n)
        for n, batch_df in enumerate(batches)
    ]
    assert insert_counts == [1, 1, 0]
    stored_df = store.read(tables.FETCHED_COMMENTS)
    assert collect_sorted_rows(stored_df, "rpid", "message") == [
        (1, "as first seen"),
        (2, "another"),
    ]


def test_recrawl_upserts_videos_even_with_lower_fetch_id(spark, store):
    initial_df = make_raw_df(
        spark, "raw_videos", [video(5, "a", 50), video(6, "b", 60)]
    )
    recrawl_df = make_raw_df(spark, "raw_videos", [video(1, "a", 7), video(9, "b", 0)])
    merged = [
        incremental.merge_recrawl(store, *batch)
        for batch in ((initial_df, 1), (recrawl_df, 2), (recrawl_df, 2))
    ]
    assert merged == [True, True, False]
    assert collect_sorted_rows(
        store.read(tables.CRAWLED_VIDEOS), "bvid", "view_count"
    ) == [("a", 7), ("b", 60)]


def test_incremental_quality_refresh_matches_full_recompute(spark, store, data_dir):
    layers = Layers(spark, data_dir)
    for batch_no in (0, 2, 2, 1):
        batch_df = layers.read("model_outputs").filter(f"pmod(rpid, 3) = {batch_no}")
        incremental.refresh_quality(store, batch_df, batch_no)
    assert_same_rows(store.read(tables.VIDEO_QUALITY), layers.quality())
