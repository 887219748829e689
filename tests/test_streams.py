"""Test that streaming results match the batch jobs after stops, crashes and restarts."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    MARCH,
    NEW,
    SECOND,
    answer,
    make_arrow_table,
    comment,
    make_request,
    collect_sorted_rows,
    small_site,
    video,
    video_id,
    write_raw_tables,
)
from tests.compare import assert_same_rows
from tests.faults import crash_after_writing, watching_writes
from undertone import tables
from undertone.commands import streams
from undertone.functions.numbers import quantize_score
from undertone.functions.times import DAY, local_day
from undertone.operators import cleaning, crawl, documents, ondemand, scoring, sentiment
from undertone.operators.selection import first_per_key
from undertone.plans.serving import delete_videos
from undertone.queries.layers import Layers
from undertone.schemas import VIDEO_DOCUMENT
from undertone.sources.filesystem import Folder
from undertone.sources.raw import stream_raw
from undertone.sources.store import Store
from undertone.streaming.serving import request_outcomes, serve_when_fetched

ROWS = generate_edge_case_tables()


class ParquetStreamSource:
    """A source directory to which tests write a raw table's Parquet files, one at a time."""

    def __init__(self, parent, table):
        self.table = table
        self.path = str(parent / f"{table}_inbox")
        os.mkdir(self.path)

    def drop(self, rows, age=0):
        file_index = len(os.listdir(self.path))
        pq.write_table(
            make_arrow_table(self.table, rows), f"{self.path}/{file_index}.parquet"
        )
        os.utime(
            f"{self.path}/{file_index}.parquet", (time.time() + file_index - age,) * 2
        )


@pytest.fixture
def layers(spark, awkward_dir):
    return Layers(spark, awkward_dir)


@pytest.fixture
def bumpy_run(spark, store_dir, tmp_path):
    """Stream rows as three files, with a crash during the second micro-batch and a stop after it."""

    def run(command, source_table, rows, target_table, *args):
        source = ParquetStreamSource(tmp_path, source_table)
        chunk_size = len(rows) // 3

        def run_stream():
            command(
                spark, source.path, *args, store_dir, files_per_batch=1
            ).awaitTermination()

        source.drop(rows[:chunk_size])
        source.drop(rows[chunk_size : 2 * chunk_size])
        with crash_after_writing(target_table, nth=2):
            run_stream()
        run_stream()
        source.drop(rows[2 * chunk_size :])
        run_stream()
        with watching_writes() as written_tables:
            run_stream()
        assert not written_tables
        return Store(spark, store_dir).read(target_table)

    return run


def test_each_comment_is_stored_once(bumpy_run, layers):
    rows = sorted(ROWS["raw_comments"], key=lambda row: row["arrival_id"])
    stored_df = bumpy_run(
        streams.stream_clean_comments, "raw_comments", rows, tables.CLEANED_COMMENTS
    )
    first_fetches_df = cleaning.first_fetches(layers.read("raw_comments"))
    assert_same_rows(
        stored_df, cleaning.select_comment_columns(first_fetches_df, "arrival_id")
    )


def test_each_pending_video_is_queued_once(bumpy_run, layers, tmp_path):
    done_log = tmp_path / "done.txt"
    done_log.write_text("\n".join(row["bvid"] for row in ROWS["done_log"]))
    responses = ROWS["api_responses"]
    queue_df = bumpy_run(
        streams.stream_pending_videos,
        "api_responses",
        responses,
        tables.CRAWL_QUEUE,
        str(done_log),
    )
    first_listings_df = first_per_key(
        crawl.extract_listings(layers.read("api_responses")),
        ["bvid"],
        ["call_id", "slot"],
    )
    assert_same_rows(
        first_listings_df.join(layers.read("done_log"), "bvid", "left_anti"), queue_df
    )


def test_streaming_quality_matches_batch(bumpy_run, layers):
    rows = ROWS["model_outputs"]
    stored_df = bumpy_run(
        streams.stream_video_quality, "model_outputs", rows, tables.LIVE_QUALITY
    )
    assert_same_rows(stored_df, layers.quality())


def test_late_model_outputs_are_counted_by_event_date(bumpy_run, layers):
    rows = ROWS["model_outputs"]
    stored_df = bumpy_run(
        streams.stream_daily_labels, "model_outputs", rows, tables.DAILY_LABELS
    )
    sentiment_df = sentiment.sentiment_from_logits(
        layers.read("model_outputs"), "scored_at"
    )
    daily_groups = sentiment_df.groupBy(
        local_day("scored_at").alias("local_day"), "model_name", "sentiment_label"
    )
    assert_same_rows(
        stored_df, daily_groups.count().withColumnRenamed("count", "n_comments")
    )


def test_leaderboard_updates_as_normalization_ranges_change(bumpy_run, layers):
    leaderboard_df = bumpy_run(
        streams.stream_leaderboard, "raw_videos", ROWS["raw_videos"], tables.LEADERBOARD
    )
    sorted_df = scoring.compute_static_scores(layers.videos()).orderBy(
        quantize_score("score_static").desc(), "bvid"
    )
    expected = sorted_df.select("bvid", "score_static").take(20)
    assert (
        leaderboard_df.orderBy("place").select("bvid", "score_static").collect()
        == expected
    )


def test_replayed_micro_batch_is_not_stored_twice(
    spark, store_dir, tmp_path, monkeypatch
):
    source = ParquetStreamSource(tmp_path, "raw_comments")
    apply_once = Store.apply_once

    def commit_then_crash(*args):
        apply_once(*args)
        raise RuntimeError("crash made by the test")

    # Synthetic comments.
    source.drop([comment(1, "v", 1, "first fetch")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made by the test"
    ):
        patch.setattr(Store, "apply_once", commit_then_crash)
        streams.stream_clean_comments(spark, source.path, store_dir).awaitTermination()
    source.drop([comment(2, "v", 1, "second fetch"), comment(3, "v", 2, "another")])
    query = streams.stream_clean_comments(spark, source.path, store_dir)
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows,
        len(query.lastProgress.stateOperators),
    ) == (2, 1)
    stored_df = Store(spark, store_dir).read(tables.CLEANED_COMMENTS)
    assert collect_sorted_rows(stored_df, "rpid", "message") == [
        (1, "first fetch"),
        (2, "another"),
    ]


def test_processes_file_with_year_old_modification_time(spark, store_dir, tmp_path):
    source = ParquetStreamSource(tmp_path, "raw_videos")
    for i, age in enumerate((0, 365 * DAY)):
        source.drop([video(i, f"BV{i}")], age)
        streams.stream_leaderboard(spark, source.path, store_dir).awaitTermination()
    assert Store(spark, store_dir).read(tables.LEADERBOARD).count() == 2


def test_restart_fails_when_checkpoint_is_missing(spark, store, store_dir, tmp_path):
    store.set_note(f"streams/{tables.LEADERBOARD}", [[0, 7]])
    with pytest.raises(RuntimeError, match="checkpoint"):
        streams.stream_leaderboard(
            spark, ParquetStreamSource(tmp_path, "raw_videos").path, store_dir
        )


def test_handles_out_of_order_video_files(spark, store_dir, tmp_path, layers):
    videos_dir = tmp_path / "videos"
    videos_dir.mkdir()
    files = [row for row in ROWS["landing_files"] if row["folder"] == "videos"]
    for batch in (files[50:], files[:50]):
        for row in batch:
            (videos_dir / f"{row['file_id']}.json").write_text(
                row["body"] or "", encoding="utf-8"
            )
        streams.stream_video_files(spark, str(videos_dir), store_dir).awaitTermination()

    store = Store(spark, store_dir)
    landing_df = layers.read("landing_files").filter("folder = 'videos'")
    parsed_df = documents.parse_bodies(landing_df, VIDEO_DOCUMENT)
    assert_same_rows(
        store.read(tables.CLEANED_VIDEOS), documents.clean_video_documents(parsed_df)
    )
    malformed_df = parsed_df.filter("NOT is_readable").selectExpr(
        "file_id", "nvl(body, '') AS body"
    )
    assert_same_rows(store.read(tables.UNREADABLE_VIDEO_FILES), malformed_df)


def test_joins_comment_and_model_output_in_either_arrival_order(
    spark, store_dir, tmp_path
):
    comment_source = ParquetStreamSource(tmp_path, "raw_comments")
    model_source = ParquetStreamSource(tmp_path, "model_outputs")
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    delays = [timedelta(0), day, day - microsecond, day + microsecond, -microsecond]
    comments = [comment(i, "v", i, "made-up text") for i in range(len(delays))]
    outputs = [
        answer(i, "v", 2.0, scored_at=MARCH + delay) for i, delay in enumerate(delays)
    ]
    refetched_comment = comment(9, "v", 0, "made-up text")
    for new_comments, new_outputs in (
        (comments[:2], outputs[1:]),
        ([*comments, refetched_comment], outputs),
    ):
        comment_source.drop(new_comments)
        model_source.drop(new_outputs)
        streams.stream_comment_sentiment(
            spark, comment_source.path, model_source.path, store_dir
        ).awaitTermination()
    joined_df = Store(spark, store_dir).read(tables.ANSWERED_COMMENTS)
    assert collect_sorted_rows(joined_df, "arrival_id", "wait_seconds") == [
        (0, 0),
        (1, 86_400),
        (2, 86_399),
        (9, 0),
    ]


def test_on_demand_videos_are_scored_independently_across_restarts(
    spark, store_dir, tmp_path
):
    outlier_bvid = video_id("huge")
    raw_tables = small_site()
    raw_tables["ondemand_videos"].append(video(2, outlier_bvid, 10**9))
    data_dir = write_raw_tables(tmp_path / "site", **raw_tables)
    source = ParquetStreamSource(tmp_path, "analyze_requests")

    def run_stream():
        streams.stream_analyze_requests(
            spark, source.path, data_dir, store_dir
        ).awaitTermination()

    source.drop([make_request(1, user_input=outlier_bvid)])
    run_stream()
    source.drop(
        [
            make_request(2, user_input=NEW),
            make_request(3, user_input=outlier_bvid),
            make_request(4, user_input=NEW),
        ]
    )
    with crash_after_writing(tables.VIDEO_SCORES):
        run_stream()
    run_stream()

    store = Store(spark, store_dir)
    added_df = store.read(tables.ADDED_ON_DEMAND).join(
        store.read(tables.VIDEO_SCORES), "bvid"
    )
    assert collect_sorted_rows(
        added_df, "first_request_id", "bvid", "score_static", "rank_static"
    ) == [
        (1, outlier_bvid, pytest.approx(0.3), 1),
        (2, NEW, pytest.approx(0.3 * 0.49153, abs=1e-5), 2),
    ]
    assert [store.read(table).count() for table in tables.SERVING_KEYS] == [4, 4, 4]


def test_hot_key_fetches_are_buffered_only_until_model_output_arrives(
    spark, store_dir, tmp_path
):
    comment_source = ParquetStreamSource(tmp_path, "raw_comments")
    model_source = ParquetStreamSource(tmp_path, "model_outputs")
    comment_source.drop(
        [comment(i, "v", 1 if i else 2, "made-up text") for i in range(30_001)]
    )
    model_source.drop([])
    model_source.drop([answer(1, "v", 2.0)])
    query = streams.stream_comment_sentiment(
        spark, comment_source.path, model_source.path, store_dir, files_per_batch=1
    )
    query.awaitTermination()
    store = Store(spark, store_dir)
    table_names = (
        tables.ANSWERED_COMMENTS,
        tables.WAITING_COMMENTS,
        tables.MODEL_ANSWERS,
    )
    assert [store.read(table).count() for table in table_names] == [30_000, 1, 1]
    assert len(query.lastProgress.stateOperators) == 1


def test_pending_request_is_served_once_video_is_fetched(
    spark, small_site_dir, store_dir, tmp_path
):
    request_source = ParquetStreamSource(tmp_path, "analyze_requests")
    video_source = ParquetStreamSource(tmp_path, "ondemand_videos")

    def run_and_collect_outcomes():
        paths = request_source.path, video_source.path, small_site_dir, store_dir
        streams.stream_waiting_requests(spark, *paths).awaitTermination()
        return collect_sorted_rows(
            request_outcomes(Store(spark, store_dir)),
            "bvid",
            "status",
            "n_requests",
            "fetch_id",
        )

    request_source.drop(
        [make_request(1, user_input=NEW), make_request(2, user_input=NEW)]
    )
    assert run_and_collect_outcomes() == [(NEW, "waiting", 2, None)]
    video_source.drop([video(5, NEW), video(6, NEW), video(7, video_id("unasked"))])
    assert run_and_collect_outcomes() == [(NEW, "served", 2, 5)]
    assert Store(spark, store_dir).read(tables.VIDEOS).count() == 3


def test_raw_comments_are_analyzed_once_across_micro_batches(
    spark, store_dir, tmp_path
):
    later_bvid = video_id("later")
    unrequested_bvid = video_id("unasked")
    raw_tables = small_site()
    # Synthetic data. Comment 3 is already stored, and comment 4 arrives in the first micro-batch.
    raw_tables["raw_comments"] += [
        comment(10 + rpid, later_bvid, rpid, f"made-up text {rpid}")
        for rpid in (3, 4, 5)
    ]
    raw_tables["raw_comments"].append(comment(20, unrequested_bvid, 6, "made-up text"))
    raw_tables["model_outputs"] += [
        answer(5, later_bvid, 2.0),
        answer(6, unrequested_bvid, 2.0),
    ]
    request_source = ParquetStreamSource(tmp_path, "analyze_requests")
    video_source = ParquetStreamSource(tmp_path, "ondemand_videos")
    request_source.drop(
        [make_request(1, user_input=NEW), make_request(2, user_input=later_bvid)]
    )
    video_source.drop([video(1, NEW), video(2, unrequested_bvid)], age=10)
    video_source.drop([video(3, later_bvid)])
    paths = (
        request_source.path,
        video_source.path,
        write_raw_tables(tmp_path / "site", **raw_tables),
        store_dir,
    )

    with patch.object(
        ondemand, "analyzed_comments", wraps=ondemand.analyzed_comments
    ) as analysis_spy:
        with watching_writes() as written_tables:
            streams.stream_waiting_requests(
                spark, *paths, files_per_batch=1
            ).awaitTermination()
    store = Store(spark, store_dir)
    assert collect_sorted_rows(
        request_outcomes(store), "bvid", "comment_count_used"
    ) == [(later_bvid, 3), (NEW, 3)]
    assert collect_sorted_rows(store.read(tables.COMMENTS), "rpid", "bvid")[2:] == [
        (3, SECOND),
        (4, NEW),
        (5, later_bvid),
    ]
    assert (written_tables.count(tables.ADDED_ON_DEMAND), analysis_spy.call_count) == (
        2,
        1,
    )


def test_video_deleted_mid_stream_is_restored_with_comments(
    spark, small_site_dir, tmp_path
):
    layers = Layers(spark, small_site_dir)
    request_source = ParquetStreamSource(tmp_path, "analyze_requests")
    video_source = ParquetStreamSource(tmp_path, "ondemand_videos")
    request_source.drop(
        [make_request(1, user_input=NEW), make_request(2, user_input=SECOND)]
    )
    video_source.drop([video(1, NEW)], age=10)
    video_source.drop([video(2, SECOND)])
    requests_df, videos_df = (
        stream_raw(spark, source.path, source.table, 1)
        for source in (request_source, video_source)
    )
    store = layers.serving_store()
    to_delete_df = store.read(tables.VIDEOS).filter(f"bvid = '{SECOND}'")

    def delete_after_first_batch():
        store.apply_once("deletions", 0, lambda: delete_videos(store, to_delete_df))

    with patch.object(store, "merge_small_folders", delete_after_first_batch):
        serve_when_fetched(
            store, requests_df, replace(layers.fetched(), videos=videos_df)
        ).awaitTermination()
    assert collect_sorted_rows(
        request_outcomes(store), "fetch_id", "bvid", "comment_count_used"
    ) == [(1, NEW, 3), (2, SECOND, 1)]
    assert collect_sorted_rows(store.read(tables.COMMENTS), "rpid", "bvid")[2:] == [
        (3, SECOND),
        (4, NEW),
    ]


def test_plain_video_files_skip_per_file_size_checks(
    spark, store_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "empty_files")
    (videos_dir := tmp_path / "videos").mkdir()
    # Synthetic data.
    for i, body in enumerate(
        ('{"bvid": "BVa", "title": "标题", "stat": {"view": 1}}', "", "{")
    ):
        (videos_dir / f"{i}.json").write_text(body, encoding="utf-8")
    streams.stream_video_files(
        spark, str(videos_dir), store_dir, files_per_batch=2
    ).awaitTermination()
    store = Store(spark, store_dir)
    assert collect_sorted_rows(
        store.read(tables.CLEANED_VIDEOS), "file_id", "title"
    ) == [(0, "标题")]
    assert collect_sorted_rows(
        store.read(tables.UNREADABLE_VIDEO_FILES), "file_id", "body"
    ) == [(1, ""), (2, "{")]
