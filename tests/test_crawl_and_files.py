"""Tests for landing API responses as documents and loading JSON files into the cleaned layer.

All documents, including the corrupt ones, are synthetic.
"""

import gzip
import json
import os
import random

import pytest

from tests.builders import (
    comment,
    make_df,
    make_raw_df,
    make_response,
    collect_sorted_rows,
)
from tests.faults import large_data_conf, crash_after_writing
from undertone import tables
from undertone.commands import batch
from undertone.operators import crawl, documents, skew
from undertone.operators.taxonomy import Taxonomy
from undertone.plans import cleaning
from undertone.plans import crawl as jobs
from undertone.queries.layers import Layers
from undertone.schemas import COMMENT_DOCUMENT, VIDEO_DOCUMENT
from undertone.sources.landing import read_document_files, read_done_log


def make_listing_response(call_id, *bvids):
    return make_response(
        call_id, "precious", {"list": [{"bvid": bvid, "aid": 1} for bvid in bvids]}
    )


def detail(call_id, bvid):
    return make_response(
        call_id, "view", {"title": f"about {bvid}", "stat": {"view": 5}}, bvid=bvid
    )


def make_reply_response(call_id, bvid, page_no, *rpids):
    user = {"mid": 1, "member": {"uname": "某人", "level_info": {"current_level": 2}}}
    replies = [
        {
            "rpid": rpid,
            "ctime": 0,
            "like": 0,
            "content": {"message": f"评论 {rpid}"},
            **user,
        }
        for rpid in rpids
    ]
    return make_response(
        call_id, "reply", {"replies": replies}, bvid=bvid, page_no=page_no
    )


def write_files(folder, bodies):
    folder.mkdir()
    for index, (name, body) in enumerate(bodies.items()):
        text = (
            body
            if isinstance(body, str)
            else json.dumps(body, indent=2, ensure_ascii=False)
        )
        (folder / name).write_text(text, encoding="utf-8")
        os.utime(folder / name, (1_700_000_000 + index,) * 2)
    return str(folder)


def test_parse_bodies_rejects_malformed_json_and_nulls_mistyped_fields(spark):
    expected = {
        '{"title": "a", "tid": 1, "duration": 2}': (True, "a", 1, 2),
        '{"title": 5, "tid": "1", "duration": 3000000000}': (True, None, None, None),
        '{"title": "a", "title": "b", "tid": 1.0, "stat": []}': (True, "b", None, None),
        '{"title": "a"} and more': (False, None, None, None),
        '{"title": "a"}, {"title": "b"}': (False, None, None, None),
        '{"title": "a", "tid": 1': (False, None, None, None),
        '{"title": "a"},"hash":1} junk': (False, None, None, None),
        '{"title": "a"},"more":1': (False, None, None, None),
        '{"owner": [{"mid": 1}], "stat": {"view": 1, "view": 2}, "title": "a"}': (
            True,
            "a",
            None,
            None,
        ),
        '[{"title": "a"}]': (False, None, None, None),
        "{'title': 'a'}": (False, None, None, None),
    }
    bodies_df = make_df(spark, "body string", [(body,) for body in expected])
    parsed_df = documents.parse_bodies(bodies_df, VIDEO_DOCUMENT).selectExpr(
        "body", "struct(is_readable, doc.title, doc.tid, doc.duration)"
    )
    assert dict(parsed_df.collect()) == expected


def test_parses_comments_from_document_over_128_mib(spark):
    element_sql = """concat('{"rpid": 1, "message": "kept", "unused": "', repeat('x', 1 << 20), '"},')"""
    invalid_elements_sql = """'5, ["x"], "{\\\\"rpid\\\\": 1}"'"""
    elements_sql = f"repeat({element_sql}, int(id) + 130) || {invalid_elements_sql}"
    body_df = spark.range(1).selectExpr(
        f"""'{{"comments": [' || {elements_sql} || ']}}' AS body"""
    )
    parsed_df = documents.parse_bodies(body_df, COMMENT_DOCUMENT)
    assert collect_sorted_rows(parsed_df, "doc.comments.rpid") == [
        ([1] * 130 + [None] * 3,)
    ]


def test_repaired_files_are_valid_json_input_for_cleaning(spark, store, tmp_path):
    document = {
        "bvid": "BVa",
        "title": "t",
        "tid": 5,
        "category": "",
        "stat": {"view": 1},
        "extra": [None],
    }
    folder = write_files(
        tmp_path / "videos", {"a.json": document, "empty.json": "", "broken.json": "{"}
    )
    category_map_df = make_raw_df(
        spark, "category_map", [{"tid": 5, "sub_name": "sub", "main_name": "main"}]
    )
    taxonomy = Taxonomy(category_map_df, make_raw_df(spark, "category_ranges", []))
    cleaning.repair_and_clean_videos(
        store, folder, str(tmp_path / "repaired"), taxonomy
    )
    (output_path,) = (tmp_path / "repaired").glob("*.json")
    assert json.loads(output_path.read_text()) == document | {
        "category": "main",
        "tname": "sub",
    }
    assert collect_sorted_rows(
        store.read(tables.CLEANED_VIDEOS), "bvid", "category"
    ) == [("BVa", "main")]
    assert collect_sorted_rows(
        store.read(tables.UNREADABLE_VIDEO_FILES), "file_name"
    ) == [("broken.json",), ("empty.json",)]


def test_reply_pagination_stops_at_gap_or_page_limit(spark):
    pages = [make_reply_response(n, "long", n, n) for n in range(1, 53)]
    pages += [make_reply_response(100 + n, "gap", n, n) for n in (1, 2, 4)]
    pages += [
        make_reply_response(200, "empty first", 1),
        make_reply_response(201, "empty first", 1, 1),
    ]
    flattened_df = crawl.flatten_reply_pages(make_raw_df(spark, "api_responses", pages))
    assert collect_sorted_rows(flattened_df.groupBy("bvid").max("page_no")) == [
        ("gap", 2),
        ("long", 50),
    ]


def test_landing_restarts_without_losing_or_duplicating_videos(spark, store):
    responses = [
        make_listing_response(1, "done", "good", "late"),
        detail(2, "done"),
        detail(3, "good"),
    ]
    responses += [
        make_reply_response(4, "good", 2, 10),
        make_reply_response(5, "good", 1, 30, 20),
    ]
    done_log_df = make_raw_df(spark, "done_log", [{"bvid": "done"}])

    def run_landing(responses):
        report_df = jobs.land_crawled_videos(
            store, make_raw_df(spark, "api_responses", responses), done_log_df
        )
        return collect_sorted_rows(report_df, "bvid", "status", "n_comments")

    with crash_after_writing(tables.COMMENT_DOCUMENTS):
        run_landing(responses)
    assert run_landing(responses) == [("good", "landed", 3), ("late", "failed", None)]
    assert run_landing([*responses, detail(6, "late")]) == [("late", "landed", 0)]

    assert collect_sorted_rows(store.read(tables.LANDED_LOG)) == [("good",), ("late",)]
    comments_df = store.read(tables.COMMENT_DOCUMENTS)
    assert collect_sorted_rows(comments_df, "bvid", "comments.rpid") == [
        ("good", [30, 20, 10]),
        ("late", []),
    ]
    files_by_table = {
        table: read_document_files(spark, store.paths(table), one_per_line=True)
        for table in (tables.VIDEO_DOCUMENTS, tables.COMMENT_DOCUMENTS)
    }
    assert (
        cleaning.clean_video_files(store, files_by_table[tables.VIDEO_DOCUMENTS]) == 2
    )
    assert (
        cleaning.clean_comment_files(store, files_by_table[tables.COMMENT_DOCUMENTS])
        == 3
    )


def test_done_log_is_optional_and_matches_ids_exactly(spark, store, tmp_path):
    responses_df = make_raw_df(
        spark, "api_responses", [make_listing_response(1, "BVa", "BVb", "BVc")]
    )
    path = tmp_path / "done.txt"
    counts = jobs.write_pending_videos(
        store, responses_df, read_done_log(spark, str(path))
    )
    assert counts == {"listed": 3, "skipped": 0, "pending": 3}

    path.write_text("BVa\nBVa\n\n BVb\nBVb\r\nbvc\nBVbBVc\n")
    counts = jobs.write_pending_videos(
        store, responses_df, read_done_log(spark, str(path))
    )
    assert counts == {"listed": 3, "skipped": 1, "pending": 2}
    assert collect_sorted_rows(store.read(tables.PENDING_VIDEOS), "bvid") == [
        ("BVb",),
        ("BVc",),
    ]


def test_nested_comments_round_trip(spark, store):
    texts = ['"quoted"\\', "two\nlines\r\n\u2028", "😀𠀀\x00", "", None]
    comments = [comment(-n, "hot", n % 900, texts[n % 5]) for n in range(2300)]
    with large_data_conf(spark):
        written_df = jobs.write_nested_comments(
            store, make_raw_df(spark, "raw_comments", comments * 2)
        )
    chunks = [doc.comments for doc in written_df.orderBy("doc_no").collect()]
    assert [len(chunk) for chunk in chunks] == [1000, 1000, 300]
    assert [
        (element.rpid, element.message) for chunk in chunks for element in chunk
    ] == [(row["rpid"], row["message"]) for row in reversed(comments)]


def test_keeps_latest_valid_video_file_and_quarantines_unreadable_files(
    spark, store, tmp_path
):
    bodies = {
        "z.json": {"bvid": "BVa", "title": "old", "stat": {"view": 1}},
        "y.json": {
            "bvid": "BVa",
            "title": "new",
            "stat": {"view": 2},
            "owner": {"mid": "U_1"},
        },
        "x.json": {"bvid": "BVa", "title": "no views", "stat": {"view": 0}},
        "cut off.json": '{"bvid": "BVb", "tit',
        "no bytes.json": "",
    }
    files_df = read_document_files(spark, write_files(tmp_path / "videos", bodies))
    assert cleaning.clean_video_files(store, files_df) == 1
    assert collect_sorted_rows(
        store.read(tables.CLEANED_VIDEOS), "title", "owner_uid"
    ) == [("new", None)]
    assert collect_sorted_rows(store.read(tables.UNREADABLE_VIDEO_FILES), "body") == [
        ("",),
        (bodies["cut off.json"],),
    ]


def test_comments_are_deduplicated_in_numeric_file_order(spark, store_dir, tmp_path):
    def make_document(*messages):
        return {
            "bvid": "BVa",
            "comments": [{"rpid": 1, "message": text} for text in messages],
        }

    bodies = {
        "10-a.json": make_document("later file"),
        "9-a.json": make_document("短", "first one", "second"),
    }
    assert (
        batch.clean_comment_files(
            spark, write_files(tmp_path / "comments", bodies), store_dir
        )
        == 1
    )
    cleaned_df = spark.read.parquet(f"{store_dir}/tables/{tables.CLEANED_COMMENTS}/*")
    assert collect_sorted_rows(cleaned_df, "message") == [("first one",)]


def test_repair_updates_only_category_fields_and_is_idempotent(
    spark, store, awkward_dir
):
    layers = Layers(spark, awkward_dir)
    files_df = layers.read("landing_files").filter("folder = 'videos'")
    outcomes = cleaning.repair_category_files(
        store, files_df, layers.taxonomy()
    ).collect()
    repaired_df = store.read(tables.REPAIRED_VIDEO_FILES)
    before, after = (
        dict(collect_sorted_rows(df, "file_id", "body"))
        for df in (files_df, repaired_df)
    )

    assert {outcome.status for outcome in outcomes} == set(documents.REPAIR_STATUSES)
    for file_id, status, _, _, category, tname in outcomes:
        if status == "fixed":
            expected = json.loads(before[file_id]) | {
                "category": category,
                "tname": tname,
            }
            assert json.loads(after[file_id]) == expected
        else:
            assert after.get(file_id) == (
                None if status == "error" else before[file_id]
            )
    rerun_df = documents.repair_video_files(repaired_df, layers.taxonomy())
    assert rerun_df.filter("status IN ('fixed', 'error')").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_taxonomy_prefers_category_map_then_first_matching_range(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    starts = [rng.randrange(-300, 300) for _ in range(60)]
    ranges = [(start, start + rng.choice([-1, 0, 1, 2, 7, 8, 9])) for start in starts]
    ranges += [(2**62, 2**63 - 1), (-(2**63), -250), (-(2**63), 2**63 - 1)]
    rules_df = make_df(
        spark,
        "rule_id bigint, tid_from bigint, tid_to bigint, main_name string",
        [(i, *bounds, f"rule {i}") for i, bounds in enumerate(ranges)],
    )
    category_map_df = make_raw_df(
        spark, "category_map", [{"tid": 5, "sub_name": "sub", "main_name": "main"}]
    )
    tids = [None, -(2**63), 2**62, 2**63 - 1, *range(-310, 310)]
    videos_df = make_df(
        spark, "bvid string, tid bigint", [(str(tid), tid) for tid in tids]
    )

    def get_expected_category(tid):
        matches = (
            f"rule {i}"
            for i, (low, high) in enumerate(ranges)
            if tid is not None and low <= tid < high
        )
        return "main" if tid == 5 else next(matches, None)

    actual = collect_sorted_rows(
        Taxonomy(category_map_df, rules_df).match(videos_df), "bvid", "main_name"
    )
    assert actual == sorted((str(tid), get_expected_category(tid)) for tid in tids)


def test_plain_file_rows_are_unchanged_when_folder_contains_gzip(spark, tmp_path):
    folder = write_files(
        tmp_path / "videos", {"a b.json": '{"title": "标题"}\r\n', "empty.json": ""}
    )
    plain_rows = collect_sorted_rows(read_document_files(spark, folder))
    assert [file_id for file_id, _, _ in plain_rows] == [
        1_700_000_000 * 10**6,
        1_700_000_001 * 10**6,
    ]
    (tmp_path / "videos" / "1.json.gz").write_bytes(gzip.compress(b"{}"))
    assert collect_sorted_rows(read_document_files(spark, folder)) == [
        (1, "1.json.gz", "{}"),
        *plain_rows,
    ]


def test_repair_reads_each_file_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    files_df = make_df(
        spark, "file_id bigint, body string", [(1, '{"tid": 5}'), (2, "{")]
    )
    rules_df = make_raw_df(
        spark,
        "category_ranges",
        [{"rule_id": 1, "tid_from": 0, "tid_to": 9, "main_name": "main"}],
    )
    taxonomy = Taxonomy(make_raw_df(spark, "category_map", []), rules_df)
    repaired_df = documents.repair_video_files(
        files_df.mapInArrow(count_rows, files_df.schema), taxonomy
    )
    assert collect_sorted_rows(repaired_df, "file_id", "status") == [
        (1, "fixed"),
        (2, "error"),
    ]
    assert rows_read.value == 2
