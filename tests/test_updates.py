"""Test that applying incremental batches in any order matches a full rebuild of the store."""

import random

import pytest

from tests.builders import (
    FIRST,
    SECOND,
    answer,
    comment,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    video,
    write_raw_tables,
)
from tests.faults import large_data_conf, watching_shuffles
from undertone import tables
from undertone.commands.batch import deliver_batch
from undertone.plans.cleaning import write_cleaned_comments
from undertone.plans.serving import delete_videos
from undertone.sources.store import Store

# Comment 2 is a duplicate of comment 1 until an earlier fetch of comment 1 arrives with different text.
# Comment 3 has no matching video yet, and comment 4 has no model output yet.
UPDATE_BATCH = {
    "raw_videos": [video(9, FIRST, 500)],
    "raw_comments": [
        comment(11, FIRST, 1, "同样的话", uid=7),
        comment(12, FIRST, 2, "同样的话", uid=7),
        comment(13, SECOND, 3, "等待视频"),
        comment(14, FIRST, 4, "等待模型"),
        comment(15, FIRST, 6, "会被顶替", uid=None),
    ],
    "model_outputs": [answer(rpid, FIRST, rpid - 2.5) for rpid in (1, 2, 3, 5, 6)],
}
INITIAL_BATCH = {
    "raw_videos": [video(1, FIRST, 100), video(2, SECOND, 10)],
    "raw_comments": [
        comment(1, FIRST, 1, "修改之前", uid=7),
        comment(2, FIRST, 5, "会被顶替", uid=None),
    ],
    "model_outputs": [answer(4, FIRST, 3.0)],
}


@pytest.fixture
def later(tmp_path):
    return write_raw_tables(tmp_path / "later", **UPDATE_BATCH)


@pytest.fixture
def earlier(tmp_path):
    return write_raw_tables(tmp_path / "earlier", **INITIAL_BATCH)


def read_published_comments(spark, store_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            Store(spark, store_dir).read(tables.COMMENTS), "rpid", "message"
        )
    )


def test_empty_batch_restores_deleted_rows_but_fails_after_cleaned_layer_overwrite(
    spark, store_dir, later, empty_dir
):
    assert deliver_batch(spark, later, store_dir, 1)
    delete_videos(Store(spark, store_dir), make_df(spark, "bvid string", [(FIRST,)]))
    assert read_published_comments(spark, store_dir) == {}
    assert deliver_batch(spark, empty_dir, store_dir, 2)
    assert read_published_comments(spark, store_dir) == {1: "同样的话", 6: "会被顶替"}

    write_cleaned_comments(
        Store(spark, store_dir),
        make_raw_df(spark, "raw_comments", INITIAL_BATCH["raw_comments"]),
    )
    with pytest.raises(ValueError, match="wasn't filled by batches"):
        deliver_batch(spark, empty_dir, store_dir, 3)


def test_non_broadcast_batch_does_not_shuffle_stored_comment_text(
    spark, store_dir, tmp_path
):
    # Use random synthetic text so that it doesn't compress.
    texts = {rpid: random.Random(rpid).randbytes(250).hex() for rpid in range(1, 4001)}
    initial_tables = {
        "raw_videos": [video(1, FIRST)],
        "raw_comments": [
            comment(rpid, FIRST, rpid, text) for rpid, text in texts.items()
        ],
        "model_outputs": [answer(rpid, FIRST, 3.0) for rpid in texts],
    }
    deliver_batch(
        spark, write_raw_tables(tmp_path / "stored", **initial_tables), store_dir, 2
    )
    late_batch_dir = write_raw_tables(
        tmp_path / "late", raw_comments=[comment(0, FIRST, 7, "修改之前")]
    )
    with large_data_conf(spark, 2), watching_shuffles(spark) as shuffle_sizes:
        deliver_batch(spark, late_batch_dir, store_dir, 1)
    assert read_published_comments(spark, store_dir) == texts | {7: "修改之前"}
    assert sum(shuffle_sizes) < sum(map(len, texts.values())) / 2
