"""Tests for column expressions, using synthetic text and values."""

import hashlib
import json
import unicodedata
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import TEXT_FRAGMENTS
from tests.builders import make_df
from undertone.functions import display, identifiers, times
from undertone.functions.json_values import set_json_fields
from undertone.functions.text import clean_text

AS_OF = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
NOW = int(AS_OF.timestamp())


def evaluate_expression(spark, kind, inputs, expression, **derived_columns):
    df = make_df(spark, f"x {kind}", [(value,) for value in inputs]).withColumns(
        derived_columns
    )
    return dict(df.select("x", expression).collect())


def test_clean_text(spark):
    expected = {
        "回复 @张三 : 你好[笑][笑]": "你好",
        "回复@a:b:c": "b:c",
        " 回复@a:b": "回复:b",
        "看https://a.example/c?d=1 啊": "看 啊",
        "HTTP://a.example": "HTTP://a.example",
        "ht[笑]tp://a.example 好": "好",
        "@www.a.example 好": "@ 好",
        "@ユーザー名 hi": "hi",
        "@²x y": "y",
        "@" + "名" * 31: "名",
        "@😀abc": "@😀abc",
        "全角\u3000空格\xa0x\x1cy\x85z ": "全角 空格 x y z",
        "😀[" + "😀" * 15 + "]ok": "😀ok",
        "[" + "长" * 16 + "]": "[" + "长" * 16 + "]",
        "[a[b]c]": "[ac]",
        "[笑] ": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, "string", expected, clean_text("x")) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join), min_size=50
    )
)
def test_clean_text_returns_subsequence_with_normalized_whitespace(spark, texts):
    for text, cleaned in evaluate_expression(
        spark, "string", texts, clean_text("x")
    ).items():
        if cleaned is not None:
            assert cleaned == " ".join(cleaned.split()) != ""
            remaining = iter(text)
            assert all(char in remaining for char in cleaned.replace(" ", ""))


def test_clean_text_preserves_unicode_normalization_form(spark):
    forms = [unicodedata.normalize(form, "Café") for form in ("NFC", "NFD")]
    assert evaluate_expression(spark, "string", forms, clean_text("x")) == dict(
        zip(forms, forms)
    )


def test_extract_video_id(spark):
    expected = {
        " BV1234567890 ": "BV1234567890",
        "https://v.example/BV1234567890abc?next=BVabcdefghij": "BV1234567890",
        "BV123456789": None,
        "bv1234567890": None,
        "BV１234567890": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, identifiers.extract_video_id("x")
        )
        == expected
    )


def test_pseudonyms_are_deterministic_and_depend_on_salt(spark):
    # Dummy salts for testing.
    for salt in ("", "it's salt"):
        digest = hashlib.sha256(f"{salt}-42".encode()).hexdigest()[:8]
        actual = evaluate_expression(
            spark, "bigint", [-42, None], identifiers.pseudonymize("x", "U_", salt)
        )
        assert actual == {-42: f"U_{digest}", None: None}


def test_fold_ascii_case_lowercases_only_ascii_letters(spark):
    assert evaluate_expression(
        spark, "string", ["BVÄＡz"], identifiers.fold_ascii_case("x")
    ) == {"BVÄＡz": "bvÄＡz"}


def test_epoch_to_local_time_applies_time_zone_rules(spark):
    expected = {
        0: "1970-01-01 08:00:00",
        552_096_000: "1987-07-01 09:00:00",
        1_741_458_600: "2025-03-09 02:30:00",
        253_402_271_999: "9999-12-31 23:59:59",
        253_402_272_000: None,
        -1: None,
    }
    assert (
        evaluate_expression(
            spark, "bigint", expected, times.epoch_to_local_time("x").cast("string")
        )
        == expected
    )


def test_parse_local_timestamp_accepts_only_well_formed_input(spark):
    expected = {
        "2025-03-09 02:30:00": 1_741_458_600,
        "9999-12-31 23:59:59": 253_402_271_999,
        "2025-02-30 00:00:00": None,
        "2025-03-09": None,
        "2025-03-09 02:30:00\n": None,
        "2025": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, F.unix_seconds(times.parse_local_timestamp("x"))
        )
        == expected
    )


def test_age_text(spark):
    expected = {
        NOW + 5: "刚刚",
        NOW - 59: "刚刚",
        NOW - 60: "1 分钟前",
        NOW - 3600: "1 小时前",
        NOW - 7 * times.DAY + 1: "6 天前",
        NOW - 30 * times.DAY + 1: "4 周前",
        NOW - 30 * times.DAY: "5 月 31 日",
        1_735_660_800: "1 月 1 日",
        1_735_660_799: "2024 年 12 月 31 日",
        NOW * 1000: "-",
        None: "-",
    }
    age = times.age_text("x", "clock", AS_OF)
    assert (
        evaluate_expression(
            spark, "bigint", expected, age, clock=times.epoch_to_local_time("x")
        )
        == expected
    )


def test_age_text_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.age_text("x", "clock", AS_OF.replace(tzinfo=None))


def test_format_count_rounds_half_up(spark):
    expected = {
        9_999: "9,999",
        10_000: "1.0万",
        11_500: "1.2万",
        99_999_999: "10000.0万",
    }
    expected |= {10**8: "1.0亿", 114_999_999: "1.1亿", 115_000_000: "1.2亿"}
    assert (
        evaluate_expression(spark, "bigint", expected, display.format_count("x"))
        == expected
    )


def test_duration_text(spark):
    expected = {5: "0:05", 36_005: "600:05", 0: "-", -1: "-", None: "-"}
    assert (
        evaluate_expression(spark, "int", expected, display.duration_text("x"))
        == expected
    )


def test_quality_band_and_rank_change_boundaries(spark):
    bands = {0.7: "high", 0.699: "mid", 0.55: "mid", 0.549: "low", None: "low"}
    assert (
        evaluate_expression(spark, "double", bands, display.quality_band("x")) == bands
    )
    change_labels = {31: "underrated", 30: "stable", -30: "stable", -31: "overrated"}
    assert (
        evaluate_expression(
            spark, "bigint", change_labels, display.classify_rank_change("x")
        )
        == change_labels
    )


def test_set_json_fields_preserves_other_fields(spark):
    document = {
        "tag": "old",
        "gone": None,
        "deep": {"list": [1, "二", {"a": 2.5}]},
        "big": 2**70,
    }
    derived_columns = {"tag": F.lit('new "one"')}
    actual = evaluate_expression(
        spark,
        "string",
        [json.dumps(document)],
        set_json_fields(F.col("x"), "tag"),
        **derived_columns,
    )
    assert [json.loads(text) for text in actual.values()] == [
        {**document, "tag": 'new "one"'}
    ]
