"""Held-out accuracy tests for the language and toxicity classifiers. Languages and insults built here are synthetic."""

import zlib

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from undertone.llm.toxicity import score_toxicity, train_toxicity_model

NORTHERN = "sk jø rd en fj ål ut"
SOUTHERN = "la mi no ra te si"
SOUTHERN_IN_GREEK = "λα μι νο ρα τε σι"


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    languages = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == languages[row.doc_id] and not row.rejected for row in held_out
    ) >= 0.98 * len(held_out)


def test_learns_multi_script_language_and_rejects_unknown_languages(spark):
    variants = [("north", NORTHERN), ("south", SOUTHERN), ("south", SOUTHERN_IN_GREEK)]
    rows = [
        (lang, prose(seed, 60, syllables))
        for lang, syllables in variants
        for seed in range(40)
    ]
    rows += [rows[0], (None, "unlabelled"), ("north", None), ("digits", "123")]
    model = train_language_model(
        with_conflicting_columns(make_df(spark, "lang string, text string", rows))
    )
    assert set(model.languages) == {"north", "south"}

    texts = [
        prose(99, 50, NORTHERN),
        prose(99, 50, SOUTHERN).upper(),
        prose(99, 100_000, SOUTHERN_IN_GREEK),
    ]
    texts += [
        prose(99, 60, "chw yb qua zzo wx gh en"),
        "完全不同的文字",
        None,
        "",
        "12 + 3 = ²",
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0])])
    )
    actual = collect_sorted_rows(
        identify_languages(input_df, model),
        "doc_id",
        "lang_pred",
        "lang_score",
        "rejected",
    )
    assert [(lang, score > 0.8) for _, lang, score, _ in actual[:4]] == [
        ("north", True)
    ] * 2 + [("south", True)] * 2
    assert all(lang != "und" and rejected for _, lang, _, rejected in actual[4:6])
    assert [row[1:] for row in actual[6:]] == [("und", 0, True)] * 3
    assert collect_sorted_rows(
        drop_rejected(input_df, model), "doc_id", "rejected"
    ) == [(n, "extra") for n in (0, 0, 1, 2)]


def test_empty_training_set_yields_undetermined_language(spark):
    model = train_language_model(make_df(spark, "lang string, text string", []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, {None: "words"}), model)
    ) == [(None, "words", "und", 0, True)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_detects_held_out_toxic_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)


def test_detects_toxic_windows_at_any_position(spark):
    insults = "grobnak zurgle fwip snarglet blorg quux wazzock thrunk glorp".split()
    rows = [(prose(seed, 50), False) for seed in range(200)]
    rows += [
        (f"{prose(n, 25)} {insults[n % 9]} {prose(-n, 25)} {insults[n % 7]}", True)
        for n in range(90)
    ]
    rows += [rows[0], (None, False), ("zurgle", None)]
    model = train_toxicity_model(
        with_conflicting_columns(make_df(spark, "text string, toxic boolean", rows))
    )

    texts = [
        "You GROBNAK, you zurgle!",
        f"{prose(500, 100_000)} {' '.join(insults * 30)}",
        prose(501, 80),
        "grobnaka",
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate([*texts, "", None]), (0, texts[0])])
    )
    actual = collect_sorted_rows(
        score_toxicity(input_df, model), "doc_id", "n_toxic_windows", "toxicity"
    )
    assert [(n, score >= 0.7) for _, n, score in actual] == [(2, True)] * 2 + [
        (270, True)
    ] + [(0, False)] * 4


def test_detects_toxic_words_across_multiple_dictionaries(spark):
    insults = "grobnak zurgle fwip snarglet blorg quux wazzock thrunk glorp".split()
    rows = [(prose(seed, 50), False) for seed in range(200)]
    rows += [(f"{prose(n, 50)} {insults[n % 9]}", True) for n in range(90)]
    model = train_toxicity_model(
        make_df(spark, "text string, toxic boolean", rows), windows_per_dictionary=4
    )
    scored_df = score_toxicity(
        documents(spark, [*enumerate([*insults, prose(501, 80)])]), model
    )
    assert [
        n for _, n in collect_sorted_rows(scored_df, "doc_id", "n_toxic_windows")
    ] == [1] * 9 + [0]


@pytest.mark.parametrize(
    "rows", [[], [("fine words", False)], [("bad words", True), ("bad", True)]]
)
def test_toxicity_score_is_constant_when_training_set_lacks_a_class(spark, rows):
    model = train_toxicity_model(make_df(spark, "text string, toxic boolean", rows))
    (score,) = set(
        collect_sorted_rows(
            score_toxicity(documents(spark, {1: "bad words", None: None}), model),
            "toxicity",
        )
    )
    assert 0 < score[0] < 1
    assert score_toxicity(documents(spark, []), model).collect() == []
