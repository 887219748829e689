"""Tests for the suffix array and line deduplication against brute-force references. Small texts are synthetic."""

import random
from os.path import commonprefix

from tests.builders import make_df, collect_sorted_rows
from tests.faults import large_data_conf
from tests.llm.brute_force import remove_repeated_runs
from tests.llm.corpora import documents, read_table_rows, with_conflicting_columns
from undertone.llm import queries
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.suffix_array import suffix_array


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(20)]
    sequences += ["a" * 40, "ab" * 19, "ab" * 19, "banana", "c"]
    symbols = [
        (n, pos, len(text) - pos, text[pos])
        for n, text in enumerate(sequences)
        for pos in range(len(text))
    ]
    with large_data_conf(spark, partitions=3):
        suffixes_df = suffix_array(
            make_df(
                spark,
                "sequence long, position int, remaining int, symbol string",
                symbols,
            )
        )
        actual = collect_sorted_rows(
            suffixes_df, "index", "sequence", "position", "lcp"
        )
    suffixes = ["", *sorted(sequences[n][pos:] for n, pos, *_ in symbols)]
    assert [(index, sequences[n][pos:], lcp) for index, n, pos, lcp in actual] == [
        (index, suffixes[index], len(commonprefix(suffixes[index - 1 : index + 1])))
        for index in range(1, len(suffixes))
    ]


def test_dedup_of_short_line_runs_matches_brute_force(spark):
    rng = random.Random(2)
    lines = ["a", "b", " b\r", "cc", "ddd", "a long line", "", "\t"]
    texts = {
        doc_id: "\n".join(
            rng.choice([*lines, f"once {doc_id} {pos}"])
            for pos in range(rng.randint(0, 12))
        )
        for doc_id in range(-100, 200)
    }
    deduped_df = remove_repeated_lines(documents(spark, texts), min_chars=6)
    assert dict(
        collect_sorted_rows(deduped_df, "doc_id", "text")
    ) == remove_repeated_runs(texts, 6)


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    long_text = "\n".join(f"line {i}\nshared" for i in range(30_000))
    cases = [
        (1, "shared\n}", "shared\n}", []),
        (1, "shared\n}", "shared\n}", []),
        (2, "own\n\nshared\n\n}\n\nend\n}", "own\n\n\nend\n}", [(2, 4)]),
        (3, None, None, []),
        (4, "", "", []),
        (
            5,
            long_text,
            long_text.replace("\nshared", ""),
            [(i, i) for i in range(1, 60_000, 2)],
        ),
        (None, "shared\n}", "", [(0, 1)]),
    ]
    input_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    deduped_df = remove_repeated_lines(input_df, min_chars=5)
    assert deduped_df.columns == input_df.columns
    expected = [
        (doc_id, text, runs, "extra")
        for doc_id, _, text, runs in [cases[-1], *cases[:-1]]
    ]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "removed_runs", "doc")
        == expected
    )
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_removes_short_duplicates_when_frequent_or_entire_document(spark):
    cases = [
        (
            1,
            "one\nAll rights reserved.\n}\nYes.\nHi\nthere",
            "one\nAll rights reserved.\n}\nYes.\nHi\nthere",
        ),
        (2, "two\nAll rights reserved.\n}\n版权", "two\n}\n版权"),
        (3, "All rights reserved.\nthree\n}\n版权\n版权", "three\n}"),
        *[(4, "four\nYes.", "four\nYes.")] * 3,
        *[(5, "Hi\n\nthere", "")] * 2,
        (6, "Bye", "Bye"),
        (7, "Bye", ""),
    ]
    deduped_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_dedup_of_sample_documents_matches_brute_force(spark, sample_dir):
    expected = remove_repeated_runs(
        dict(read_table_rows(sample_dir, "documents", "doc_id", "text")), 50
    )
    assert (
        dict(
            collect_sorted_rows(
                queries.deduplicated_lines(spark, sample_dir), "doc_id", "text"
            )
        )
        == expected
    )
