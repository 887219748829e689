"""Test edit-distance matching against a dynamic programming reference. The benchmark items here are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import substring_distance
from tests.llm.corpora import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from undertone.llm import queries
from undertone.llm.decontamination import (
    LeakSearch,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from undertone.llm.edit_matching import EditMatcher, min_substring_distance
from undertone.llm.texts import TextNormalizer

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the old town of Examplia?"


@settings(deadline=None)
@given(st.text("ab中", min_size=1, max_size=80), st.text("ab中", max_size=100))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == substring_distance(pattern, text)


def test_prefilter_keeps_all_matches_within_max_edits():
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("abcdefgh", k=rng.randint(7, 40))) for _ in range(14)
    ]
    max_edits = [i % 7 for i in range(len(patterns))]
    matcher = EditMatcher(patterns, max_edits)
    for _ in range(1500):
        i = rng.randrange(len(patterns))
        text = patterns[i]
        for _ in range(max_edits[i] + rng.randint(0, 1)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "z"])
                + text[pos + rng.randint(0, 1) :]
            )
        text = "h" * rng.randint(0, 3) + text + "g" * rng.randint(0, 3)
        distance = substring_distance(patterns[i], text)
        assert dict(matcher.search(text)).get(i) == (
            distance if distance <= max_edits[i] else None
        )


def test_finds_fuzzy_matches_in_edge_case_rows(spark):
    items = [
        (1, QUESTION),
        (2, QUESTION.upper()),
        (3, "Yes!"),
        (4, None),
        (5, "?!"),
        (None, prose(9, 20)),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    edited = "WHICH  rivers flow\nthrough the 'old' twon of Examplia"
    rows = [
        (1, f"{prose(1, 100_000)} {QUESTION}"),
        (2, edited),
        (2, edited),
        (2, "clean"),
        (3, QUESTION[:30]),
    ]
    rows += [
        (4, "yes"),
        (5, "yes, but more"),
        (6, None),
        (7, ""),
        (None, f"{QUESTION} {prose(9, 20)}"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    leaks_df = find_leaks(input_df, benchmark_df, LeakSearch(block_chars=60))
    assert collect_sorted_rows(leaks_df) == [
        (None, None, 0),
        (None, 1, 0),
        (1, 1, 0),
        (2, 1, 4),
        (2, 1, 4),
        (4, 3, 0),
    ]
    contaminated_df = mark_contaminated(input_df, benchmark_df).filter("contaminated")
    expected = [(None, 2, 0), (1, 1, 0), (2, 1, 4), (2, 1, 4), (4, 1, 0)]
    assert (
        collect_sorted_rows(contaminated_df, "doc_id", "n_items", "edit_distance")
        == expected
    )
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (3,), (5,), (6,), (7,)]


def test_short_distinctive_items_require_exact_match(spark):
    chinese = "请问哪一条河流经过示例国最古老的那座城"
    short_chinese = "示例国首都在哪"
    thai = "เมืองหลวงของใคร"
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, f"{chinese}？"),
            (2, short_chinese),
            (3, thai),
            (4, "是的"),
            (5, "of the"),
        ],
    )
    texts = [
        f"他问道{chinese}我不知道",
        chinese,
        f"他问道{chinese.replace('河', '江')}",
        f"那么{short_chinese}呢",
    ]
    texts += [f"ถาม{thai}นะ", "是的我知道", "one of the rivers", "是的"]
    leaks_df = find_leaks(documents(spark, [*enumerate(texts)]), benchmark_df)
    assert collect_sorted_rows(leaks_df) == [
        (0, 1, 0),
        (1, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
        (7, 4, 0),
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, {1: QUESTION}), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        mark_contaminated(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    normalize = TextNormalizer(keep_digits=True).fold
    items = [normalize(text) for _, text in read_table_rows(sample_dir, "benchmark")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    distances = dict(
        collect_sorted_rows(
            queries.contamination_marks(spark, sample_dir), "doc_id", "edit_distance"
        )
    )
    assert distances.keys() == texts.keys() and 0 in distances.values()
    for doc_id, distance in distances.items():
        assert (distance == 0) == any(item in texts[doc_id] for item in items)
        assert not distance or distance == min(
            min_substring_distance(item, texts[doc_id]) for item in items
        )
