"""End-to-end tests for the corpus CLI commands. All pages, labels and chat turns here are synthetic."""

from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import prose
from undertone.cli import main
from undertone.llm.commands import COMMANDS
from undertone.llm.queries import TOKENIZER_FILE


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / str(i)) for i in count())


@pytest.fixture
def table(spark, paths):
    def write_table(schema: str, rows: list[tuple]) -> str:
        make_df(spark, schema, rows).write.parquet(path := next(paths))
        return path

    return write_table


@pytest.fixture
def run(spark, paths):
    def run_command(*args: str) -> str:
        main([*args, "--output", path := next(paths)], COMMANDS)
        return path

    return run_command


def test_commands_chain_from_pages_to_token_sequences(spark, table, run, tokenizer_dir):
    first_text, shared_text, second_text, leaked_text = (
        prose(seed, 20) for seed in range(4)
    )
    articles = [
        f"<p>{first_text}<p>{shared_text}",
        f"<p>{first_text}<p>{shared_text}",
        f"<p>{shared_text}<p>{second_text}",
        f"<p>{leaked_text}",
    ]
    rows = [
        (n, f"https://a.example/{n}", f"<nav>Home</nav><article>{text}")
        for n, text in enumerate(articles)
    ]
    tokenizer_file = f"{tokenizer_dir}/{TOKENIZER_FILE}"

    docs_path = run(
        "extract_texts", table("page_id long, url string, html string", rows)
    )
    docs_path = run("remove_repeated_lines", run("drop_near_duplicates", docs_path))
    docs_path = run(
        "drop_contaminated",
        docs_path,
        table("item_id long, text string", [(1, leaked_text)]),
    )
    (sequence,) = spark.read.parquet(
        run("pack_sequences", docs_path, tokenizer_file, "--end-id", "7")
    ).collect()

    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    decode = Tokenizer.from_file(tokenizer_file).decode
    texts = {
        doc_id: decode(ids[offset : offset + length - 1])
        for offset, length, doc_id, _ in sequence.pieces
    }
    assert texts == {0: f"{first_text}\n{shared_text}", 2: second_text} and ids[-1] == 7


def test_classifiers_train_on_separate_labelled_table(spark, table, run):
    example = ("http://a.example", "some words", True, "en", True)
    train_path = table(
        "url string, text string, blocked boolean, lang string, toxic boolean",
        [example],
    )
    docs_path = table("url string, text string", [("http://b.example", "more words")])
    for command in ("judge_urls", "identify_languages", "score_toxicity"):
        docs_path = run(command, docs_path, train_path)
    (row,) = spark.read.parquet(docs_path).collect()
    assert (row.verdict, row.lang_pred) == ("block", "en") and row.toxicity > 0.5


def test_groups_embeddings_and_formats_chats(spark, table, run):
    vectors_path = table(
        "vec_id long, embedding array<double>",
        [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, 1.0])],
    )
    groups_df = spark.read.parquet(
        run("group_embeddings", vectors_path, "--threshold", "0.85")
    )
    assert collect_sorted_rows(groups_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    turns_path = table(
        "conv_id long, turn int, role string, text string", [(1, 0, "assistant", "ok")]
    )
    chats_df = spark.read.parquet(run("format_chats", turns_path))
    assert collect_sorted_rows(chats_df, "formatted") == [
        ("<|im_start|>assistant<|im_sep|>ok<|im_end|>",)
    ]
