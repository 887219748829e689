"""Benchmark decontamination: find documents containing exact or fuzzy matches of test items.

Benchmark items are sent to the tasks in blocks of bounded size, so the search never shuffles documents.
Benchmarks of any size are supported; each additional block costs one more scan of the corpus.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.edit_matching import EditMatcher
from undertone.llm.frames import (
    broadcast_if_small,
    document_key,
    sanitize_utf8,
    temp_column_name,
)
from undertone.llm.texts import TextNormalizer, iter_texts, release_memory
from undertone.operators.numbering import number_rows
from undertone.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_table,
)

# Weight of one character relative to space-delimited alphabetic text, keyed by Unicode name prefix.
_SCRIPT_WEIGHTS = {
    (
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "HANGUL SYLLABLE",
        "YI SYLLABLE",
    ): 3,
    ("THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN"): 2,
}


@dataclass(frozen=True)
class LeakSearch:
    """Matching thresholds and block size for benchmark leak detection.

    Matching is case-insensitive, and each run of non-alphanumeric characters collapses to one space.
    An item of normalized length n is a leak if it occurs with at most ``error_rate * n`` edits.
    Items shorter than ``min_item_chars`` must match exactly. They still match as substrings if their
    weighted length reaches that minimum, counting a Chinese, Japanese or Korean character as three and a
    Thai, Lao, Khmer, Burmese or Tibetan character as two. The rest would produce false positives, so they
    must match an entire document. A task holds up to ``block_chars`` characters of items, plus one item.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 1_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and less than 1")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearch = LeakSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and ``edit_distance`` for each document row and matching item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated by normalized text,
    keeping the smallest id. Documents and items with null text or no alphanumeric characters never match.
    """
    leaks = _find_leaks_by_key(
        documents, F.col(id_column), benchmark, config, text_column
    )
    return leaks.withColumnRenamed("doc", id_column)


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearch = LeakSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items`` and the minimum ``edit_distance`` (null if no match).

    Each row is matched on its own text as in ``find_leaks``, even if its id is null or duplicated. All
    rows are preserved; existing columns with these names are overwritten.
    """
    key = document_key(id_column, text_column)
    temp_column = temp_column_name(documents)
    leak_stats = F.struct(
        "doc",
        F.expr("count(*) AS n_items"),
        F.expr("min(edit_distance) AS edit_distance"),
    )
    by_document = (
        _find_leaks_by_key(documents, key, benchmark, config, text_column)
        .distinct()
        .groupBy("doc")
    )
    summary = broadcast_if_small(
        materialize(by_document.agg(leak_stats.alias(temp_column)).select(temp_column))
    )
    output_columns = {
        "contaminated": F.col(temp_column).isNotNull(),
        "n_items": F.coalesce(F.col(temp_column)["n_items"], F.lit(0)),
        "edit_distance": F.col(temp_column)["edit_distance"],
    }
    return (
        documents.join(summary, key == F.col(temp_column)["doc"], "left")
        .withColumns(output_columns)
        .drop(temp_column)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearch = LeakSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` matches and return the rest unchanged."""
    key = document_key(id_column, text_column)
    temp_column = temp_column_name(documents)
    leak_keys = _find_leaks_by_key(
        documents, key, benchmark, config, text_column
    ).select(F.col("doc").alias(temp_column))
    return documents.join(
        broadcast_if_small(leak_keys), key == F.col(temp_column), "left_anti"
    )


def _find_leaks_by_key(
    documents: DataFrame,
    key: Column,
    benchmark: DataFrame,
    config: LeakSearch,
    text_column: str,
) -> DataFrame:
    texts = documents.select(key.alias("doc"), sanitize_utf8(text_column).alias("text"))
    matches = (
        texts.select("doc", F.inline(_match_items(items, config)))
        for items in _iter_item_blocks(benchmark, config)
    )
    return reduce(DataFrame.unionByName, map(scratch_table, matches))


def _iter_item_blocks(
    benchmark: DataFrame, config: LeakSearch
) -> Iterator[dict[str, int | None]]:
    """Yield blocks that map distinct normalized items to their ids. Always yields at least one block."""

    @F.arrow_udf("string")
    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = TextNormalizer(keep_digits=True)
        for texts in batches:
            yield pa.array(map(normalizer.fold, iter_texts(texts)), pa.string())

    normalized = benchmark.select(
        F.col("item_id").cast("long"), normalize(sanitize_utf8("text")).alias("item")
    )
    items = (
        normalized.groupBy("item")
        .agg(F.min("item_id").alias("item_id"))
        .filter("item != ''")
    )
    numbered = number_rows(items, [], ["item"], weight="length(item)")
    block_expr = F.expr(f"(row_index - length(item)) DIV {config.block_chars:d}")
    blocks, max_block_id = materialize_with_metric(
        numbered.withColumn("block", block_expr), F.max("block")
    )
    for block_id in range((max_block_id or 0) + 1):
        yield dict(
            blocks.filter(F.col("block") == block_id)
            .select("item", "item_id")
            .collect()
        )


def _weighted_length(item: str) -> int:
    names = (unicodedata.name(char, "") for char in item)
    return sum(
        next(
            (n for scripts, n in _SCRIPT_WEIGHTS.items() if name.startswith(scripts)), 1
        )
        for name in names
    )


def _edit_budget(item: str, config: LeakSearch) -> int | None:
    """Return the maximum edits for a substring match, or None if even an exact match could be coincidental."""
    if len(item) >= config.min_item_chars:
        return int(config.error_rate * len(item))
    return 0 if _weighted_length(item) >= config.min_item_chars else None


def _match_items(item_ids: dict[str, int | None], config: LeakSearch) -> Column:
    """Return an array column of the items from one block that occur in the ``text`` column."""
    match_type = pa.struct([("item_id", pa.int64()), ("edit_distance", pa.int32())])

    @F.arrow_udf("array<struct<item_id: long, edit_distance: int>>")
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = TextNormalizer(keep_digits=True)
        budgets = {
            item: budget
            for item in item_ids
            if (budget := _edit_budget(item, config)) is not None
        }
        patterns = list(budgets)
        matcher = EditMatcher(patterns, list(budgets.values()))

        def match_text(text: str) -> list[tuple[int | None, int]]:
            matches = [
                (item_ids[patterns[pattern_idx]], distance)
                for pattern_idx, distance in matcher.search(text)
            ]
            is_short_item = (
                len(text) < config.min_item_chars
                and text in item_ids
                and text not in budgets
            )
            return [*matches, (item_ids[text], 0)] if is_short_item else matches

        for texts in batches:
            yield pa.array(
                [match_text(normalizer.fold(text)) for text in iter_texts(texts)],
                pa.list_(match_type),
            )
        release_memory()

    return match_batches("text")
