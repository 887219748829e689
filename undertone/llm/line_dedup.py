"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

1. Identify each line by its 128-bit hash. A unique line cannot be part of a duplicate run, so unique
   lines split a document into *spans* (the ``stretch`` column) of lines that all occur more than once.
2. Among identical spans, mark all but the first as full duplicates. Only one representative reaches
   the next step, regardless of how many times a document is duplicated.
3. Sort the suffixes of the remaining spans. Those that start with the same run of lines form a longest
   common prefix (LCP) interval, in which all but the earliest occurrence are duplicates.
4. Count short runs directly. Their duplicates are removed if they are frequent lines or entire texts.
5. Merge overlapping or adjacent duplicates into maximal runs and remove them from the texts.

Line ids are shuffled in place of text until the last step, which shuffles the texts at most once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from undertone.llm.frames import document_key, temp_column_name, with_group_aggregates
from undertone.llm.suffix_array import suffix_array
from undertone.operators.numbering import number_rows
from undertone.operators.selection import first_per_key
from undertone.operators.skew import salted_join
from undertone.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_table,
)

MIN_RUN_CHARS = 50
# Two short lines can match by chance; a line that occurs three or more times is treated as boilerplate.
FREQUENT_LINE_THRESHOLD = 3


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
    runs_column: str | None = "removed_runs",
    min_occurrences: int = FREQUENT_LINE_THRESHOLD,
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run, unless the match may be coincidental.

    A duplicate is removed if it has at least ``min_chars`` characters. A shorter one is removed if it is
    an entire text, or a line with a letter or digit that occurs at least ``min_occurrences`` times in total.

    Occurrences are ordered by document id, then by start position. Lines are split on ``\\n`` and
    compared after trimming spaces, tabs and carriage returns. Blank lines don't interrupt a run and
    are removed only if the lines on both sides are. A line with no letters or digits, such as ``}``, is
    kept unless it is part of a removed run. With ``min_chars=1``, every duplicate line is removed.

    Returns all rows and columns, with the text rewritten. Unless it is ``None``, ``runs_column`` is
    added or replaced with the zero-based ``first`` and ``last`` line numbers of each removed run.

    Null text stays null, and fully duplicated text becomes empty. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    key = document_key(id_column, text_column)
    text = F.col(text_column)
    lines = scratch_table(
        _explode_lines(documents.select(key.alias("doc"), text.alias("text")))
    )
    short_text_line_count = F.when(
        F.col("whole") & (F.col("chars") < min_chars), F.size("lines")
    )
    spans, max_lines = materialize_with_metric(
        _find_repeated_spans(lines), F.max(short_text_line_count)
    )
    short_duplicates = _find_short_duplicates(
        _enumerate_short_runs(spans, min_chars, max_lines or 1), min_occurrences
    )
    runs = scratch_table(
        _merge_into_runs(
            _find_long_duplicates(spans, min_chars).union(short_duplicates)
        )
    )

    temp_column = temp_column_name(documents)
    removed_runs = F.coalesce(F.col(temp_column)["runs"], F.array())
    joined = documents.join(
        runs.select(F.struct("*").alias(temp_column)),
        key == F.col(temp_column)["doc"],
        "left",
    )
    deduplicated = joined.withColumn(text_column, _remove_runs(text, removed_runs))
    return (
        deduplicated.withColumn(runs_column, removed_runs)
        if runs_column
        else deduplicated
    ).drop(temp_column)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``place`` indexes non-blank lines; ``number`` indexes all lines."""
    trimmed = r"transform(split(text, '\n'), (line, number) -> struct(btrim(line, ' \t\r') AS line, number))"
    non_blank = documents.selectExpr(
        "doc", f"filter({trimmed}, it -> it.line != '') AS lines"
    )
    # An inner explode would make the planner split each text a second time, to filter out empty arrays.
    exploded = non_blank.withColumn("n_lines", F.size("lines")).selectExpr(
        "doc", "n_lines", "posexplode_outer(lines)"
    )
    return exploded.filter("pos IS NOT NULL").selectExpr(
        "doc",
        "n_lines",
        "pos AS place",
        "col.number",
        "unhex(md5(col.line)) AS line_id",
        "char_length(col.line) AS chars",
        r"col.line RLIKE r'[\p{L}\p{N}]' AS has_word",
    )


def _find_repeated_spans(lines: DataFrame) -> DataFrame:
    """Find maximal spans of consecutive non-unique lines. ``whole`` flags spans that cover an entire text."""
    repeated_ids = (
        lines.groupBy("line_id").count().filter("count > 1").select("line_id")
    )
    repeated_lines = salted_join(
        lines, repeated_ids, ["line_id"], "left_semi", spread_by="doc"
    )
    # dense_rank and collect_set count each line once, even if its document appears in several input rows.
    span_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy("doc").orderBy("place")
    )
    return (
        repeated_lines.withColumn("stretch", span_id)
        .groupBy("doc", "stretch", "n_lines")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place, number, line_id, chars, has_word))) AS lines"
            )
        )
        .selectExpr("doc", "stretch", "lines", "size(lines) = n_lines AS whole")
        .withColumn("chars", _total_chars("lines"))
    )


def _total_chars(lines_column: str) -> Column:
    return F.expr(f"aggregate({lines_column}, 0L, (total, line) -> total + line.chars)")


def _enumerate_short_runs(
    spans: DataFrame, min_chars: int, max_lines: int
) -> DataFrame:
    """Return every run of up to ``max_lines`` repeated lines with fewer than ``min_chars`` characters."""
    slice_expr = (
        f"if(line.chars < {min_chars:d}, slice(lines, at + 1, {max_lines:d}), NULL)"
    )
    return (
        spans.selectExpr("doc", "lines", "if(whole, size(lines), 0) AS n_lines")
        .selectExpr(
            "doc",
            "n_lines",
            f"explode(transform(lines, (line, at) -> {slice_expr})) AS onward",
        )
        .selectExpr(
            "doc",
            "n_lines",
            "explode(transform(onward, (line, at) -> slice(onward, 1, at + 1))) AS run",
        )
        .filter(_total_chars("run") < min_chars)
        .selectExpr(
            "doc",
            "struct(run[0].place, run[0].number) AS first",
            "struct(element_at(run, -1).place, element_at(run, -1).number) AS last",
            "run.line_id AS line_ids",
            "size(run) = n_lines AS whole",
            "size(run) = 1 AND run[0].has_word AS line_with_word",
        )
    )


def _find_short_duplicates(runs: DataFrame, min_occurrences: int) -> DataFrame:
    """Find short duplicate runs that are entire texts or frequent lines containing a letter or digit."""
    located = runs.withColumns({"start": F.struct("doc", "first"), "one": F.lit(1)})
    counted = with_group_aggregates(
        located,
        ["line_ids"],
        "start",
        earliest=(F.min, "start"),
        n_copies=(F.sum, "one"),
    )
    is_frequent = F.col("line_with_word") & (F.col("n_copies") >= min_occurrences)
    return (
        counted.filter("start != earliest")
        .filter(F.col("whole") | is_frequent)
        .select("doc", "first", "last")
    )


def _find_long_duplicates(spans: DataFrame, min_chars: int) -> DataFrame:
    """Return (``doc``, ``first``, ``last``) line ranges that together cover all long duplicate runs."""
    long_spans = spans.filter(F.col("chars") >= min_chars)
    candidates = long_spans.selectExpr(
        "doc", "stretch", "lines", "lines.line_id AS line_ids"
    )
    earliest = first_per_key(candidates, ["line_ids"], ["doc", "stretch"])
    originals = materialize(
        earliest.selectExpr(
            "doc", "stretch", "lines", "monotonically_increasing_id() sequence"
        )
    )
    duplicate_spans = candidates.join(
        originals, ["doc", "stretch"], "left_anti"
    ).selectExpr(
        "doc",
        "struct(lines[0].place, lines[0].number) AS first",
        "struct(element_at(lines, -1).place, element_at(lines, -1).number) AS last",
    )

    lines = originals.selectExpr(
        "doc", "sequence", "size(lines) AS size", "posexplode(lines)"
    ).selectExpr(
        "doc", "sequence", "pos AS position", "size - pos AS remaining", "col.*"
    )
    suffixes = suffix_array(lines.withColumnRenamed("line_id", "symbol"))
    runs = _find_minimal_runs(lines, min_chars).join(suffixes, ["sequence", "position"])
    return duplicate_spans.union(_find_lcp_interval_duplicates(runs))


def _find_minimal_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Find the shortest runs of at least ``min_chars`` characters that start or end at each line.

    Any run that meets the threshold is a union of these minimal runs, so no others need to be looked up.
    """
    sequence_window = Window.partitionBy("sequence")
    forward_window = sequence_window.orderBy("chars_before").rangeBetween(
        0, min_chars - 1
    )
    backward_window = sequence_window.orderBy("chars_through").rangeBetween(
        1 - min_chars, 0
    )

    def aggregate_run(window: Window) -> Column:
        return F.struct(
            F.min("position").over(window).alias("position"),
            F.min("line").over(window).alias("first"),
            F.max("line").over(window).alias("last"),
            F.sum("chars").over(window).alias("chars"),
        )

    return (
        lines.withColumn(
            "chars_through", F.sum("chars").over(sequence_window.orderBy("position"))
        )
        .withColumns(
            {
                "chars_before": F.expr("chars_through - chars"),
                "line": F.struct("place", "number"),
            }
        )
        .withColumn(
            "runs",
            F.array(aggregate_run(forward_window), aggregate_run(backward_window)),
        )
        .select("doc", "sequence", F.inline("runs"))
        .filter(F.col("chars") >= min_chars)
        .distinct()
    )


def _find_lcp_interval_duplicates(runs: DataFrame) -> DataFrame:
    """Return all runs except the earliest in each LCP interval.

    In suffix order, a run of n lines starts a new interval if its LCP with the previous suffix is
    shorter than n lines. The running count of interval starts serves as the interval id.
    """
    with_length = runs.withColumn("n_lines", F.expr("last.place - first.place + 1"))
    flagged = with_length.selectExpr(
        "doc", "first", "last", "n_lines", "index", "int(lcp < n_lines) AS opens"
    )
    members = number_rows(materialize(flagged), ["n_lines"], ["index"], weight="opens")
    earliest = first_per_key(members, ["n_lines", "row_index"], ["doc", "first"])
    return members.select("doc", "first", "last").join(
        earliest, ["doc", "first", "last"], "left_anti"
    )


def _merge_into_runs(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicates into ``runs``, a sorted array of line ranges."""
    doc_window = Window.partitionBy("doc").orderBy("first", "last")
    max_previous_end = F.max("last.place").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("after_gap", F.col("first.place") > max_previous_end + 1)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.expr(
                "struct(min(first.number) AS first, max(last.number) AS last) AS bounds"
            )
        )
        .groupBy("doc")
        .agg(F.expr("sort_array(collect_list(bounds)) AS runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def build_mask_segment(run: Column, index: Column) -> Column:
        segment_start = F.coalesce(F.get(runs, index - 1)["last"] + 1, F.lit(0))
        n_retained = run["first"] - segment_start
        n_removed = run["last"] - run["first"] + 1
        return F.concat(
            F.array_repeat(F.lit(False), n_retained),
            F.array_repeat(F.lit(True), n_removed),
        )

    drop_mask = F.flatten(F.transform(runs, build_mask_segment))
    retained = F.zip_with(
        F.split(text, "\n"),
        drop_mask,
        lambda line, drop: F.when(~drop.eqNullSafe(True), line),
    )
    return F.when(F.size(runs) == 0, text).otherwise(F.array_join(retained, "\n"))
