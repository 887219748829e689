"""Turning rows of chat turns into training texts with a loss mask, in built-in expressions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.operators.numbering import number_rows
from undertone.operators.skew import salted_join
from undertone.sources.scratch import scratch_table

TURNS_PER_PART = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a block of turns: ``start role role_end text joint text ... end``.

    ``reserved`` are further strings that a tokenizer could take for control tokens. Inside texts and
    roles, every mark and reserved string gets a backslash after its first character, and
    backslashes are doubled. So no text can forge a turn, and the turns can be read back exactly.
    """

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.marks, *self.reserved)
        ):
            raise ValueError(
                "control strings need at least two characters, and no backslash"
            )
        inner = "".join(mark[1:] for mark in self.marks)
        nested = sum(
            mark.startswith(other) for mark in self.marks for other in self.marks
        ) > len(self.marks)
        if nested or any(mark[0] in inner for mark in self.marks):
            raise ValueError(
                "no mark may start with another, or hold any mark's first character further on"
            )

    @property
    def marks(self) -> tuple[str, ...]:
        return self.start, self.role_end, self.joint, self.end

    def escape(self, text: Column) -> Column:
        controls = "|".join(map(re.escape, ("\\", *self.marks, *self.reserved)))
        return F.regexp_replace(text, f"(?s)(?={controls}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each original turn, parsed from a formatted text."""

        def turns_of(block: Column) -> Column:
            role = self.unescape(F.substring_index(block, self.role_end, 1))
            body = F.substring_index(
                F.substring_index(block, self.role_end, -1), self.end, 1
            )
            texts = F.split(body, re.escape(self.joint))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, index: index > 0
        )
        return F.flatten(F.transform(blocks, turns_of))

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing between the turns."""
        pieces = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(pieces, ""))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Adjacent turns of one role merge into one block. Returns ``conv_id``, ``part`` (from 0),
    ``n_parts``, the ``formatted`` text, ``n_blocks`` and ``loss_spans``: the ``start`` (from 0) and
    ``length`` in code points of each text of a trained role.

    A conversation is one row unless it has more than ``turns_per_part`` turns. Then it is cut into
    consecutive parts, each a well-formed chat, so that no task gathers all of it.

    A null text or role is empty. Turns with equal numbers are ordered by role and text, and null
    numbers come last. Repeated rows are all kept. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sortable = F.struct(
        F.isnull("turn").alias("unnumbered"), F.col("turn").cast("long"), role, text
    )
    keyed = turns.select(
        F.struct("conv_id").alias("conversation"), sortable.alias("turn")
    )
    return (
        _assign_parts(keyed, turns_per_part)
        .groupBy("conversation", "part", "n_parts")
        .agg(
            _merge_adjacent_turns(F.sort_array(F.collect_list("turn"))).alias("blocks")
        )
        .withColumn(
            "segments", _build_segments(F.col("blocks"), template, trained_roles)
        )
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            F.expr(
                "array_join(transform(segments, it -> it.before || it.text || it.after), '') AS formatted"
            ),
            F.size("blocks").alias("n_blocks"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only the turns of oversized conversations are numbered for that."""
    sizes = turns.groupBy("conversation").count()
    oversized = scratch_table(
        sizes.filter(F.col("count") > turns_per_part).select("conversation")
    )
    in_one_part = ("conversation", "turn", "0L AS part", "1L AS n_parts")
    if oversized.isEmpty():
        return turns.selectExpr(*in_one_part)
    ordinary = salted_join(
        turns, oversized, ["conversation"], "left_anti", spread_by="turn"
    )
    long = salted_join(
        turns, oversized, ["conversation"], "left_semi", spread_by="turn"
    )
    cut = number_rows(long, ["conversation"], ["turn"]).selectExpr(
        "conversation",
        "turn",
        f"(row_index - 1) DIV {turns_per_part:d} AS part",
        f"(n_total - 1) DIV {turns_per_part:d} + 1 AS n_parts",
    )
    return ordinary.selectExpr(*in_one_part).unionByName(cut)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Blocks of a ``role`` and the ``texts`` of its adjacent turns."""

    def add(blocks: Column, turn: Column) -> Column:
        def ending_with(earlier: Column, texts: Column) -> Column:
            return F.array_append(
                earlier, F.struct(turn["role"].alias("role"), texts.alias("texts"))
            )

        last = F.get(blocks, F.size(blocks) - 1)
        all_but_last = F.slice(blocks, 1, F.size(blocks) - 1)
        continued = ending_with(
            all_but_last, F.array_append(last["texts"], turn["text"])
        )
        return F.when(last["role"] == turn["role"], continued).otherwise(
            ending_with(blocks, F.array(turn["text"]))
        )

    return F.aggregate(
        turns, F.array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _build_segments(
    blocks: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Each turn's escaped ``text``, the marks ``before`` and ``after`` it, and whether it is ``trained``."""

    def of_block(block: Column) -> Column:
        opening = F.concat(
            F.lit(template.start),
            template.escape(block["role"]),
            F.lit(template.role_end),
        )
        return F.transform(
            block["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, opening).otherwise(template.joint).alias("before"),
                template.escape(text).alias("text"),
                F.when(index == F.size(block["texts"]) - 1, template.end)
                .otherwise("")
                .alias("after"),
                block["role"].isin(list(trained_roles)).alias("trained"),
            ),
        )

    return F.flatten(F.transform(blocks, of_block))


def _compute_loss_spans(segments: Column) -> Column:
    def advance(seen: Column, segment: Column) -> Column:
        start = seen["end"] + F.length(segment["before"])
        length = F.length(segment["text"])
        with_span = F.array_append(
            seen["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length + F.length(segment["after"])).alias("end"),
            F.when(segment["trained"], with_span)
            .otherwise(seen["spans"])
            .alias("spans"),
        )

    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<end: int, spans: array<struct<start: int, length: int>>>"
    )
    return F.aggregate(segments, nothing, advance, lambda seen: seen["spans"])
