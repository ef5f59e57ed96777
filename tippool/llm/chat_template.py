"""Format chat turns as training text with a loss mask, and parse both back, without Python UDFs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tippool.llm.corpus import let, text_or_empty

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped so they cannot inject a delimiter or ``reserved`` special token.
    Escaping inserts a backslash after the token's first character and doubles existing backslashes.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        delimiters = self.turn_start, self.role_end, self.turn_end
        if len(set(delimiters)) < 3 or any(
            len(token) < 2 or "\\" in token for token in self.control_strings
        ):
            raise ValueError(
                "Control strings must differ, and have two characters and no \\."
            )
        for delimiter in delimiters:
            for other in self.control_strings:
                if _can_overlap(delimiter, other) or _can_overlap(other, delimiter):
                    raise ValueError(
                        f"{delimiter!r} and {other!r} can overlap, which is ambiguous."
                    )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _can_overlap(first: str, second: str) -> bool:
    """Check whether ``second`` is a proper substring of ``first`` or can start inside it."""
    starts_inside = any(second.startswith(first[i:]) for i in range(1, len(first)))
    return starts_inside or (first != second and second in first)


def collect_turns(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Collect ``turn``, ``role`` and ``text`` rows into ``turns`` per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, which spreads a very large conversation across
    tasks. Concatenating the formatted parts in order gives the full formatted conversation. Turns
    with a null number form a null part, which comes last. Null roles and texts become empty
    strings, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    turn = struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    sorted_turns = sort_array(collect_list(struct("turn", turn.alias("said"))))
    with_part_df = turns_df.withColumn("part", expr(f"turn DIV {turns_per_part}"))
    group_keys = ("conv_id", "part")
    # Map-side aggregation doesn't shrink lists, so repartition first and collect after the shuffle.
    return (
        with_part_df.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(sorted_turns["said"].alias("turns"))
    )


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns`` with the ``formatted`` text and the ``loss_spans`` to train on.

    Each turn of the trained role gets a span over its escaped text, excluding delimiters: a
    zero-based ``start`` and a ``length``, in UTF-8 bytes. Null roles and texts are treated as
    empty; null ``turns`` produces null outputs.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(text_or_empty(turn[name])) for name in ("role", "text")
        )
        return struct(
            concat(lit(template.turn_start), role, lit(template.role_end)).alias(
                "head"
            ),
            text.alias("body"),
            turn["role"].eqNullSafe(template.trained_role).alias("trained"),
        )

    rendered_turns = col("turns")
    turn_end = lit(template.turn_end)
    turn_strings = transform(
        rendered_turns, lambda turn: concat(turn["head"], turn["body"], turn_end)
    )
    return (
        chats_df.withColumn("turns", transform("turns", render_turn))
        .withColumn("formatted", array_join(turn_strings, ""))
        .withColumn(
            "loss_spans",
            _compute_loss_spans(rendered_turns, len(template.turn_end.encode())),
        )
        .drop("turns")
    )


def _compute_loss_spans(rendered_turns: Column, turn_end_bytes: int) -> Column:
    def byte_length(turn: Column) -> Column:
        return octet_length(turn["head"]) + octet_length(turn["body"]) + turn_end_bytes

    def build_span(turn: Column, end_offset: Column) -> Column:
        length = octet_length(turn["body"])
        fields = (end_offset - turn_end_bytes - length).alias("start"), length.alias(
            "length"
        )
        return when(turn["trained"], struct(*fields))

    return array_compact(
        zip_with(
            rendered_turns,
            _prefix_sums(transform(rendered_turns, byte_length)),
            build_span,
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since each array append would copy the array."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(exponents, values, scan_step)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into turns; the exact inverse of ``format_chats``."""

    def parse_turn(turn_string: Column) -> Column:
        role_and_text = substr(turn_string, lit(len(template.turn_start) + 1))
        return let(
            split(role_and_text, re.escape(template.role_end), 2),
            lambda parts: struct(
                template.unescape(parts[0]).alias("role"),
                template.unescape(parts[1]).alias("text"),
            ),
        )

    turn_strings = split(formatted, re.escape(template.turn_end))
    return transform(array_remove(turn_strings, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and joined without a separator."""

    def concat_spans(encoded: Column) -> Column:
        parts = transform(
            loss_spans, lambda span: encoded.substr(span["start"] + 1, span["length"])
        )
        return array_join(parts.cast("array<string>"), "")

    return ChatTemplate.unescape(let(formatted.cast("binary"), concat_spans))
