"""Normalize chat records in various JSON layouts to canonical turns with built-in expressions only.

A record's schema is its set of field paths, such as ``messages[].role``, and its fingerprint is
the hash of those paths. Each distinct fingerprint is matched once to a declared ``Layout``, and
the mapping is joined back to the records. To support another layout, declare it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    flatten,
    lit,
    map_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tippool.llm.corpus import text_or_empty
from tippool.operators.skew.joins import broadcast_if_small
from tippool.storage.scratch import materialize

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Maximum nesting depth to traverse; anything deeper is treated as a single field.
_MAX_DEPTH = 6


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed role, built from ``fields`` and omitted if all are missing.

    Non-empty fields are joined with a blank line.
    """

    role: str
    fields: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        field_values = array_compact(
            F.array(*(_extract_string(record, path) for path in self.fields))
        )
        turn = _turn_struct(
            lit(self.role), array_join(array_remove(field_values, ""), "\n\n")
        )
        return array_compact(F.array(when(size(field_values) > 0, turn)))


@dataclass(frozen=True)
class ArrayTurns:
    """One turn per element of ``array``. ``role`` and ``text`` are paths within the element."""

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def build_turn(element: Column) -> Column:
            role = _extract_string(element, self.role)
            role_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _turn_struct(
                coalesce(*role_cases, role), _extract_string(element, self.text)
            )

        return transform(_extract_array(record, self.array), build_turn)


@dataclass(frozen=True)
class Layout:
    """Maps records that have all ``required`` paths to the turns from ``parts``, in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldTurn | ArrayTurns, ...]


_SYSTEM_TURN = FieldTurn("system", ("system", "system_prompt"))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _single_turn_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        FieldTurn("user", prompt_fields),
        FieldTurn("assistant", (response_field,)),
    )
    return Layout(name, (prompt_fields[0], response_field), parts)


def _multi_turn_layout(name: str, turns: ArrayTurns) -> Layout:
    required = f"{turns.array}[].{turns.role}", f"{turns.array}[].{turns.text}"
    return Layout(name, required, (_SYSTEM_TURN, turns))


# In priority order: the first layout that matches a schema is used.
LAYOUTS = (
    _multi_turn_layout(
        "message_parts", ArrayTurns("messages", "role", "content[].text")
    ),
    _multi_turn_layout("messages", ArrayTurns("messages", "role", "content")),
    _multi_turn_layout(
        "speakers", ArrayTurns("conversations", "from", "value", _ROLE_ALIASES)
    ),
    _multi_turn_layout(
        "content_parts", ArrayTurns("contents", "role", "parts[].text", _ROLE_ALIASES)
    ),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question",), "answer"),
)


def build_schema_catalog(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per JSON schema in ``record``: ``fingerprint``, ``paths``, ``n_records`` and
    ``layout``, which is null if no layout matches."""
    paths_df = records_df.select(
        extract_field_paths(try_parse_json("record")).alias("paths")
    )
    schemas_df = paths_df.groupBy(xxhash64("paths").alias("fingerprint")).agg(
        first("paths").alias("paths"), count("*").alias("n_records")
    )
    layout_matches = (
        when(size(array_except(lit([*layout.required]), "paths")) == 0, layout.name)
        for layout in layouts
    )
    return schemas_df.withColumn("layout", coalesce(*layout_matches))


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON string column ``record`` with ``fingerprint``, ``layout`` and ``turns``.

    A null role or text within a turn becomes an empty string. Null, malformed and unmatched
    records are kept, with a null layout and null turns. Records are shuffled only if the
    fingerprint-to-layout mapping is too large to broadcast.
    """
    matched_schemas_df = build_schema_catalog(records_df, layouts).filter(
        "layout IS NOT NULL"
    )
    lookup_df = broadcast_if_small(
        materialize(matched_schemas_df.select("fingerprint", "layout"), "chat-schemas")
    )
    parsed_df = records_df.drop("layout").withColumn("record", try_parse_json("record"))
    record = col("record")
    fingerprinted_df = parsed_df.withColumn(
        "fingerprint", xxhash64(extract_field_paths(record))
    )
    turn_cases = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(record) for part in layout.parts)),
        )
        for layout in layouts
    )
    joined_df = fingerprinted_df.join(lookup_df, "fingerprint", "left")
    return joined_df.withColumn("turns", coalesce(*turn_cases)).drop("record")


def extract_field_paths(record: Column) -> Column:
    """Return a variant's sorted, distinct leaf paths. Array elements are written as ``[]``."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = transform(
            map_entries(value.try_cast("map<string, variant>")),
            lambda entry: build_node(
                concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        elements = transform(
            value.try_cast("array<variant>"),
            lambda element: build_node(concat_ws("", path, lit("[]")), element),
        )
        return coalesce(fields, elements, F.array(parent))

    leaves = aggregate(
        sequence(lit(1), lit(_MAX_DEPTH)),
        F.array(build_node(lit(None).cast("string"), record)),
        lambda nodes, _: flatten(transform(nodes, expand_node)),
    )
    return sort_array(array_distinct(array_compact(leaves["path"])))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_string(value: Column, path: str) -> Column:
    """Extract the string at a path. At ``[]``, concatenate elements or accept a plain string."""
    outer_path, _, inner_path = path.partition("[].")
    outer_string = try_variant_get(value, f"$.{outer_path}", "string")
    if not inner_path:
        return outer_string
    parts = transform(
        _extract_array(value, outer_path),
        lambda element: _extract_string(element, inner_path),
    )
    return coalesce(array_join(parts, ""), outer_string)
