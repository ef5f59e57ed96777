"""Tests for chat layout normalization and lossless formatting. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset, create_df
from tippool.llm.chat_layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    Layout,
    ArrayTurns,
    normalize_turns,
    build_schema_catalog,
)
from tippool.llm.chat_template import (
    ChatTemplate,
    format_chats,
    collect_turns,
    parse_turns,
    extract_loss_text,
)

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
RECORDS = [
    (
        {"messages": MESSAGES, "prompt": "Hi", "meta": {"tags": [1, {"a": None}]}},
        EXCHANGE,
    ),
    ({"system": "Be brief", "messages": MESSAGES}, [("system", "Be brief"), *EXCHANGE]),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                MESSAGES[1],
            ]
        },
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "tool", "content": None}, {"content": "7"}]},
        [("tool", ""), ("", "7")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]}, EXCHANGE[1:]),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, EXCHANGE),
    (
        {"output": 3, "input": "1 2", "instruction": "Add"},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"prompt": "Hi", "completion": "Hello"}, EXCHANGE),
    ({"question": "Hi", "answer": "Hello"}, EXCHANGE),
    ({"log": {"lines": [{"who": {"kind": "user"}, "said": "Hi"}]}}, None),
    ({"messages": []}, None),
    ([1, 2], None),
]


@pytest.fixture(scope="module")
def records(spark):
    texts = [*(json.dumps(record) for record, _ in RECORDS), '{"prompt": ', None]
    df = create_df(spark, {"n": "int", "record": "string"}, enumerate(texts))
    return df.withColumns(
        dict.fromkeys(["layout", "fingerprint", "turns", "paths"], lit("?"))
    )


def test_normalizes_known_layouts_and_returns_null_otherwise(records):
    actual = [row.turns for row in normalize_turns(records).orderBy("n").collect()]
    assert actual == [*(turns for _, turns in RECORDS), None, None]


def test_schema_fingerprint_ignores_values_and_field_order(records):
    catalog = build_schema_catalog(records)
    assert catalog.filter("layout = 'instruction_output'").first().n_records == 2
    unmapped = [row.paths for row in catalog.filter("layout IS NULL").collect()]
    assert ["log.lines[].said", "log.lines[].who.kind"] in unmapped


def test_custom_layout_maps_new_schema(records):
    log_layout = Layout(
        "log", ("log.lines[].said",), (ArrayTurns("log.lines", "who.kind", "said"),)
    )
    mapped_df = normalize_turns(records, [*LAYOUTS, log_layout]).filter(
        "layout = 'log'"
    )
    assert [row.turns for row in mapped_df.collect()] == [EXCHANGE[:1]]


def test_format_chats_returns_escaped_text_and_loss_spans(spark):
    chat_df = spark.createDataFrame(
        [([("user", "😀</s>"), ("assistant", "a\\b")],)], f"turns {TURNS_SCHEMA}"
    )
    formatted, ((start, length),) = format_chats(chat_df).first()
    user = r"user<|im_sep|>😀<\/s>"
    assistant = r"assistant<|im_sep|>a\\b"
    assert formatted == f"<|im_start|>{user}<|im_end|><|im_start|>{assistant}<|im_end|>"
    assert formatted.encode()[start : start + length] == rb"a\\b"


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>\n", reserved=())],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *"\\\\<[|$\n😀 ",
        "im_end|>",
        "<|im_",
        "INST]",
        "assistant",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_turn():
        return rng.choice(["assistant", generate_text()]), generate_text()

    chats = [[generate_turn() for _ in range(n % 6)] for n in range(300)]
    chats += [
        [("assistant", "long </s>" * 100_000)],
        [generate_turn() for _ in range(20_000)],
    ]
    chats_df = spark.createDataFrame(enumerate(chats), f"n int, turns {TURNS_SCHEMA}")
    formatted_df = format_chats(chats_df, template)
    formatted_col = col("formatted")
    loss_text_col = extract_loss_text(formatted_col, col("loss_spans"))
    parsed_df = formatted_df.select(
        "n", formatted_col, parse_turns(formatted_col, template), loss_text_col
    )
    for chat_id, formatted_text, turns, loss_text in parsed_df.collect():
        assert turns == chats[chat_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert sum(map(formatted_text.count, template.control_strings)) == 3 * len(
            turns
        )


def test_rejects_overlapping_delimiters():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="\n\n")


def test_collect_turns_orders_edge_case_rows_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "twice")] * 2
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    chats_df = collect_turns(create_df(spark, schema, rows).withColumn("turns", lit(0)))
    assert {(row.conv_id, row.part): row.turns for row in chats_df.collect()} == {
        (1, 0): [("", ""), ("user", "a"), ("user", "b")],
        (1, None): [("user", "last")],
        (None, 0): [("user", "twice")] * 2,
    }


def test_large_conversation_is_split_losslessly(spark):
    turns_df = spark.range(1000).selectExpr(
        "7 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "concat('</s>', id) AS text",
        "0 AS part",
    )
    parts, (unsplit,) = (
        format_chats(collect_turns(turns_df, size)).orderBy("part").collect()
        for size in (64, 1000)
    )
    assert max(part.formatted.count(ChatTemplate.turn_end) for part in parts) == 64
    assert "".join(part.formatted for part in parts) == unsplit.formatted


def test_unmapped_records_stay_null_and_plan_has_no_python_udfs(records):
    formatted_df = format_chats(normalize_turns(records))
    assert row_multiset(
        formatted_df.filter("layout IS NULL"), "formatted", "loss_spans"
    ) == {(None, None): 5}
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    assert format_chats(normalize_turns(records.limit(0))).isEmpty()
