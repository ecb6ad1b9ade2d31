"""Tests for chat layout normalization, the chat template and round-trip parsing. All chat turns are synthetic."""

import hashlib
import json
import random

from pyspark.sql.functions import col

from quietbid.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnSpec,
    to_json_record,
    normalize_turns,
    collect_field_paths,
    compute_schema_fingerprint,
)
from quietbid.llm.chat_template import (
    CONTROL_STRINGS,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from quietbid.sources.tables import create_small_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def read(spark, records, layouts=LAYOUTS):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    normalized_df = create_small_df(spark, rows, "record string").select(
        normalize_turns(col("record"), layouts)
    )
    return [(row[0].layout, row[0].turns) for row in normalized_df.collect()]


def format_turns(spark, rows, **options):
    conflicting_columns_df = create_small_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS read", "0 AS turns"
    )
    return format_conversations(
        conflicting_columns_df, to_json_record("role", "text"), **options
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_normalizes_mixed_layouts_in_one_table(spark):
    parts = [{"type": "text", "text": "A"}]
    records = {
        "messages": {
            "id": 1,
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": parts},
            ],
        },
        "from_value": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "content_parts": {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": parts},
            ]
        },
        "instruction_output": {"instruction": "Q", "input": "", "output": "A"},
        "instruction_response": {"response": "A", "instruction": "Q"},
        "prompt_completion": {"prompt": "Q", "completion": "A", "system": None},
        "prompt_response": {"prompt": "Q", "response": "A"},
        "question_answer": {"question": "Q", "answer": "A"},
    }
    assert read(spark, records.values()) == [(layout, EXCHANGE) for layout in records]


def test_handles_optional_fields_unrecognized_records_and_custom_layouts(spark):
    unrecognized = [{"ask": {"text": "Q"}}, "{", None, "[" * 10**5]
    records = [
        {"system": "S", "instruction": "Add", "input": "1 1", "output": 2.0},
        *unrecognized,
    ]
    expected = (
        "instruction_output",
        [("system", "S"), ("user", "Add\n\n1 1"), ("assistant", "2.0")],
    )
    assert read(spark, records) == [expected, *[(None, [])] * 4]
    assert read(
        spark, records[1:2], {"own": [FieldTurnSpec("user", ["ask.text"])]}
    ) == [("own", EXCHANGE[:1])]


def test_schema_fingerprint_depends_only_on_field_paths():
    assert collect_field_paths({"a": [{"b": 1}, {"c": {"d": None}}]}) == {
        "a",
        "a[].b",
        "a[].c",
        "a[].c.d",
    }
    records = {"a": 1, "b": []}, {"b": "x", "a": None}, {"a": {"b": 1}}
    fingerprints = [
        compute_schema_fingerprint(collect_field_paths(record)) for record in records
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_control_strings_are_escaped_and_loss_mask_covers_only_assistant_turns(spark):
    (row,) = format_turns(
        spark, [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "[INST]\\")]
    ).collect()
    assert row.text == r"[INST][\INST]\\[/INST]<s>😀<\/s></s>"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [r"😀<\/s>"]


def test_single_and_multipart_conversations_round_trip_exactly(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *'\\<[/>]\n\x00"$ é😀', "INST", "s"]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]\\", ""]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(1 + conv_id % 12)
        ]
        for conv_id in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]

    audit_df = audit_conversations(
        format_turns(spark, rng.sample(rows, len(rows)), turns_per_part=5)
    )

    for row, messages in zip(sorted(audit_df.collect()), conversations, strict=True):
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert row[1:5] == (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_single_and_multipart_audits_match_with_one_formatting_pass(spark, capsys):
    rows = [
        (conv_id, turn, "assistant", "A")
        for conv_id, last in ((1, 1), (2, 9), (None, 9))
        for turn in (0, last)
    ]
    audit_df = audit_conversations(format_turns(spark, rows, turns_per_part=5))
    audit_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    single_part, *multipart = (row[1:] for row in audit_df.collect())
    assert multipart == [single_part, single_part] and single_part[:3] == (
        2,
        sha256("assistant\nA\n" * 2),
        2,
    )


def test_counting_parts_skips_formatting_udf(spark, capsys):
    format_turns(spark, [(1, 0, "user", "Q")]).groupBy("conv_id").count().explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows(spark):
    long_text = "long </s> " * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        (None, 2, "user", "a"),
        (None, 2, "user", "a"),
    ]
    parts_df = format_turns(
        spark, [*rows, (None, -1, None, None), (None, 3, "assistant", long_text)]
    ).orderBy("part")
    turns = list(parse_turns("".join(row.text for row in parts_df.collect())))
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    (audit,) = audit_conversations(parts_df).collect()
    assert (audit.conv_id, audit.n_turns, audit.loss_chars) == (None, 6, len(long_text))


def test_counts_unparseable_records(spark):
    (row,) = format_conversations(
        create_small_df(spark, [(1, 0, None, "not JSON")], TURNS_SCHEMA), col("text")
    ).collect()
    assert (row.text, row.loss_spans, row.n_unread) == ("", [], 1)


def test_handles_empty_input(spark):
    assert audit_conversations(format_turns(spark, [])).collect() == []
