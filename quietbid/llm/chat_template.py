"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is wrapped in a pair of control strings. Text is escaped by inserting a backslash after every backslash
and after the first character of every control string. This prevents turn injection and is fully reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quietbid.llm.chat_layouts import (
    ASSISTANT,
    LAYOUTS,
    SYSTEM,
    USER,
    Layouts,
    normalize_turns,
)
from quietbid.llm.columns import bind_once, make_struct, prefix_scan
from quietbid.llm.groups import map_groups, map_contiguous_groups
from quietbid.scaling.joins import look_up
from quietbid.scaling.scratch import materialize

ROLE_MARKERS = {
    SYSTEM: ("[SYSTEM]", "[/SYSTEM]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Other roles are written by name, with markers before the role, between role and text, and after the text.
_OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *_OTHER_ROLE_MARKERS,
)
TURNS_PER_PART = 1024

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_NEEDS_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_LAST_PART = 2**63 - 1
_PART_SCHEMA = "n_parts long, part long, text string, loss_spans array<struct<start: int, end: int>>"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    records: DataFrame,
    content: Column,
    layouts: Layouts = LAYOUTS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template, returning ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``n_unread``.

    ``records`` must have ``conv_id`` and ``turn``, the sort key within a conversation. ``content`` is each
    record's JSON; see :func:`normalize_turns`. ``loss_spans`` holds the code point ranges of the assistant's text.
    A conversation produces one row unless its turn numbers exceed ``turns_per_part``. In that case it is split
    into parts built by separate tasks, and concatenating the parts in order gives the full text.

    Null roles and texts are treated as empty, and a null ``conv_id`` forms its own conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate records are kept. Records that match
    no layout are skipped and counted in ``n_unread``. Empty input produces empty output.
    """
    parsed_df = records.select(
        "conv_id", "turn", normalize_turns(content, layouts).alias("read")
    )
    part = coalesce(floor(col("turn") / turns_per_part), lit(_LAST_PART))
    parts_df = parsed_df.groupBy("conv_id", part.alias("part")).agg(
        flatten(sort_array(collect_list(struct("turn", "read.turns")))["turns"]).alias(
            "turns"
        ),
        count_if(col("read.layout").isNull()).alias("n_unread"),
    )
    formatted_df = parts_df.withColumn(
        "formatted", bind_once(transform("turns", _add_role_markers), _concat_turns)
    )
    return formatted_df.select("conv_id", "part", "formatted.*", "n_unread")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one row each, with counts and digests of its turns and loss spans.

    Single-part conversations are audited in their current partition. Only multi-part texts are shuffled and sorted.
    """

    def audit_parts(parts: Iterator[dict]) -> Iterator[dict]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            totals["conv_id"] = part["conv_id"]
            totals["formatted_chars"] += len(part["text"])
            for role, text in parse_turns(part["text"]):
                totals["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                text = unescape(part["text"][span["start"] : span["end"]])
                totals["loss_chars"] += len(text)
                loss_hash.update(text.encode())
        yield totals | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def audit_or_pass_through(
        rows: Iterator[dict], *, multipart: bool
    ) -> Iterator[dict]:
        first_row = next(rows)
        rows = chain([first_row], rows)
        return (
            audit_parts(rows)
            if (first_row["n_parts"] is not None) == multipart
            else rows
        )

    # Wrap the join key in a struct to make the join null-safe.
    parts_df = formatted_df.select(
        "conv_id", struct("conv_id").alias("key"), "part", "text", "loss_spans"
    )
    part_counts_df = (
        parts_df.groupBy("key").agg(count("*").alias("n_parts")).filter("n_parts > 1")
    )
    parts_df = look_up(
        parts_df,
        materialize(part_counts_df, "divided-conversations"),
        "key",
        spread_by=["part"],
    ).drop("key")
    schema_ddl = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {_AUDIT_SCHEMA}"
    first_pass_df = map_contiguous_groups(
        parts_df,
        ["conv_id"],
        partial(audit_or_pass_through, multipart=False),
        f"{schema_ddl}, {_PART_SCHEMA}",
    )
    return map_groups(
        first_pass_df,
        ["conv_id"],
        ["part"],
        partial(audit_or_pass_through, multipart=True),
        schema_ddl,
    )


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    tokens = iter(_CONTROL_PATTERN.split(formatted_text)[1:])
    for marker, segment in zip(tokens, tokens, strict=True):
        if marker in role_by_marker:
            yield role_by_marker[marker], unescape(segment)
        elif marker == _OTHER_ROLE_MARKERS[0]:
            _, text = next(tokens), next(tokens)
            yield unescape(segment), unescape(text)


def escape(text: Column) -> Column:
    return regexp_replace(text, _NEEDS_ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", text)


def _add_role_markers(turn: Column) -> Column:
    role = turn["role"]

    def get_marker(index: int, default: Column) -> Column:
        return coalesce(
            *(when(role == name, pair[index]) for name, pair in ROLE_MARKERS.items()),
            default,
        )

    before_role, before_text, after_text = map(lit, _OTHER_ROLE_MARKERS)
    opening = get_marker(0, concat(before_role, escape(role), before_text))
    closing = get_marker(1, after_text)
    return make_struct(
        opening=opening,
        body=escape(turn["text"]),
        closing=closing,
        learned=role == ASSISTANT,
    )


def _concat_turns(turns: Column) -> Column:
    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - length(turn["closing"])
        return when(
            turn["learned"], make_struct(start=end - length(turn["body"]), end=end)
        )

    def concat_with_loss_spans(texts: Column) -> Column:
        ends = prefix_scan(transform(texts, lambda text: length(text)))
        return make_struct(
            text=array_join(texts, ""),
            loss_spans=array_compact(zip_with(turns, ends, get_loss_span)),
        )

    return bind_once(
        transform(
            turns, lambda turn: concat(turn["opening"], turn["body"], turn["closing"])
        ),
        concat_with_loss_spans,
    )
