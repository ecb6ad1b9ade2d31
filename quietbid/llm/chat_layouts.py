"""Normalize prompt, instruction and message records with different layouts into canonical chat turns.

A record's schema fingerprint is a hash of its nested field paths. The layout is resolved once per
fingerprint and declaratively maps fields to turns. A table may contain any mix of layouts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

from quietbid.llm.batches import make_text_udf

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class FieldTurnSpec:
    """Maps the non-empty fields in ``paths`` to one turn with a fixed role. An empty ``optional`` turn is skipped."""

    role: str
    paths: Sequence[str]
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        if (text := _extract_text(record, self.paths)) or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each message at path ``each`` to a turn with the role at ``role_path``. An empty path is the record root."""

    each: str
    role_path: str
    paths: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {
            f"{self.each}.{path}".lstrip(".")
            for path in (self.role_path, self.paths[0])
        }

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.each):
            role = _extract_text(message, [self.role_path])
            yield self.role_names.get(role, role), _extract_text(message, self.paths)


Layouts = Mapping[str, Sequence[FieldTurnSpec | MessageListSpec]]

_ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}
_SYSTEM_PROMPT = FieldTurnSpec(SYSTEM, ["system", "system_prompt"], optional=True)

# In a path, [] matches every element of a list.
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_PROMPT,
        MessageListSpec(
            "messages[]", "role", ["content", "content[].text"], _ROLE_ALIASES
        ),
    ],
    "from_value": [
        _SYSTEM_PROMPT,
        MessageListSpec("conversations[]", "from", ["value"], _ROLE_ALIASES),
    ],
    "content_parts": [
        _SYSTEM_PROMPT,
        MessageListSpec("contents[]", "role", ["parts[].text"], _ROLE_ALIASES),
    ],
    "instruction_output": [
        _SYSTEM_PROMPT,
        FieldTurnSpec(USER, ["instruction", "input"]),
        FieldTurnSpec(ASSISTANT, ["output"]),
    ],
    "instruction_response": [
        _SYSTEM_PROMPT,
        FieldTurnSpec(USER, ["instruction", "context"]),
        FieldTurnSpec(ASSISTANT, ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM_PROMPT,
        FieldTurnSpec(USER, ["prompt"]),
        FieldTurnSpec(ASSISTANT, ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM_PROMPT,
        FieldTurnSpec(USER, ["prompt"]),
        FieldTurnSpec(ASSISTANT, ["response"]),
    ],
    "question_answer": [
        _SYSTEM_PROMPT,
        FieldTurnSpec(USER, ["question"]),
        FieldTurnSpec(ASSISTANT, ["answer"]),
    ],
    "single_turn": [MessageListSpec("", "role", ["text"])],
}


def to_json_record(*columns: str) -> Column:
    """Serialize columns to a JSON record, keeping null fields so they do not change the schema fingerprint."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def normalize_turns(record: Column, layouts: Layouts = LAYOUTS) -> Column:
    """Parse a JSON record into a struct of ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text`` pairs).

    Uses the first layout whose required paths are all present, ignoring extra fields. Null roles and
    texts become empty strings. Unmatched, null or invalid JSON records get a null ``layout`` and no
    turns; count those by fingerprint to see which layouts are worth adding.
    """

    def normalize_batch(records: Sequence[bytes]) -> dict:
        layout_cache: dict[str, str | None] = {}
        columns = {"fingerprint": [], "layout": [], "turns": []}
        for parsed, paths in map(_parse_record, records):
            fingerprint = compute_schema_fingerprint(paths)
            if fingerprint not in layout_cache:
                matches = (
                    name
                    for name, specs in layouts.items()
                    if all(s.required_paths() <= paths for s in specs)
                )
                layout_cache[fingerprint] = next(matches, None)
            columns["fingerprint"].append(fingerprint)
            columns["layout"].append(layout := layout_cache[fingerprint])
            columns["turns"].append(
                [
                    turn
                    for spec in layouts.get(layout, ())
                    for turn in spec.turns(parsed)
                ]
            )
        return columns

    fields = "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    return make_text_udf(normalize_batch, fields)(record)


def collect_field_paths(value: object, path: str = "") -> set[str]:
    """Recursively collect all field paths, regardless of field values or order."""
    if isinstance(value, list):
        return {
            nested_path
            for element in value
            for nested_path in collect_field_paths(element, f"{path}[]")
        }
    if not isinstance(value, dict):
        return set()
    children = {
        f"{path}.{name}" if path else name: child for name, child in value.items()
    }
    return set(children).union(
        *(collect_field_paths(child, name) for name, child in children.items())
    )


def compute_schema_fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _parse_record(record: bytes) -> tuple[object, set[str]]:
    try:
        parsed = json.loads(
            record.decode(errors="replace"), parse_int=str, parse_float=str
        )
        return parsed, collect_field_paths(parsed)
    except (ValueError, RecursionError):
        return None, set()


def _get_values_at_path(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return values


def _extract_text(record: object, paths: Sequence[str]) -> str:
    texts = (
        value
        for path in paths
        for value in _get_values_at_path(record, path)
        if value and isinstance(value, str)
    )
    # Replace lone surrogates, which JSON allows but UTF-8 cannot encode.
    return "\n\n".join(texts).encode(errors="replace").decode()
