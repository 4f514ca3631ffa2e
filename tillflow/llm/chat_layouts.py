"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's schema fingerprint is a hash of its nested field paths, such as `messages[].role`. It
ignores values, field order and list lengths, so its cardinality is low. Each fingerprint maps to
a `ChatLayout`, a declarative spec for extracting turns. A new format only needs a new layout entry.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.llm.cluster import map_slices

TURNS_TYPE = "array<struct<role: string, text: string>>"
ARROW_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

_FINGERPRINT_CACHE_SIZE = 100_000


def field_paths(value: Any, path: str = "") -> set[str]:
    """Return the paths to all leaves of a JSON value, using `[]` for list elements."""
    if isinstance(value, dict) and value:
        children = [
            (item, f"{path}.{name}" if path else name) for name, item in value.items()
        ]
    elif isinstance(value, list) and value:
        children = [(item, f"{path}[]") for item in value]
    else:
        return {path}
    return set().union(*(field_paths(*child) for child in children))


def fingerprint_paths(paths: set[str]) -> str:
    """Hash a set of field paths to a 16-character hex fingerprint."""
    return hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]


def _get_member(value: Any, name: str) -> Any:
    """Look up `name` as an object key or list index, returning None if it is missing."""
    if isinstance(value, list) and name.isdecimal():
        return value[int(name)] if int(name) < len(value) else None
    return value.get(name) if isinstance(value, dict) else None


def _get_values_at_path(value: Any, path: str) -> list[Any]:
    matches = [value]
    for segment in path.split("."):
        matches = [_get_member(item, segment.removesuffix("[]")) for item in matches]
        if segment.endswith("[]"):
            matches = [
                element
                for item in matches
                if isinstance(item, list)
                for element in item
            ]
    return matches


def _extract_strings(value: Any, paths: Sequence[str]) -> list[str]:
    """Return non-empty strings at `paths`. Lone surrogates, which JSON allows, become `?`."""
    strings = (
        item
        for path in paths
        for item in _get_values_at_path(value, path)
        if isinstance(item, str) and item
    )
    return [item.encode(errors="replace").decode() for item in strings]


@dataclass(frozen=True)
class TurnRule:
    """Rule that extracts one turn by joining the strings at the `text` paths.

    Numeric path segments index into lists. The role is either fixed or read from the `role_from`
    path. An `optional` turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_from: str | None = None
    separator: str = "\n\n"
    optional: bool = False

    def read(self, value: Any) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` unless the turn is optional and empty."""
        text = self.separator.join(_extract_strings(value, self.text))
        if text or not self.optional:
            yield (
                "".join(_extract_strings(value, [self.role_from]))
                if self.role_from
                else self.role
            ), text


@dataclass(frozen=True)
class ForEachRule:
    """Rule that applies `turns` to each element of the list at `path`."""

    path: str
    turns: tuple[TurnRule, ...]

    def read(self, value: Any) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` pairs in list order."""
        for element in _get_values_at_path(value, self.path):
            for rule in self.turns:
                yield from rule.read(element)

    def can_read(self, paths: set[str]) -> bool:
        """Return whether the list is missing, is empty or has a recognized text field."""
        text_paths = (
            f"{self.path}.{path}" for rule in self.turns for path in rule.text
        )
        known_paths = {re.sub(r"\.\d+\b", "[]", path) for path in text_paths}
        return bool(known_paths & paths) or not any(
            path.startswith(self.path) for path in paths
        )


@dataclass(frozen=True)
class ChatLayout:
    """Extraction rules and role mapping for records that contain every path in `requires`."""

    name: str
    requires: tuple[str, ...]
    rules: tuple[TurnRule | ForEachRule, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        """Return whether all required paths exist and every turn list has a supported schema."""
        list_rules = (rule for rule in self.rules if isinstance(rule, ForEachRule))
        return paths.issuperset(self.requires) and all(
            rule.can_read(paths) for rule in list_rules
        )

    def turns(self, record: Any) -> list[dict[str, str]]:
        """Extract canonical turns from a record."""
        raw_turns = (turn for rule in self.rules for turn in rule.read(record))
        return [
            {"role": self.roles.get(role, role), "text": text}
            for role, text in raw_turns
        ]


_SYSTEM_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)
_HISTORY_RULE = ForEachRule(
    "history[]",
    (TurnRule(("prompt", "0"), "user"), TurnRule(("response", "1"), "assistant")),
)
_MESSAGE_RULE = TurnRule(("content", "content[].text"), role_from="role", separator="")
_MESSAGES_RULE = ForEachRule("messages[]", (_MESSAGE_RULE,))


def _make_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    rules = (
        _SYSTEM_RULE,
        _HISTORY_RULE,
        TurnRule(prompt_paths, "user"),
        TurnRule((response_path,), "assistant"),
    )
    return ChatLayout(name, (prompt_paths[0], response_path), rules)


# Layouts of common chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (_SYSTEM_RULE, _MESSAGES_RULE),
    ),
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM_RULE, _MESSAGES_RULE),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_RULE,
            ForEachRule("conversations[]", (TurnRule(("value",), role_from="from"),)),
        ),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    ChatLayout(
        "contents",
        ("contents[].role", "contents[].parts[].text"),
        (
            ForEachRule(
                "contents[]",
                (TurnRule(("parts[].text",), role_from="role", separator=""),),
            ),
        ),
        {"model": "assistant"},
    ),
    ChatLayout(
        "prompt_completion_messages",
        ("prompt[].role", "completion[].role"),
        (
            _SYSTEM_RULE,
            ForEachRule("prompt[]", (_MESSAGE_RULE,)),
            ForEachRule("completion[]", (_MESSAGE_RULE,)),
        ),
    ),
    _make_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _make_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _make_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _make_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _make_prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _make_prompt_response_layout("query_response", ("query",), "response"),
    _make_prompt_response_layout("input_output", ("input",), "output"),
)


def get_chat_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns present: `conv_id`, and `part` for conversations split across rows."""
    return [name for name in ("conv_id", "part") if name in df.columns]


def _parse_record(record: str | None) -> tuple[Any, set[str]]:
    """Return parsed JSON and its field paths (empty on failure). Numbers are kept as strings."""
    try:
        value = json.loads(record, parse_int=str, parse_float=str)
        return value, field_paths(value)
    except (TypeError, ValueError, RecursionError):
        return None, set()


def normalize_chats(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    pinned: Mapping[str, ChatLayout] | None = None,
) -> DataFrame:
    """Parse the JSON `record` column and return the chat keys, `fingerprint`, `layout` and `turns`.

    Each fingerprint uses its `pinned` layout, falling back to the first match in `layouts`. If
    nothing matches, `layout` and `turns` are null; count these rows by fingerprint to find missing
    mappings. Null or malformed records also get a null fingerprint. Null roles and texts become
    empty strings. Rows are converted independently, regardless of ID, and other columns are dropped.
    """
    layout_cache: dict[str | None, ChatLayout | None] = {None: None, **(pinned or {})}

    def normalize_record(record: str | None) -> tuple:
        value, paths = _parse_record(record)
        fingerprint = fingerprint_paths(paths) if paths else None
        if fingerprint in layout_cache:
            layout = layout_cache[fingerprint]
        else:
            layout = next(
                (candidate for candidate in layouts if candidate.fits(paths)), None
            )
            if len(layout_cache) < _FINGERPRINT_CACHE_SIZE:
                layout_cache[fingerprint] = layout
        return (
            (fingerprint, layout.name, layout.turns(value))
            if layout
            else (fingerprint, None, None)
        )

    def normalize_batch(batch: pa.RecordBatch) -> dict:
        fingerprints, layout_names, turns = zip(
            *map(normalize_record, batch["record"].to_pylist())
        )
        return {
            "fingerprint": pa.array(fingerprints, pa.string()),
            "layout": pa.array(layout_names, pa.string()),
            "turns": pa.array(turns, ARROW_TURNS_TYPE),
        }

    key_cols = get_chat_key_columns(records)
    schema = f"fingerprint string, layout string, turns {TURNS_TYPE}"
    input_df = records.select(*key_cols, col("record").cast("string"))
    return map_slices(
        input_df, normalize_batch, schema, sized_by="record", carried=key_cols
    )
