"""Render canonical turns as ChatML training text with a loss mask, and parse them back.

Each turn is `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Control strings
in the text are escaped by inserting a backslash after the `<`, even if they are already escaped.
This prevents turn injection, is reversible and leaves all other text unchanged.

Turns are rendered independently, so a conversation of any length can be split across tasks.
Concatenating the formatted parts gives the same result as formatting the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, octet_length

from tillflow.llm.chat_layouts import ARROW_TURNS_TYPE, TURNS_TYPE, get_chat_key_columns
from tillflow.llm.cluster import map_slices

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>")

_CONTROL_SUFFIX_LOOKAHEAD = r"(?=\\*(?:{}))".format(
    "|".join(re.escape(token[1:]) for token in CONTROL_STRINGS)
)
_TO_ESCAPE = re.compile(f"<{_CONTROL_SUFFIX_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_CONTROL_SUFFIX_LOOKAHEAD}")
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED.sub("<", text)


def _render_chat(turns: list[dict] | None, trained_roles: Collection[str]) -> tuple:
    if turns is None:
        return None, None
    parts, spans, offset = [], [], 0
    for turn in filter(None, turns):
        header = f"{TURN_START}{quote(turn['role'] or '')}\n"
        body = escape(turn["text"] or "")
        if turn["role"] in trained_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}{TURN_END}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _parse_chat(formatted: str | None, spans: list[dict] | None) -> tuple:
    if formatted is None:
        return None, None
    blocks = (
        block.removesuffix(f"{TURN_END}\n") for block in formatted.split(TURN_START)[1:]
    )
    split_blocks = (block.partition("\n") for block in blocks)
    turns = [
        {"role": unquote(role), "text": unescape(text)}
        for role, _, text in split_blocks
    ]
    return turns, "".join(
        unescape(formatted[span["start"] : span["end"]]) for span in spans or []
    )


def format_chats(
    chats: DataFrame, trained_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """Render each row's `turns` and return the chat keys, `formatted` text and `loss_spans`.

    Each span covers the text of one turn in `trained_roles`, as code point offsets `[start, end)`.
    Null roles and texts become empty strings, and null turns are skipped. An empty list produces
    empty text and a null list produces nulls. Rows are formatted independently, regardless of ID.
    """

    def render_batch(batch: pa.RecordBatch) -> dict:
        texts, spans = zip(
            *(
                _render_chat(turns, trained_roles)
                for turns in batch["turns"].to_pylist()
            )
        )
        return {
            "formatted": pa.array(texts, pa.string()),
            "loss_spans": pa.array(spans, _ARROW_SPANS_TYPE),
        }

    size_bytes = octet_length(array_join("turns.text", "")).alias("size")
    key_cols = get_chat_key_columns(chats)
    schema = f"formatted string, loss_spans {_SPANS_TYPE}"
    input_df = chats.select(*key_cols, "turns", size_bytes)
    return map_slices(input_df, render_batch, schema, sized_by="size", carried=key_cols)


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Reverse `format_chats`, returning the chat keys, `formatted`, `turns` and `loss_text`.

    `loss_text` is the concatenated, unescaped text of the loss spans.
    """

    def parse_batch(batch: pa.RecordBatch) -> dict:
        rows = map(
            _parse_chat, batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()
        )
        turns, loss_texts = zip(*rows)
        return {
            "turns": pa.array(turns, ARROW_TURNS_TYPE),
            "loss_text": pa.array(loss_texts, pa.string()),
        }

    passthrough_cols = [*get_chat_key_columns(formatted), "formatted"]
    schema = f"turns {TURNS_TYPE}, loss_text string"
    input_df = formatted.select(*passthrough_cols, "loss_spans")
    return map_slices(
        input_df, parse_batch, schema, sized_by="formatted", carried=passthrough_cols
    )
