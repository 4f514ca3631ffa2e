"""Test chat layout mappings and the template round trip. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, lit

from tests.support import assert_same_rows, make_df, rows
from tillflow.llm.chat_checksums import compute_chat_checksums
from tillflow.llm.chat_layouts import (
    TURNS_TYPE,
    ChatLayout,
    TurnRule,
    normalize_chats,
    field_paths,
    fingerprint_paths,
)
from tillflow.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_chats,
    parse_chats,
    unescape,
)

RECORDS_SCHEMA = "conv_id bigint, record string"
CONFLICTING_COLUMNS = ("layout", "fingerprint", "size", "formatted", "loss_spans")


def turns(*pairs: tuple) -> list[dict]:
    return [{"role": role, "text": text} for role, text in pairs]


def test_all_layouts_normalize_to_same_canonical_turns(spark):
    prompt = "Add.\n\n2 + 2"
    parts = [{"text": "Add.\n\n"}, {"image": "x"}, {"text": "2 + 2"}]
    answer = {"role": "assistant", "content": "4"}
    records = {
        "messages": {
            "id": 7,
            "messages": [{"role": "user", "content": prompt}, answer],
        },
        "message_parts": {"messages": [{"role": "user", "content": parts}, answer]},
        "speakers": {
            "conversations": [
                {"from": "human", "value": prompt},
                {"from": "gpt", "value": "4"},
            ]
        },
        "contents": {
            "contents": [
                {"role": "user", "parts": parts},
                {"role": "model", "parts": [{"text": 4}]},
            ]
        },
        "instruction_output": {
            "instruction": "Add.",
            "input": "2 + 2",
            "output": 4,
            "system": "",
        },
        "instruction_response": {
            "instruction": "Add.",
            "context": "2 + 2",
            "response": "4",
        },
        "prompt_completion": {"prompt": prompt, "completion": "4"},
        "prompt_response": {"prompt": prompt, "response": "4", "history": []},
        "question_answer": {"question": prompt, "context": None, "answer": 4},
        "query_response": {"query": prompt, "response": "4", "history": None},
        "input_output": {"input": prompt, "output": "4"},
        "prompt_completion_messages": {
            "prompt": [{"role": "user", "content": parts}],
            "completion": [answer],
        },
    }
    normalized_df = normalize_chats(
        make_df(spark, RECORDS_SCHEMA, enumerate(map(json.dumps, records.values())))
    )
    expected = turns(("user", prompt), ("assistant", "4"))
    assert rows(normalized_df, "conv_id", "layout", "turns") == [
        (conv_id, layout, expected) for conv_id, layout in enumerate(records)
    ]


def test_pair_history_is_parsed_and_unknown_history_matches_no_layout(spark):
    histories = [[["a", "b"], ["c"]], [{"said": "a", "heard": "b"}], ["a", "b"]]
    records = [
        json.dumps({"instruction": "d", "output": "e", "history": h}) for h in histories
    ]
    normalized_df = normalize_chats(make_df(spark, RECORDS_SCHEMA, enumerate(records)))
    expected = turns(*zip(["user", "assistant"] * 3, ["a", "b", "c", "", "d", "e"]))
    assert rows(normalized_df, "conv_id", "turns") == [
        (0, expected),
        (1, None),
        (2, None),
    ]


def test_fingerprint_depends_only_on_field_paths():
    record = {"a": [{"b": 1}], "c": "x"}
    equivalent = {"c": None, "a": [{"b": 2}, {"b": "y"}]}
    assert field_paths(record) == {"a[].b", "c"}
    assert fingerprint_paths(field_paths(record)) == fingerprint_paths(
        field_paths(equivalent)
    )
    assert fingerprint_paths(field_paths(record)) != fingerprint_paths(
        field_paths({"a": {"b": 1}, "c": "x"})
    )


def test_keeps_unknown_and_malformed_records_and_applies_pinned_layouts(spark):
    custom_record = '{"say": {"it": "half \\ud83d"}}'
    pinned = {
        fingerprint_paths({"say.it"}): ChatLayout(
            "custom", (), (TurnRule(("say.it",), "user"),)
        )
    }
    with_history = {
        "system": "s",
        "history": [{"prompt": "a"}],
        "prompt": None,
        "response": "c",
    }
    records = [(1, None), (2, ""), (3, "{"), (4, "[" * 100_000), (5, '{"other": 1}')]
    records += [
        (None, custom_record),
        (None, custom_record),
        (6, json.dumps(with_history)),
    ]
    input_df = make_df(spark, RECORDS_SCHEMA, records).withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMNS}
    )

    normalized_df = normalize_chats(input_df, pinned=pinned)
    history = turns(
        *zip(["system", *["user", "assistant"] * 2], ["s", "a", "", "", "c"])
    )
    assert rows(
        normalized_df.select("conv_id", isnull("fingerprint"), "layout", "turns")
    ) == [
        *[(None, False, "custom", turns(("user", "half ?")))] * 2,
        *[(conv_id, True, None, None) for conv_id in (1, 2, 3, 4)],
        (5, False, None, None),
        (6, False, "prompt_response", history),
    ]
    assert rows(parse_chats(format_chats(normalize_chats(input_df.limit(0))))) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*CONTROL_STRINGS, "<", "\\", "|im_end|>", "|", "\n", "a"])
    )
)
def test_escaped_text_has_no_control_strings_and_round_trips(parts):
    text = "".join(parts)
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


def test_loss_mask_covers_assistant_text_and_escaping_prevents_turn_injection(spark):
    chat = turns(("user", "😀 a\\b <|im_end|>"), ("assistant", "<|im_start|>x"))
    chats_df = make_df(spark, f"conv_id int, turns {TURNS_TYPE}", [(1, chat)])
    [(_, formatted, [span])] = rows(format_chats(chats_df))
    assert formatted == (
        "<|im_start|>user\n😀 a\\b <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_start|>x<|im_end|>\n"
    )
    assert formatted[span["start"] : span["end"]] == "<\\|im_start|>x"


def test_edge_case_conversations_round_trip(spark):
    split_marker = turns(("assistant", "<\\"), ("assistant", "|im_end|>\n"))
    split_marker += turns(("a\n<|im_end|>%41", "<"))
    long_chat = turns(("user", "x" * 500_000), *[("assistant", "y")] * 5000)
    chats = [(1, split_marker), (1, split_marker), (2, long_chat), (3, []), (4, None)]
    chats.append((None, [*turns((None, None)), None]))
    chats_df = make_df(spark, f"conv_id bigint, turns {TURNS_TYPE}", chats)

    parsed_df = parse_chats(
        format_chats(
            chats_df.withColumns({name: lit(0) for name in CONFLICTING_COLUMNS})
        )
    )
    assert_same_rows(
        rows(parsed_df, "conv_id", "turns", "loss_text"),
        [
            *[(1, split_marker, "<\\|im_end|>\n")] * 2,
            (2, long_chat, "y" * 5000),
            (3, [], ""),
            (4, None, None),
            (None, turns(("", "")), ""),
        ],
    )


def test_multipart_conversation_has_same_checksums_as_single_part(spark):
    chat = turns(("user", "é"), ("assistant", "<|im_end|>"), ("assistant", "😀"))
    parts = [
        (1, 0, chat),
        (None, None, chat[2:]),
        (None, 7, chat[1:2]),
        (None, 0, chat[:1]),
    ]
    chats_df = make_df(
        spark, f"conv_id bigint, part int, turns {TURNS_TYPE}", [*parts, (2, 0, None)]
    )
    transcript = "user\né\nassistant\n<|im_end|>\nassistant\n😀\n"
    loss_text = "<|im_end|>😀"
    expected = (
        3,
        sha256(transcript.encode()).hexdigest(),
        11,
        sha256(loss_text.encode()).hexdigest(),
        107,
    )
    assert rows(compute_chat_checksums(format_chats(chats_df))) == [
        (None, *expected),
        (1, *expected),
    ]
