"""Test edit matching against a dynamic programming reference, and detection of injected leaks."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import make_df, rows
from tillflow.llm import edit_matching
from tillflow.llm.arrays import RaggedArray, lengths_to_bounds, mix64
from tillflow.llm.decontamination import LeakRule, drop_contaminated, find_contamination
from tillflow.llm.edit_matching import PieceIndex, closest_occurrence
from tillflow.llm.plans import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(1, 3)

# Synthetic benchmark items.
SHORT_ITEM_WORDS = [f"s{n}" for n in range(10)]
LONG_ITEM_WORDS = [f"l{n}" for n in range(100)]
BENCHMARK_ITEMS = [
    (1, " ".join(SHORT_ITEM_WORDS)),
    (2, " ".join(LONG_ITEM_WORDS)),
    (2, " ".join(LONG_ITEM_WORDS)),
]
EDGE_CASE_ITEMS = [(3, None), (4, ""), (5, "one"), (None, "an item that lacks an id")]


def reference_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def hash_sequences(sequences: list[list[int]]) -> RaggedArray:
    symbols = np.array(sum(sequences, []), np.uint64)
    return RaggedArray(mix64(symbols), lengths_to_bounds(list(map(len, sequences))))


@settings(deadline=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=30), st.integers(1, 5), st.lists(SYMBOLS))
def test_bit_vector_edit_distance_matches_reference_at_any_length(
    pattern, repeats, text
):
    pattern, text = pattern * repeats, text * repeats
    assert closest_occurrence(pattern, text) == reference_best_match(pattern, text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(SYMBOLS, min_size=3, max_size=14), max_size=4),
    st.lists(st.lists(SYMBOLS, max_size=60), max_size=4),
)
def test_piece_index_finds_all_matches_within_max_edits(patterns, texts):
    max_edits = np.array([len(pattern) // 4 for pattern in patterns], np.int64)
    best_matches = [
        (
            text_idx,
            pattern_idx,
            *reference_best_match(patterns[pattern_idx], texts[text_idx]),
        )
        for text_idx in range(len(texts))
        for pattern_idx in range(len(patterns))
    ]
    actual = PieceIndex(hash_sequences(patterns), max_edits).matches(
        hash_sequences(texts)
    )
    assert sorted(actual) == [
        match for match in best_matches if match[2] <= max_edits[match[1]]
    ]


def test_prefix_shared_by_all_patterns_does_not_inflate_verification_calls(monkeypatch):
    def spy_closest_occurrence(pattern: list[int], text: list[int]) -> tuple[int, int]:
        verified_patterns.append(pattern)
        return closest_occurrence(pattern, text)

    verified_patterns = []
    shared_prefix = [1, 2, 3, 4]
    monkeypatch.setattr(edit_matching, "closest_occurrence", spy_closest_occurrence)
    patterns = [[*shared_prefix, *range(100 * n, 100 * n + 16)] for n in range(1, 3001)]
    texts = [
        [*range(10, 30), *shared_prefix, *range(30 + n, 50 + n)] for n in range(50)
    ]
    index = PieceIndex(hash_sequences(patterns), np.full(len(patterns), 4))

    assert list(index.matches(hash_sequences([*texts, [], patterns[7][:-4]]))) == [
        (51, 7, 4, 16)
    ]
    assert len(verified_patterns) < 10


def test_detects_edited_items_and_passages_across_blocks(spark):
    injected_texts = {
        21: "!! ".join(SHORT_ITEM_WORDS).upper(),
        22: " ".join(
            [
                *SHORT_ITEM_WORDS[:2],
                "extra",
                *SHORT_ITEM_WORDS[2:6],
                *SHORT_ITEM_WORDS[7:],
            ]
        ),
        23: " ".join(
            ["x" if n in (2, 5, 8) else word for n, word in enumerate(SHORT_ITEM_WORDS)]
        ),
        24: " ".join(
            ["x" if n % 5 == 2 else word for n, word in enumerate(LONG_ITEM_WORDS)]
        ),
        25: " ".join(LONG_ITEM_WORDS[40:60]),
        26: "An item that lacks an ID",
    }
    records = [
        (n, f"{random_text(1, 16)} {text}. {random_text(2, 9)}")
        for n, text in injected_texts.items()
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    docs = make_documents_df(spark, records + EDGE_CASE_ROWS)
    actual = rows(find_contamination(docs, benchmark_df, LeakRule(block_bytes=150)))

    assert len(actual) == len(records + EDGE_CASE_ROWS)
    assert all(is_contaminated == bool(leaks) for _, is_contaminated, leaks in actual)
    assert [
        (doc_id, *leak.values()) for doc_id, _, leaks in actual for leak in leaks
    ] == [
        (21, 1, 10, 0, 26, 10),
        (22, 1, 10, 2, 26, 10),
        (24, 2, 100, 20, 116, 100),
        (25, 2, 20, 0, 36, 100),
        (26, None, 6, 0, 22, 6),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (9, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[1][1])],
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert rows(clean_df) == rows(make_documents_df(spark, EDGE_CASE_ROWS))
    assert rows(drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, []))) == rows(
        docs
    )


def test_sample_corpus_contamination_equals_verbatim_matches(spark, sample_shop):
    expected = sample_shop.rows("""
        SELECT doc_id, item_id FROM documents d
        JOIN benchmark b ON contains(upper(d.text), upper(b.text))""")
    actual = rows(
        benchmark_contamination(spark, sample_shop.folder), "doc_id", "leaks.item_id"
    )
    assert (
        [(doc_id, item_id) for doc_id, item_ids in actual for item_id in item_ids]
        == expected
        != []
    )
