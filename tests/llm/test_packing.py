"""Test packing against a sequential deficit round-robin, and check that all tokens round-trip."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import make_df, rows
from tillflow.llm.arrays import lengths_to_bounds
from tillflow.llm.mixture import SHARE_BITS, MixtureSchedule
from tillflow.llm.packing import assemble_sequences, pack_documents
from tillflow.llm.tokenizer import Encoder, get_tokenizer_path

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path(VOCABULARY_FILE), end_id=1)


def reference_round_robin(schedule: MixtureSchedule) -> list[tuple[int, int]]:
    """Return each token's (queue, position), filling windows in order with explicit deficits."""
    deficit = defaultdict(Fraction)
    emitted = Counter()
    order = []
    while len(order) < schedule.total:
        capacity = min(schedule.window, schedule.total - len(order))
        for i, turn in enumerate(schedule.turns):
            later_tokens = sum(
                later.tokens - emitted[later] for later in schedule.turns[i + 1 :]
            )
            deficit[turn] += Fraction(capacity * turn.share, 1 << SHARE_BITS)
            allocated = min(
                max(int(deficit[turn]), capacity - later_tokens, 0),
                turn.tokens - emitted[turn],
            )
            order += [(turn.queue, emitted[turn] + step) for step in range(allocated)]
            deficit[turn] -= allocated
            emitted[turn] += allocated
            capacity -= allocated
    return order


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 40)), st.floats(0.01, 9)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 32),
)
def test_span_placement_matches_sequential_round_robin(queues, window):
    schedule = MixtureSchedule(
        [sum(lengths) for lengths, _ in queues], [w for _, w in queues], window
    )
    placements = []
    for queue, (lengths, _) in enumerate(queues):
        starts = lengths_to_bounds(lengths)[:-1]
        for span_idx, start, length, window_idx, offset in zip(
            *schedule.cut(queue, starts, np.array(lengths, np.int64))
        ):
            global_offset, position = (
                window_idx * window + offset,
                starts[span_idx] + start,
            )
            placements += [
                (global_offset + step, (queue, position + step))
                for step in range(length)
            ]
    assert sorted(placements) == list(enumerate(reference_round_robin(schedule)))


def test_deficits_stay_exact_after_a_hundred_trillion_tokens():
    schedule = MixtureSchedule([3 * 10**13, 9 * 10**13], [1, 3], 2048)
    pieces = schedule.cut(0, np.array([3 * 10**13 - 1024]), np.array([1024]))
    last_window = 12 * 10**13 // 2048 - 1
    assert (pieces.window.tolist(), pieces.length.tolist()) == (
        [last_window - 1, last_window],
        [512, 512],
    )


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(spark, encoder):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    columns = [
        "sequence_id",
        "offset",
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    ]
    pieces = rows(pack_documents(docs, encoder, 512, own_queues=2), *columns)

    actual, global_offset = Counter(), 0
    for sequence_id, offset, length, doc_id, start, doc_tokens, ids in pieces:
        assert (sequence_id * 512 + offset, len(ids)) == (global_offset, 4 * length)
        assert 0 < length <= 512 - offset
        global_offset += length
        tokens = enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        actual.update((doc_id, doc_tokens, *token) for token in tokens)

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    assert (
        rows(pack_documents(docs.repartition(5), encoder, 512, own_queues=2), *columns)
        == pieces
    )


def test_sequences_match_target_mixture_until_sources_are_exhausted(spark, encoder):
    docs = make_documents_df(
        spark, [(n, random_text(n, 60), "abc"[n % 3]) for n in range(90)]
    )
    pieces_df = pack_documents(docs, encoder, 100, {"a": 50.5, "b": 30, None: 19.5})
    counts_df = (
        pieces_df.groupBy("sequence_id")
        .pivot("source", ["a", "b", "c"])
        .sum("length")
        .fillna(0)
    )
    token_counts = np.array(rows(counts_df))[:, 1:]

    with_all_sources = token_counts[: np.flatnonzero(token_counts[:, 0])[-1]]
    cumulative_targets = np.arange(1, len(with_all_sources) + 1)[:, None] * [
        50.5,
        30,
        19.5,
    ]
    assert (
        len(with_all_sources) > 50
        and np.abs(with_all_sources.cumsum(axis=0) - cumulative_targets).max() < 2
    )
    without_source_a = token_counts[
        len(with_all_sources) + 1 : np.flatnonzero(token_counts[:, 1])[-1]
    ]
    assert np.abs(without_source_a[:, 1] - 100 * 30 / 49.5).max() < 1


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def make_piece(sequence_id: int, offset: int, *ids: int) -> tuple:
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    pieces = [make_piece(0, 2, 5), make_piece(0, 0, 3, 4), make_piece(1, 0, 6, 7)]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    sequences = rows(
        assemble_sequences(make_df(spark, schema, pieces), window=6, pad_id=9)
    )
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in sequences] == [
        (0, 3, [0, 2], [3, 4, 5, 9, 9, 9]),
        (1, 2, [0], [6, 7]),
    ]


def test_empty_input_returns_no_pieces_and_weights_must_be_positive(spark, encoder):
    assert rows(pack_documents(make_documents_df(spark, []), encoder)) == []
    with pytest.raises(ValueError, match="positive"):
        MixtureSchedule([5], [0], 8)
