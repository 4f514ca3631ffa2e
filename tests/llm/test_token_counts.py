"""Test WordPiece counts against a quadratic greedy reference and the tokenizers library."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.normalizers import BertNormalizer
from tokenizers.pre_tokenizers import BertPreTokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, rows
from tillflow.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tillflow.llm.tokenizer import get_tokenizer_path


def count_greedy_pieces(word: str, pieces: set[str]) -> int:
    count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in pieces
        ]
        if not ends:
            return 0
        count, start = count + 1, max(ends)
    return count


def build_reference_tokenizer(pieces: list[str]) -> Tokenizer:
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(["[UNK]", *sorted(set(pieces))])
    }
    reference = Tokenizer(
        WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    reference.normalizer = BertNormalizer(
        clean_text=False, strip_accents=False, lowercase=False
    )
    reference.pre_tokenizer = BertPreTokenizer()
    return reference


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=4)),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_automaton_counts_equal_greedy_longest_match(
    initial_pieces, continuations, words
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuations}
    automaton = PieceAutomaton(pieces)
    assert list(map(automaton.pieces_in, words)) == [
        count_greedy_pieces(word, pieces) for word in words
    ]


def test_counts_match_reference_on_sample_and_edge_case_rows(spark, sample_shop):
    pieces = read_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))
    reference = build_reference_tokenizer(pieces)
    # Skip the row with the longest word: the reference tokenizer is cubic in word length.
    records = [row[:2] for row in EDGE_CASE_ROWS if row[0] != 6]
    records += sample_shop.rows("SELECT doc_id, text FROM documents WHERE doc_id < 200")

    encodings = reference.encode_batch([text or "" for _, text in records])
    expected = [
        (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        for (doc_id, _), encoding in zip(records, encodings)
    ]
    assert_same_rows(
        rows(count_tokens(make_documents_df(spark, records), pieces)), expected
    )


def test_long_word_is_fully_tokenized_or_counts_as_one_unknown_token(spark):
    docs_df = make_documents_df(spark, [(1, "a" * 300_001), (2, "a" * 300_000 + "b")])
    assert rows(count_tokens(docs_df, ["a", "##a", "##aaa"])) == [
        (1, 1, 100_001, 0),
        (2, 1, 1, 1),
    ]
    assert rows(count_tokens(docs_df.limit(0), ["a"])) == []


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert rows(count_tokens(docs_df, ["a", "##\ufffd"])) == [(1, 1, 2, 0)]


def test_reads_word_pieces_from_vocab_txt_and_tokenizer_json(tmp_path):
    (tmp_path / "vocab.txt").write_text("play\n##ing\n")
    build_reference_tokenizer(["play", "##ing"]).save(str(tmp_path / "vocab.json"))
    assert read_word_pieces(str(tmp_path / "vocab.txt")) == ["play", "##ing"]
    assert set(read_word_pieces(str(tmp_path / "vocab.json"))) == {
        "[UNK]",
        "play",
        "##ing",
    }
