"""Count greedy WordPiece tokens in one pass over each word, without materializing the pieces.

Implements the LinMaxMatch automaton (Song et al., "Fast WordPiece Tokenization", 2021). When the
vocabulary trie has no edge for the next character, a failure link gives the node where matching
resumes, and a precomputed failure pop count gives the number of longest matches completed.
No character is read twice, so the cost is linear in the text length regardless of piece length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillflow.llm import documents
from tillflow.llm.arrays import RaggedArray
from tillflow.llm.cluster import map_slices
from tillflow.llm.words import tokenize_whitespace

CONTINUATION_PREFIX = "##"
WORD_CACHE_SIZE = 1 << 18

# As in BERT, each punctuation mark and each Chinese character is a separate word.
_STANDALONE_CHARACTERS = r"\p{P}!-/:-@\[-`{-~\p{Han}"
_WORD_PATTERN = regex.compile(
    rf"[^\s{_STANDALONE_CHARACTERS}]+|[{_STANDALONE_CHARACTERS}]"
)

_WORD_START, _WORD_REST, _NO_LINK = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read the pieces from a vocabulary file, with continuation pieces prefixed by `##`.

    Accepts a text file with one piece per line, a WordPiece `.json` from the tokenizers library,
    or a SentencePiece `.model`. For SentencePiece, `▁` marks word-initial pieces, and single
    characters may also start a word.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} holds no word-piece vocabulary")
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    normal_pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    word_pieces = [
        piece[1:] if piece[0] == "▁" else CONTINUATION_PREFIX + piece
        for piece in normal_pieces
    ]
    return [piece for piece in word_pieces if piece] + [
        piece for piece in normal_pieces if len(piece) == 1
    ]


class PieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [_NO_LINK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                self._links[node], self._popped[node] = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WORD_REST if is_continuation else _WORD_START
        for character in (
            piece[len(CONTINUATION_PREFIX) :] if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return the next node and pop count."""
        n_pops = 0
        while True:
            n_pops = n_pops + self._popped[node]
            node = self._links[node]
            if node == _NO_LINK:
                return _NO_LINK, 0
            if character in self._edges[node]:
                return self._edges[node][character], n_pops

    def pieces_in(self, word: str) -> int:
        """Return a word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        edges = self._edges
        node = _WORD_START
        n_pieces = 0
        for character in word:
            if character in edges[node]:
                node = edges[node][character]
                continue
            node, n_pops = self._fail(node, character)
            if node == _NO_LINK:
                return 0
            n_pieces += n_pops
        while node > _WORD_REST:
            n_pieces = n_pieces + self._popped[node]
            node = self._links[node]
        return n_pieces if node == _WORD_REST else 0

    @cached_property
    def tally(self):
        """A memoized function that counts the words, tokens and unknown words in UTF-8 text."""

        @lru_cache(WORD_CACHE_SIZE)
        def compute_counts(utf8: bytes) -> tuple[int, int, int]:
            piece_counts = list(
                map(
                    self.pieces_in, _WORD_PATTERN.findall(utf8.decode(errors="replace"))
                )
            )
            n_unknown = piece_counts.count(0)
            return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

        return compute_counts


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row.

    Matching is case-sensitive, with no limit on word length. A word that cannot be tokenized counts
    as one unknown token. All counts are zero for null, empty or blank text.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))
    count_columns = ["n_words", "n_tokens", "n_unknown"]

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, word_ids = tokenize_whitespace(batch["text"])
        counts = np.array(list(map(automaton.value.tally, words)), np.int64).reshape(
            -1, 3
        )
        totals = [
            RaggedArray(column[word_ids.values], word_ids.bounds).sums()
            for column in counts.T
        ]
        return {"doc_id": batch["doc_id"], **dict(zip(count_columns, totals))}

    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *count_columns])
    return map_slices(
        docs.select(documents.doc_id(), documents.text()), count_batch, schema
    )
