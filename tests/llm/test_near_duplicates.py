"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    words,
)
from tests.support import assert_same_rows, rows
from tillflow.llm import cluster, hamming_join
from tillflow.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillflow.llm.plans import near_duplicate_components
from tillflow.llm.signatures import HammingIndex


def reference_shingles(text: str | None) -> set[tuple]:
    tokens = split_lowercase_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_groups(records: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = [set(map(hash, reference_shingles(record[1]))) for record in records]
    groups = [{n} for n in range(len(records))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right), 1
        ):
            if (
                100 * len(left & right) >= threshold_percent * len(left | right)
                and j not in groups[i]
            ):
                merged = groups[i] | groups[j]
                groups = [
                    merged if n in merged else group for n, group in enumerate(groups)
                ]
    min_ids = [
        min({records[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (r[0], len(s), min_id, r[0] == min_id)
        for r, s, min_id in zip(records, shingle_sets, min_ids)
    ]


def replace_random_words(original: list[str], num_edits: int, seed: int) -> str:
    positions = set(random.Random(seed).sample(range(len(original)), num_edits))
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(original)
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_a_key(chunk_errors):
    index = HammingIndex(0.85, chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    left = rng.integers(1 << 16, size=(500, index.length), dtype=np.uint16)
    flip_mask = rng.permuted(
        np.tile(np.arange(index.length) < index.radius, (500, 1)), axis=1
    )
    flip_mask[0] = np.isin(
        np.arange(index.length), np.linspace(0, 127, index.radius).astype(int)
    )
    right = left ^ flip_mask.astype(np.uint16)

    key_matches = index.keys(left) == index.keys(right)
    assert index.close(left, right).all() and key_matches.any(axis=1).all()
    pair_idx, table_idx = np.nonzero(key_matches)
    is_first_match = index.first_meeting(
        left[pair_idx], right[pair_idx], index.keys(left)[pair_idx, table_idx]
    )
    assert pair_idx[is_first_match].tolist() == list(range(500))
    assert not (index.keys(left[1:]) == index.keys(right[:-1])).any()


def test_sample_corpus_groups_match_brute_force(spark, sample_shop):
    expected = brute_force_groups(
        sample_shop.rows("SELECT doc_id, text FROM documents"), 85
    )
    assert rows(near_duplicate_components(spark, sample_shop.folder)) == expected


def test_dense_cluster_near_threshold_matches_brute_force_with_small_join_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_join, "SLAB_MEMBERS", 40)
    monkeypatch.setattr(hamming_join, "BLOCK_SHINGLES", 50_000)
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    template = words(1, 130)
    chain_words = [f"w{n}" for n in range(400)]
    texts = [replace_random_words(template, 1 + seed % 3, seed) for seed in range(150)]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 8)]
    # With a union of 100 shingles, an intersection of 85 meets the threshold and 84 does not.
    for prefix, overlap in (("p", 85), ("q", 84)):
        texts += [
            " ".join(f"{prefix}{n}" for n in range(size + 4)) for size in (100, overlap)
        ]
    texts += [*chain, "One  TWO", "one\ntwo", "É", "é", *[" ".join(words(2, 50))] * 60]
    records = [*enumerate(texts, 100), *EDGE_CASE_ROWS, (None, "one two")]

    expected = brute_force_groups(records, 85)
    assert 10 < len({row[2] for row in expected[:150]}) < 140
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, records), SimilaritySettings(percent=85)
    )
    assert_same_rows(rows(groups_df), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = words(3, 200)
    near_duplicates = [
        (21, replace_random_words(original, 1, 1), "a"),
        (None, replace_random_words(original, 2, 2), "b"),
    ]
    canonical_row = (20, " ".join(original), "c")
    expected_df = make_documents_df(
        spark, [*dict.fromkeys(EDGE_CASE_ROWS), canonical_row]
    )
    deduped_df = drop_near_duplicates(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *near_duplicates, canonical_row, canonical_row]
        )
    )
    assert deduped_df.columns == expected_df.columns
    assert rows(deduped_df) == rows(expected_df)
