"""Test secret spans against a Python regex reference. All credentials are fake test data."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words
from tests.support import assert_same_rows, make_df, rows
from tillflow.llm import secret_scan
from tillflow.llm.plans import secret_spans
from tillflow.llm.randomness import ENCODINGS, run_randomness_tests, with_q_values
from tillflow.llm.secret_scan import find_secrets, redact_secrets

# Secret kind -> (pattern, capture group to measure, minimum length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    "😀 PassWord = 'hunter22' é API_KEY:short apikey\":\"a/b+c.d=",
    "token: token: abcdef token=token=abcdef paſſword=abcdefg",
    f"AKIA{'B' * 15} AKIA{'B' * 16} AKIAAKIA{'7' * 24}x",
    f"{'a' * 23} {'a' * 24} secret={'0f' * 20}",
    "passwd=abcdef " * 2000,
]
NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "org/example/project/src/main/resources/v2",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "release-notes-2019-03-04-final",
    "MAXIMUM_CONNECTION_POOL_SIZE",
    "-" * 40,
]


def reference_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(encoding: str, length: int, seed: int) -> str:
    rng = random.Random(f"{encoding} {seed}")
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_edge_case_spans_match_reference_without_python_udfs(spark, monkeypatch):
    def store_with_plan_check(df, *args):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("Python|InArrow|InPandas", plan)
        return original_store(df, *args)

    original_store = secret_scan.store
    monkeypatch.setattr(secret_scan, "store", store_with_plan_check)
    edge_id_rows = [
        (20, EDGE_CASE_TEXTS[0]),
        (20, EDGE_CASE_TEXTS[1]),
        (None, EDGE_CASE_TEXTS[2]),
    ]
    records = [*enumerate(EDGE_CASE_TEXTS, 20), *edge_id_rows, *EDGE_CASE_ROWS]
    actual = [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans])
        for doc_id, spans in rows(find_secrets(make_documents_df(spark, records)))
    ]
    assert_same_rows(
        actual, [(record[0], reference_pattern_spans(record[1])) for record in records]
    )


def test_sample_corpus_counts_and_digests_match_reference(spark, sample_shop):
    expected = []
    for doc_id, text in sample_shop.rows("SELECT doc_id, text FROM documents"):
        spans = reference_pattern_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert [
        row[:5] for row in rows(secret_spans(spark, sample_shop.folder))
    ] == expected


def test_detects_random_keys_without_a_pattern_and_ignores_non_secrets(spark):
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        random_key(encoding, 40, seed) for encoding in encodings for seed in range(30)
    ]
    long_words = ["".join(words(seed, 9)).capitalize() for seed in range(200)]
    texts = [f"see {token} here" for token in keys + NON_SECRET_TOKENS + long_words]
    spans = rows(
        find_secrets(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "spans.start",
    )

    assert np.mean([starts == [4] for _, starts in spans[: len(keys)]]) >= 0.95
    assert [texts[doc_id] for doc_id, starts in spans[len(keys) :] if starts] == []


def test_random_string_z_scores_are_standard_normal_for_each_encoding(spark):
    keys = [
        (name, random_key(name, 400, seed)) for name in ENCODINGS for seed in range(120)
    ]
    scored_df = run_randomness_tests(
        make_df(spark, "made_as string, token string", keys)
    )
    scores = rows(
        scored_df, "made_as", "encoding", "z_uniform", "z_runs", "z_serial", "p_random"
    )

    assert all(row[0] == row[1] for row in scores)
    by_encoding = np.array([row[2:] for row in scores]).reshape(len(ENCODINGS), 120, 4)
    assert np.abs(by_encoding[:, :, :3].mean(axis=1)).max() < 0.3
    assert np.abs(by_encoding[:, :, :3].std(axis=1) - 1).max() < 0.25
    assert (by_encoding[:, :, 3] < 0.1).mean() == pytest.approx(0.1, abs=0.04)


def test_q_values_use_benjamini_hochberg_per_length_bucket(spark):
    short = [("x" * 20, "hex", 1.0, p) for p in [0.00099, 0.0099, *[0.99] * 98]]
    long = [("x" * 32, "hex", 1.0, 0.0099), ("x" * 63, "hex", 1e-9, 1e-9)]
    schema = "token string, encoding string, p_random double, p_ordinary double"
    actual = rows(
        with_q_values(make_df(spark, schema, short + long)).distinct(),
        "token",
        "q_value",
    )
    assert [q for _, q in actual] == pytest.approx([0.1, 0.5, 1.0, 0.02, 1.0])


def test_redaction_replaces_only_secret_values(spark):
    key = random_key("base64", 43, 1)
    raw_text = f"😀 token = \"{'0f' * 20}.x\", {key}= and AKIA{'7' * 30}"
    expected_text = '😀 token = "[SECRET]", [SECRET] and [SECRET]'

    def make_corpus_df(text: str):
        return make_documents_df(
            spark, [*EDGE_CASE_ROWS, (9, text), (None, text), (None, text)]
        )

    redacted_df = redact_secrets(make_corpus_df(raw_text), length_column="n_chars")
    assert redacted_df.dtypes == make_corpus_df(expected_text).dtypes
    assert rows(redacted_df) == rows(make_corpus_df(expected_text))


def test_redaction_handles_invalid_utf8_and_long_text_with_many_secrets(spark):
    # The first text intentionally contains invalid UTF-8.
    template = "é😀 " * 10 + "passwd={} "
    texts = [
        b"\xf0 a \xf0 b password=hunter22 end",
        (template.format("abcdef") * 20_000).encode(),
    ]
    binary_df = make_df(spark, "doc_id bigint, text binary", enumerate(texts))
    docs_df = binary_df.withColumn("text", binary_df["text"].cast("string"))
    assert rows(redact_secrets(docs_df)) == [
        (0, "\ufffd a \ufffd b password=[SECRET] end"),
        (1, template.format("[SECRET]") * 20_000),
    ]
