"""End-to-end pipeline tests. The injected insult, benchmark item and password are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import make_df, rows

BENCHMARK_ITEM = "Which of these seven rivers flows north through the old salt desert?"
CLEAN_DOCS = [(n, random_text(n, 100), f"source {n % 3}") for n in range(100, 160)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 50)} You blorg. {random_text(-n, 50)}", "web")
    for n in range(200, 220)
]
NEAR_DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].replace("a", "A"), "web"),
    (301, f"{CLEAN_DOCS[1][1]} The end.", None),
]
CONTAMINATED_DOCS = [
    (400, f"{random_text(400, 50)} {BENCHMARK_ITEM.replace('seven', 'six')}", "web")
]


def make_password_docs(password: str) -> list[tuple]:
    return [(500, f"{random_text(500, 50)} password: {password} ok", "web")]


def write_input_tables(
    spark, data_dir: Path, records: list, labels: list, items: list
) -> str:
    tables = {
        "documents": make_documents_df(spark, records),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path) -> str:
    records = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *NEAR_DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *make_password_docs("hunter22"),
    ]
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    return write_input_tables(spark, tmp_path, records, labels, [(1, BENCHMARK_ITEM)])


def test_each_stage_removes_only_its_target_content(spark, planted):
    distinct_edge_cases = list(dict.fromkeys(EDGE_CASE_ROWS))
    secret_docs = make_password_docs("hunter22")
    expected = {
        "toxicity": [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            *NEAR_DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *secret_docs,
        ],
        "near_duplicates": [
            *distinct_edge_cases,
            *CLEAN_DOCS,
            *CONTAMINATED_DOCS,
            *secret_docs,
        ],
        "decontamination": [*distinct_edge_cases, *CLEAN_DOCS, *secret_docs],
        "secrets": [*distinct_edge_cases, *CLEAN_DOCS, *make_password_docs("[SECRET]")],
    }
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, planted).write.parquet(f"{planted}/{name}")
        docs = spark.read.parquet(f"{planted}/{name}")
        expected_df = make_documents_df(spark, expected[name])
        assert (docs.dtypes, rows(docs)) == (
            expected_df.dtypes,
            rows(expected_df),
        ), name

    pieces_df = STAGES[-1][1](spark, docs, planted)
    assert rows(pieces_df.filter("start = 0"), "doc_id", "source") == rows(
        docs, "doc_id", "source"
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert rows(run(spark, write_input_tables(spark, tmp_path, [], [], []))) == []
