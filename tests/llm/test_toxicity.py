"""Test held-out toxicity classification and sentence detection from document-level labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import make_df, rows
from tillflow.llm.plans import toxicity_scores
from tillflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults that share a stem.
INSULTS = ["blorgish", "blorgful", "blorger", "blorgo"]


@pytest.fixture(scope="module")
def examples(spark):
    def make_text(n: int) -> str:
        sentence = f"You {INSULTS[n // 4 % 4]} one." if n % 4 == 0 else "You kind one."
        return f"{random_text(n, 24)} {sentence} {random_text(-n - 1000, 24)}"

    docs_df = make_documents_df(
        spark, [*((n, make_text(n)) for n in range(100, 400)), *EDGE_CASE_ROWS]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(100, 400)]
    edge_labels = [
        (1, 0),
        (2, 0),
        (5, 0),
        (8, 0),
        (8, 0),
        (9, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    return docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_shop):
    labels = dict(large_shop.rows("SELECT doc_id, toxic FROM labels"))
    scored = rows(
        toxicity_scores(spark, large_shop.folder), "doc_id", "held_out", "predicted"
    )
    eval_pairs = [
        (labels[doc], pred)
        for doc, held_out, pred in scored
        if held_out and doc in labels
    ]
    y_true, y_pred = np.array(eval_pairs).T

    assert [row[:1] for row in scored] == large_shop.rows(
        "SELECT doc_id FROM documents"
    )
    # About 5% of the documents labeled toxic have no distinguishing features.
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_pred[y_true == 0].mean() <= 0.005


def test_locates_toxic_sentence_with_unseen_inflection(spark, model):
    text = f"😀 {random_text(1, 20_000)}\nSo BLORGEST of you! {random_text(2, 50)} 你好。Blorgo"
    [(score, toxic_spans)] = rows(
        score_toxicity(make_documents_df(spark, [(1, text)]), model),
        "score",
        "offending",
    )
    assert [text[s["start"] : s["end"]] for s in toxic_spans] == [
        "So BLORGEST of you! ",
        "Blorgo",
    ]
    p_non_toxic = np.exp(-model.leak) * np.prod(
        [1 - span["score"] for span in toxic_spans]
    )
    assert score == pytest.approx(1 - p_non_toxic)


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, model):
    clean_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = rows(score_toxicity(clean_df, model), "score", "offending")
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 0.5 and not toxic_spans for score, toxic_spans in scores)
    assert rows(
        drop_toxic(make_documents_df(spark, [*EDGE_CASE_ROWS, (8, "blorgo")]), model)
    ) == rows(clean_df)


def test_bounded_training_sample_is_sufficient_and_independent_of_partitioning(
    spark, examples
):
    docs_df, labels_df = examples
    baseline_model, repartitioned_model = (
        train_toxicity(df, labels_df, sample_docs=60, sample_bytes=15_000)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert baseline_model.cues.tolist() == repartitioned_model.cues.tolist()
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    assert drop_toxic(docs_df, baseline_model).count() == 225 + len(EDGE_CASE_ROWS)


def test_model_trained_without_labels_drops_no_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert drop_toxic(docs_df, untrained_model).count() == len(EDGE_CASE_ROWS)
    assert rows(score_toxicity(docs_df.limit(0), untrained_model)) == []
