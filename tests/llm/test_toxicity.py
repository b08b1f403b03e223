"""Test toxicity scoring on held-out data and edge cases. The insults are invented words."""

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.expressions import is_held_out
from paysieve.llm.toxicity import (
    ToxicityTrainingSettings,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples, values

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["grobnitz", "snarfwad"]
TEXTS = [
    f"{generate_text(40, n)} {INSULTS[n % 2] * (n < 40)} {generate_text(9, -n)}"
    for n in range(160)
]


def labels(spark, rows):
    return create_df(
        spark, [dict(zip(LABEL_SCHEMA, row)) for row in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(n, int(n < 40)) for n in range(161)]
    edge_case_labels = [(None, 1), (50, None), (51, 7), (0, 0), (1, 1), (999, 1)]
    docs = with_conflicting_columns(documents(spark, [*TEXTS, None]))
    return train_toxicity_model(
        docs, with_conflicting_columns(labels(spark, valid_labels + edge_case_labels))
    )


def test_held_out_precision_and_recall(spark, long_history_dir):
    scored = queries.toxicity_scores(spark, long_history_dir).filter("held_out")
    labelled = scored.join(read_table(spark, long_history_dir, "labels"), "doc_id")
    predicted, toxic = np.array(collect_tuples(labelled, "predicted", "toxic")).T
    true_positives = (predicted & toxic).sum()
    assert true_positives >= 0.85 * toxic.sum() > 40
    assert true_positives >= 0.85 * predicted.sum()


def test_concatenated_clean_texts_are_not_flagged(spark, long_history_dir):
    docs, labels_df = (
        read_table(spark, long_history_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_toxicity_model(docs, labels_df.filter(~is_held_out()))
    clean_texts = values(
        docs.join(labels_df, "doc_id").filter(is_held_out()).filter("toxic = 0"), "text"
    )
    concatenated_docs = documents(
        spark, ["\n".join(clean_texts[:200]), "\n".join(clean_texts)]
    )
    assert values(score_toxicity(concatenated_docs, trained_model), "predicted") == [
        0,
        0,
    ]


def test_detects_insult_regardless_of_passage_boundaries(spark, model):
    texts = [f"{' ' * offset}grobnitz{' ' * (192 - offset)}" for offset in range(193)]
    scored = score_toxicity(documents(spark, texts), model, passage_chars=100)
    assert values(scored, "predicted") == [1] * len(texts)


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    duplicate_row = {"doc_id": None, "text": "You SNARFWADS!"}
    texts = [
        None,
        "",
        generate_text(50_000, 777),
        f"{generate_text(50_000, 777)} grobnitz",
        duplicate_row,
        duplicate_row,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scored = score_toxicity(docs, model)
    assert scored.columns == docs.columns
    rows = collect_tuples(scored, "doc_id", "predicted", "score")
    assert [row[:2] for row in rows] == [
        (None, 1),
        (None, 1),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    ]
    assert rows[2][2] == rows[3][2] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_repeated_insult_scores_higher(spark, model):
    docs = documents(
        spark, ["grobnitz ba ke ba ke", "grobnitz ba ke ba ke grobnitz ba ke"]
    )
    (_, single_score), (_, repeated_score) = collect_tuples(
        score_toxicity(docs, model), "doc_id", "score"
    )
    assert single_score < repeated_score


def test_feature_counts_are_capped(spark, model):
    docs = documents(spark, ["grobnitz " * 3, "grobnitz " * 300])
    assert len(set(values(score_toxicity(docs, model), "score"))) == 1


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], (0.5, 1)), ([(n, 0) for n in range(40, 160)], (0.1, 0))],
)
def test_missing_class_falls_back_to_prior_of_capped_sample(spark, known, expected):
    docs = documents(spark, TEXTS)
    model = train_toxicity_model(
        docs, labels(spark, known), ToxicityTrainingSettings(max_per_class=8)
    )
    (actual,) = set(collect_tuples(score_toxicity(docs, model), "score", "predicted"))
    assert actual == pytest.approx(expected)
