"""Test language identification: held-out accuracy, agreement with naive Bayes, and edge cases."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.char_ngrams import CharNgrams
from paysieve.llm.corpus import read_table
from paysieve.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples, values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(80, n, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(5)
    ]
    invalid_rows = [{"text": None, "lang": "xx"}, {"text": "no label"}]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + invalid_rows))
    )


def test_hashed_counts_match_ngram_counts_across_batches_and_chunks():
    texts = [
        "",
        "a",
        "Ab\nab",
        "\U0001fa99é" * 3,
        "xyz" * 60_000 + "!",
        *["tiny"] * 2_000,
    ]
    ngrams = CharNgrams(orders=(1, 3, 5), bits=22)
    actual = [
        sorted(matrix.counts[matrix.rows == row])
        for matrix in ngrams.matrices(texts)
        for row in range(matrix.height)
    ]
    padded = (f" {text} ".lower().replace("\n", " ") for text in texts)
    expected = (
        Counter(
            text[pos : pos + n]
            for n in ngrams.orders
            for pos in range(len(text) - n + 1)
        )
        for text in padded
    )
    assert actual == [sorted(counts.values()) for counts in expected]


def test_held_out_accuracy_meets_threshold(spark, history_dir):
    predictions = queries.language_predictions(spark, history_dir).filter("held_out")
    joined = predictions.join(read_table(spark, history_dir, "documents"), "doc_id")
    correct = values(
        joined.select((F.col("lang") == F.col("lang_pred")).alias("right")), "right"
    )
    assert len(correct) > 100 and sum(correct) >= 0.98 * len(correct)


def test_score_equals_model_posterior(spark, model):
    (matrix,) = model.ngrams.matrices(["e"])
    log_likelihood = model.log_likelihoods[:, matrix.features] @ matrix.counts
    joint = np.exp(model.log_priors + log_likelihood / len(model.ngrams.orders))
    actual = collect_tuples(
        identify_language(documents(spark, ["e"]), model), "lang_pred", "score"
    )
    expected_score = pytest.approx(joint.max() / joint.sum())
    assert actual == [(model.languages[joint.argmax()], expected_score)]


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    mixed_text = generate_text(3_000, 1, "aa") + " " + generate_text(60_000, 2, "oo")
    duplicate = {"doc_id": None, "text": generate_text(5, 9, "ру")}
    docs = documents(spark, [None, "", "12 + 3 …", mixed_text, duplicate, duplicate])
    docs = with_conflicting_columns(docs)
    predictions = identify_language(docs, model)
    assert model.languages == ("aa", "oo", "ру")
    assert predictions.columns == docs.columns
    assert collect_tuples(predictions, "doc_id", "lang_pred", F.round("score", 3)) == [
        *[(None, "ру", 1.0)] * 2,
        *((n, "und", 0.0) for n in range(3)),
        (3, "oo", 1.0),
    ]
    filtered_docs = filter_by_language_confidence(docs, model)
    assert collect_tuples(filtered_docs) == collect_tuples(
        docs.filter("doc_id IS NULL OR doc_id = 3")
    )


def test_rejects_texts_in_unseen_scripts(spark, model):
    # Synthetic text: known syllables with their code points shifted into other Unicode scripts.
    unseen = [
        generate_text(200, seed).translate(
            {code: code + shift for code in range(ord("a"), ord("z"))}
        )
        for seed, shift in enumerate([0x350, 0x570, 0x8B4, 0x2FE1, 0x4DA0])
    ]
    known = [
        generate_text(3, 50),
        generate_text(200, 51, "oo"),
        f"{generate_text(200, 52, 'ру')} {unseen[0]}",
    ]
    docs = documents(spark, known + unseen)
    assert values(filter_by_language_confidence(docs, model), "doc_id") == [0, 1, 2]
    assert filter_by_language_confidence(docs, model, min_familiar=0).count() > len(
        known
    )


def test_handles_invalid_utf8(spark, model):
    # Deliberately corrupted bytes.
    malformed = spark.range(1).select(
        F.lit(b"bake \xff\xc3 mito").cast("string").alias("text")
    )
    assert values(identify_language(malformed, model), "lang_pred") == ["aa"]


def test_ties_resolve_to_first_language_and_are_rejected(spark):
    docs = documents(spark, [{"text": "same", "lang": lang} for lang in "cab"])
    tied_model = train_language_model(docs)
    predictions = collect_tuples(
        identify_language(docs, tied_model), "lang_pred", "score"
    )
    assert predictions == [("a", pytest.approx(1 / 3))] * 3
    assert filter_by_language_confidence(docs, tied_model).isEmpty()


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, ["text", "1"])
    assert values(identify_language(docs, empty_model), "lang_pred") == ["und", "und"]
    assert values(filter_by_language_confidence(docs, empty_model), "text") == ["text"]


def test_training_raises_on_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            documents(spark, [{"text": "a", "lang": str(n)} for n in range(300)])
        )
