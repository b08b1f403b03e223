"""Test quality rules against reference word counts, and compression bands on synthetic junk."""

import base64
import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.expressions import is_held_out
from paysieve.llm.quality import (
    CompressionBand,
    QualityRules,
    assess_quality,
    fit_bands,
    reject_padded,
)
from paysieve.sources.scratch import materialize
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_noise(num_words: int) -> str:
    rng = random.Random(1)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(num_words)
    )


def test_word_counts_match_reference_on_edge_cases(spark):
    at_threshold = f"a b c d e {generate_text(40)} a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "é\xa0\U0001fa99\x1c\x85 <#>",
        "a\r\na\n\na\n \n ",
        "x " * 6,
    ]
    texts += [
        at_threshold,
        at_threshold.replace(generate_text(40), generate_text(39)),
        generate_text(100_000),
        "x " * 6,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = collect_tuples(assess_quality(docs), "doc_id", *METRIC_COLUMNS)
    assert actual == [
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[6:8]] == [False, True]


def test_corpus_metrics_match_reference_and_good_documents_are_kept(spark, history_dir):
    verdicts = queries.quality_verdicts(spark, history_dir)
    texts = collect_tuples(
        read_table(spark, history_dir, "documents"), "doc_id", "text"
    )
    assert collect_tuples(verdicts, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(text)) for n, text in texts
    ]

    labelled = verdicts.join(read_table(spark, history_dir, "labels"), "doc_id")
    kept_flags = values(labelled.filter("quality = 1 AND NOT base_failed"), "kept")
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 100


def test_compression_bands_reject_texts_that_pass_word_count_rules(spark):
    paginated_urls = " ".join(
        f"https://example.org/catalogue/item?page={n}" for n in range(400)
    )
    expected_reasons = {
        generate_text(12): None,
        generate_text(50_000): None,
        None: "too_short",
        "a b c " * 20: "repeated_words",
        paginated_urls: "repetitive",
        generate_noise(200): "incompressible",
        f"{paginated_urls[:4_000]} {generate_noise(200)}": "odd_chunks",
    }
    assessed = collect_dicts(assess_quality(documents(spark, expected_reasons)))
    assert [(row["reason"], row["kept"]) for row in assessed] == [
        (reason, reason is None) for reason in expected_reasons.values()
    ]
    assert assessed[2]["ratio"] is None
    assert (
        assessed[-1]["n_repetitive_chunks"]
        >= 3
        <= assessed[-1]["n_incompressible_chunks"]
    )


def test_ratio_thresholds_depend_on_length_and_are_inclusive(spark):
    short = generate_text(60)
    long = generate_text(120)
    ratio = len(zstandard.compress(short.encode(), 3)) / len(short)
    rules = QualityRules(
        bands=[
            CompressionBand(len(short), ratio, ratio),
            CompressionBand(len(long), 0.9, 1.0),
        ]
    )
    assessed = assess_quality(documents(spark, [short, long]), rules)
    assert collect_tuples(assessed, "doc_id", "reason") == [
        (0, None),
        (1, "repetitive"),
    ]


def test_fitted_bands_reject_held_out_text_padded_with_symbols(spark, long_history_dir):
    docs, labels = (
        read_table(spark, long_history_dir, name) for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    rules = fit_bands(labelled.filter(~is_held_out()).filter("quality = 1"))
    assessed = assess_quality(labelled.filter(is_held_out()), rules).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        collect_tuples(
            assessed.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.5


def test_texts_longer_than_training_data_fall_back_to_wide_band(spark):
    train_df = documents(spark, [generate_text(100, seed) for seed in range(60)])
    rules = fit_bands(train_df, QualityRules(bands=[CompressionBand(16, 0.1, 2.0)]))
    assert len(rules.bands) > 1
    assert values(
        assess_quality(documents(spark, [generate_text(20_000)]), rules), "kept"
    ) == [True]


def test_unsupervised_thresholds_reject_most_low_quality_documents(
    spark, long_history_dir
):
    verdicts = queries.quality_verdicts(spark, long_history_dir).filter(
        "NOT base_failed"
    )
    labelled = verdicts.join(read_table(spark, long_history_dir, "labels"), "doc_id")
    pass_rates = dict(
        collect_tuples(
            labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.5


def test_detects_padding_despite_duplicates_and_keeps_non_latin_text(spark):
    def generate_padded_text(num_words: int) -> str:
        return generate_text(num_words).replace(" ", "*** ")

    clean_texts = [generate_text(150 + seed, seed) for seed in range(700)]
    expected_reasons = {
        generate_padded_text(150): "padded",
        generate_text(300, lang="ру"): None,
        generate_text(50_000): None,
        None: "too_short",
        "": "too_short",
    }
    texts = [*expected_reasons, *[generate_padded_text(240)] * 400, *clean_texts]
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "limit", F.lit("theirs")
    )
    assessed = materialize(assess_quality(docs))
    result = reject_padded(assessed)
    assert result.columns == [*assessed.columns, "least_ratio"]
    expected = [
        *expected_reasons.values(),
        *["padded"] * 400,
        *[None] * len(clean_texts),
    ]
    assert collect_tuples(result, "doc_id", "reason", "kept") == [
        (n, reason, reason is None) for n, reason in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("corpus", "min_bytes", "padded"),
    [
        ("history_dir", 7_200, [568, 601, 825, 981]),
        ("long_history_dir", 22_200, [1439, 2021, 4314, 6285, 8260]),
    ],
)
def test_detects_padding_in_longest_documents(
    spark, request, corpus, min_bytes, padded
):
    verdicts = queries.quality_verdicts(spark, request.getfixturevalue(corpus))
    longest_docs = verdicts.filter(F.col("n_bytes") > min_bytes)
    assert values(longest_docs.filter("reason = 'padded'"), "doc_id") == padded
    assert verdicts.filter("kept AND least_ratio IS NULL").isEmpty()


def test_small_corpus_thresholds_tolerate_duplicates_and_keep_length_outliers(spark):
    # The padded text is synthetic test data.
    duplicates = [generate_text(150).replace(" ", "*** ")] * 100
    clean_texts = [
        generate_text(12),
        generate_text(50_000),
        *(generate_text(100 + 5 * seed, seed) for seed in range(40)),
    ]
    result = reject_padded(
        materialize(assess_quality(documents(spark, duplicates + clean_texts)))
    )
    expected = ["padded"] * len(duplicates) + [None] * len(clean_texts)
    assert collect_tuples(result, "doc_id", "reason") == list(enumerate(expected))


def test_empty_input_returns_no_verdicts_and_default_bands(spark):
    assert fit_bands(documents(spark, [])) == QualityRules()
    assert assess_quality(documents(spark, [])).collect() == []
    assert reject_padded(assess_quality(documents(spark, []))).collect() == []
