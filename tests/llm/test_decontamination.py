"""Test the positional index and the contamination rule against a brute-force scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.crowds import COPIES_PER_TASK
from paysieve.llm.decontamination import drop_contaminated, measure_contamination
from paysieve.llm.expressions import document_key
from paysieve.llm.positional_index import PositionalIndex
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_expected_contamination(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Return (id, word count, matched word count, item ids, contaminated) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[pos : pos + 13]].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for pos in range(len(words) - length + 1):
                if (ngram := words[pos : pos + length]) in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(item_ids), is_contaminated)
        )
    return results


def benchmark(spark, items: list[tuple]):
    return create_df(
        spark, [dict(zip(ITEM_SCHEMA, item)) for item in items], ITEM_SCHEMA
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_all_exact_and_near_matches(spark, tmp_path, slop):
    rng = random.Random(5)
    texts = [rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=120) for _ in range(6)]
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 5)) for _ in range(25)]
    word_counts = Counter(word for text in texts for word in text)
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        anchor = min(range(len(phrase)), key=lambda pos: word_counts[phrase[pos]])
        for doc_id, text in enumerate(texts):
            word_at = dict(enumerate(text))
            for start in (
                pos - anchor for pos, word in word_at.items() if word == phrase[anchor]
            ):
                shifts = [
                    {
                        d
                        for d in range(-slop, slop + 1)
                        if word_at.get(start + pos + d) == word
                    }
                    for pos, word in enumerate(phrase)
                ]
                if all(shifts):
                    expected.append(
                        (phrase_id, doc_id, start, all(0 in s for s in shifts))
                    )

    docs = documents(spark, map(" ".join, texts))
    PositionalIndex.build(docs, f"{tmp_path}/index")
    phrases_df = benchmark(spark, list(enumerate(map(" ".join, phrases))))
    phrases_df = phrases_df.select(
        F.col("item_id").alias("phrase_id"), F.split("text", " ").alias("words")
    )
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").search(phrases_df, slop)
    joined = matches.join(docs, document_key() == F.col("doc_key"))
    assert collect_tuples(joined, "phrase_id", "doc_id", "start", "exact") == expected


def test_corpus_contamination_matches_brute_force_scan(spark, history_dir):
    docs = collect_tuples(read_table(spark, history_dir, "documents"), "doc_id", "text")
    items = collect_tuples(read_table(spark, history_dir, "benchmark"), *ITEM_SCHEMA)

    def hash_ids(ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*fields, len(ids), hash_ids(ids), is_contaminated)
        for *fields, ids, is_contaminated in compute_expected_contamination(docs, items)
    ]
    actual = queries.benchmark_contamination(spark, history_dir).drop("n_near_items")
    assert collect_tuples(actual) == expected
    assert any(row[-1] for row in expected)


def test_handles_edge_case_documents_and_items(spark):
    question = generate_text(20, 1, "oo")
    items = [
        (10, question),
        (9, question),
        (2, "Ünïque \U0001fa99 ok"),
        (None, "nameless item"),
    ]
    items += [(3, None), (4, "..."), (5, "ho " * 14)]
    rows = [
        (None, question),
        (None, question),
        (0, None),
        (1, ""),
        (2, "Ünïque_\U0001fa99, OK!"),
    ]
    rows += [(3, "ünïque \U0001fa99 ok"), (4, "a nameless item"), (5, "ho " * 40)]
    rows += [
        (6, f"{generate_text(380)} {question}"),
        (6, f"{generate_text(381)} {question}"),
    ]
    rows += [
        (7, f"{generate_text(80_000)} {question}"),
        (8, " ".join(question.split()[:12])),
    ]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": t} for n, t in rows])
    )
    items_df = with_conflicting_columns(benchmark(spark, items))

    expected = compute_expected_contamination(rows, items)
    actual = measure_contamination(docs, items_df)
    assert (
        collect_tuples(actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert [row[-1] for row in expected if row[0] == 6] == [True, False]

    clean_docs = drop_contaminated(docs, items_df)
    assert clean_docs.columns == docs.columns
    assert collect_tuples(clean_docs, "doc_id", "text") == [
        row for row, result in zip(rows, expected) if not result[-1]
    ]


def test_inserted_word_is_near_match_but_not_contamination(spark):
    words = generate_text(13, 3).split()
    docs = documents(spark, [" ".join([*words[:6], "really", *words[6:]])])
    actual = measure_contamination(docs, benchmark(spark, [(1, " ".join(words))]))
    assert collect_tuples(actual, "item_ids", "near_item_ids", "contaminated") == [
        ([], [1], False)
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert drop_contaminated(documents(spark, ["a"]), benchmark(spark, [])).count() == 1


def test_heavily_duplicated_row_is_indexed_once_and_scored_per_copy(spark, tmp_path):
    copies = COPIES_PER_TASK + 1
    docs = documents(spark, [*[{"doc_id": None, "text": "a b c"}] * copies, "c b"])
    assert PositionalIndex.build(docs, f"{tmp_path}/index").postings.count() == 5

    items_df = create_df(spark, [{"item_id": 7, "text": "b c"}], ITEM_SCHEMA)
    actual = (
        measure_contamination(docs, items_df).groupBy("n_hit", "contaminated").count()
    )
    assert collect_tuples(actual) == [(0, False, 1), (2, True, copies)]
