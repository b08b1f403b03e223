"""Test PII detection against reference regexes, and masking of terms that disclose identifiers.

All names, addresses and numbers in these tests are fictitious.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.identifiers import find_identifier_spans
from paysieve.llm.sanitisation import DisclosurePolicy, find_revealing_terms, sanitise
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_tuples, values

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111-1111 1111"


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 13 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def detect_spans(spark, texts: list) -> list[list[tuple]]:
    rows = collect_tuples(
        documents(spark, texts), "doc_id", find_identifier_spans(F.col("text"))
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in rows
    ]


def test_identifier_spans_match_reference_regexes(spark):
    fragments = [
        *"a@._-+ ()05",
        "\U0001fa99",
        "é",
        "x@y.z",
        "1.2",
        "255.",
        "256",
        "0000",
        CARD_NUMBER,
    ]
    fragments += ["+1 (555) 010-", "10.0.0.1", "\n"]
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"1 {CARD_NUMBER}",
    ]
    texts += ["000000000000255.1.1.1", "99999999999.1.1.1"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    assert detect_spans(spark, texts) == [find_expected_spans(text) for text in texts]


def test_handles_long_character_runs_and_many_identifiers(spark):
    runs = ["a" * 500_000, "7" * 500_000, "1 " * 250_000, "a@" + "b." * 200_000 + "c"]
    *run_spans, email_spans = detect_spans(spark, [*runs, "é a@b.c " * 30_000])
    assert run_spans == [[], [], [], [("email", 0, 400_003)]]
    assert email_spans == [
        ("email", offset + 2, offset + 7) for offset in range(0, 240_000, 8)
    ]


def test_corpus_spans_match_reference_regexes(spark, history_dir):
    texts = collect_tuples(
        read_table(spark, history_dir, "documents"), "doc_id", "text"
    )
    rows = collect_tuples(queries.personal_data_spans(spark, history_dir))
    for (doc_id, text), (*summary, all_spans) in zip(texts, rows, strict=True):
        spans = find_expected_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        ]
        assert all_spans.startswith(serialised) and bool(all_spans) == bool(spans)


def test_revealing_terms_are_generalised_or_removed(spark):
    pii_texts = [
        f"ask Quillfeather in Bakewell at Q@example.org {'to ' * n}" for n in range(4)
    ]
    duplicates = ["Copied only, at 10.1.1.1"] * 5
    clean_texts = [
        f"ask in at to bakery {generate_text(5, seed)}" for seed in range(90)
    ] + ["Bakewell"]
    docs = documents(spark, pii_texts + duplicates + clean_texts)

    assert collect_tuples(
        find_revealing_terms(docs), "term", "disclosure", "replacement"
    ) == [
        ("bakewell", pytest.approx(math.log(4 / 5 / 0.04) / -math.log(0.04)), "ba*"),
        ("quillfeather", 1.0, "[REMOVED]"),
    ]
    rows = collect_tuples(
        sanitise(docs), "doc_id", "sanitised", "spans.kind", "spans.start"
    )
    assert rows[0][1] == "ask [REMOVED] in ba* at [EMAIL] "
    assert rows[0][2:] == (["email", "term", "term"], [32, 4, 20])
    assert [row[1] for row in rows[4:]] == ["Copied only, at [IP]"] * 5 + clean_texts

    masked_everywhere = collect_tuples(
        sanitise(docs, DisclosurePolicy(everywhere=True)), "doc_id", "sanitised"
    )
    assert masked_everywhere == [*(row[:2] for row in rows[:-1]), (99, "ba*")]


@pytest.mark.parametrize("near", [0, 2, 5])
def test_term_is_counted_and_masked_regardless_of_distance_to_entity(spark, near):
    bodies = ["and " * (n if n < near else 500 + n) for n in range(6)]
    pii_texts = [f"Dear Quillfeather {body}q@example.org" for body in bodies]
    clean_texts = [f"Dear all and {generate_text(5, seed)}" for seed in range(94)]
    docs = documents(spark, pii_texts + clean_texts)
    masked = [f"Dear [REMOVED] {body}[EMAIL]" for body in bodies]
    assert collect_tuples(sanitise(docs), "doc_id", "sanitised") == list(
        enumerate(masked + clean_texts)
    )


def test_duplicate_rows_and_words_inside_identifiers_do_not_lower_disclosure_score(
    spark,
):
    address = "quillfeather@example.org"
    duplicates = [{"doc_id": None, "text": f"ask Quillfeather at {address}"}] * 3
    texts = [
        *duplicates,
        f"Quillfeather at {address}",
        f"ask {address}",
        *["ask at"] * 20,
    ]
    terms_df = find_revealing_terms(documents(spark, texts))
    assert collect_tuples(terms_df, "term", "disclosure") == [("quillfeather", 1.0)]


def test_sanitises_edge_case_documents(spark):
    expected_by_text = {
        None: None,
        "": "",
        "\ufeff\U0001fa99 a@b.c\ufeff é": "\ufeff\U0001fa99 [EMAIL]\ufeff é",
        "call +1.212.155.0100 now": "call [PHONE][IP] now",
        f"{generate_text(50_000)} {CARD_NUMBER}": f"{generate_text(50_000)} [CARD]",
        "x 1.1.1.1 y " * 5_000: "x [IP] y " * 5_000,
    }
    duplicate_row = {"doc_id": None, "text": "a@b.c"}
    docs = with_conflicting_columns(
        documents(spark, [*expected_by_text, duplicate_row, duplicate_row])
    )
    result = sanitise(docs)
    assert result.columns == docs.columns
    assert collect_tuples(result, "doc_id", "sanitised", "found") == [
        *[(None, "[EMAIL]", "theirs")] * 2,
        *((n, text, "theirs") for n, text in enumerate(expected_by_text.values())),
    ]


def test_handles_empty_input_and_entity_present_in_every_document(spark):
    assert sanitise(documents(spark, [])).collect() == []
    footers = documents(spark, [f"page {n} by a@b.c" for n in range(3)])
    assert values(sanitise(footers), "sanitised") == [
        f"page {n} by [EMAIL]" for n in range(3)
    ]
