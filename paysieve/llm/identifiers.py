"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import regex_matches
from paysieve.llm.spans import find_pattern_spans


@dataclass(frozen=True)
class _IdentifierSpec:
    """A regex, a prefilter character present in every match, a validator and a canonicalizer."""

    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(regex_matches(F.reverse(value), "[0-9]"), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_IDENTIFIER_SPECS = {
    "email": _IdentifierSpec(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    "ip": _IdentifierSpec(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address, F.lower
    ),
    "card": _IdentifierSpec(
        r"[0-9](?:[ -]?[0-9]){12,}+", "", _is_card, _extract_digits
    ),
    "phone": _IdentifierSpec(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone, _extract_digits
    ),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_SPECS)


def find_identifier_spans(text: Column) -> Column:
    """Return each identifier's `kind`, `start`, `end` and `entity`, ordered by kind, then start.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is discarded entirely. `entity` is a hash of the canonical form, so it is the same
    for all formatting variants of an identifier.
    """
    return F.concat(
        *(
            _find_spans_of_kind(text, kind, spec)
            for kind, spec in _IDENTIFIER_SPECS.items()
        )
    )


def _find_spans_of_kind(text: Column, kind: str, spec: _IdentifierSpec) -> Column:
    def annotate_span(span: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.xxhash64(F.lit(kind), spec.canonical(span["value"])).alias("entity"),
        )

    valid_spans = F.filter(
        find_pattern_spans(text, spec.pattern),
        lambda span: spec.is_valid(span["value"]),
    )
    return F.when(
        text.contains(spec.sign), F.transform(valid_spans, annotate_span)
    ).otherwise(F.array())
