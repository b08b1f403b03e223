"""Mask personal identifiers and the terms from which they could be inferred.

The protected entities are the identifiers that occur in the corpus. Masking one is ineffective if
a co-occurring term, such as a surname, rarely appears anywhere else. The disclosure risk of a term
t for an entity c is their pointwise mutual information, normalised by the information content of c:

    disclosure = log(P(c | t) / P(c)) / -log P(c)

It is 0 for an unrelated term and 1 for a term that never occurs without the entity (Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016). Probabilities
are estimated from document frequencies. A document's terms are all those outside its identifier
spans, since these remain visible once the identifiers are masked.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.llm.expressions import (
    document_key,
    let,
    regex_matches,
    unique_column_name,
)
from paysieve.llm.identifiers import find_identifier_spans
from paysieve.llm.spans import (
    sort_by_start,
    extract_gaps,
    find_pattern_spans,
    replace_spans,
)
from paysieve.sources.scratch import broadcast_if_small, materialize

REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and masking terms that reveal an entity.

    Attributes:
        max_disclosure: Terms with a higher disclosure score are generalised or removed.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur. Any
            rare word can co-occur once by chance, and exact duplicates add no evidence.
        general_length: A term is generalised to a prefix of this length plus `*`, if the prefix is
            common enough in the corpus to be safe. Otherwise the term is removed.
        everywhere: Whether to also mask revealing terms in documents without the entity. This
            covers indirect references, but modifies more text and shuffles more data.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    general_length: int = 2
    everywhere: bool = False


class _EntityStatistics(NamedTuple):
    """Entity and term occurrence statistics for a corpus.

    Attributes:
        holders: The `doc_key` and `text_key` of each row that contains an identifier.
        vocabulary: Each `term` and its document frequency, `with_term`.
        pairs: Candidate (`entity`, `term`) pairs, one row per distinct text in which they co-occur.
    """

    holders: DataFrame
    vocabulary: DataFrame
    pairs: DataFrame


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the `spans` to mask in each full `text`, and the masked text as `sanitised`.

    A span has a `kind`, `start` and `end` offsets in code points, and a `replacement`. Identifier
    spans come first, ordered by kind and start. Spans of kind `term` follow, one per occurrence of
    a term that reveals an entity in the same document, regardless of the distance between them.

    Unless `policy.everywhere` is set, texts without identifiers pass through unchanged and are not
    shuffled. Null and empty texts have no spans and are returned as is.
    All rows and columns are preserved, but existing `spans` and `sanitised` columns are overwritten.
    Duplicate rows and rows with a shared or null id are each masked according to their own text.
    """
    identifiers_col = unique_column_name(docs, "found")
    lookup_col = unique_column_name(docs, "risky")
    text = F.col("text")
    replacements = _build_replacement_maps(docs, policy).select(
        F.struct("*").alias(lookup_col)
    )
    scanned = with_column_evaluated_once(
        docs, identifiers_col, find_identifier_spans(text)
    )

    identifier_spans = F.transform(identifiers_col, _build_mask_span)
    term_spans = _find_term_spans(
        text, F.col(identifiers_col), F.col(lookup_col)["replacements"]
    )
    spans = F.when(F.isnull(lookup_col), identifier_spans).otherwise(
        F.concat(identifier_spans, term_spans)
    )
    may_need_masking = (F.size(identifiers_col) > 0) | (
        text.isNotNull() & policy.everywhere
    )
    masked_docs = (
        scanned.filter(may_need_masking)
        .join(replacements, document_key() == F.col(lookup_col)["doc_key"], "left")
        .withColumn("spans", spans)
        .withColumn("sanitised", replace_spans(text, F.col("spans")))
    )
    unchanged_docs = scanned.filter(~may_need_masking).withColumns(
        {"spans": identifier_spans, "sanitised": text}
    )
    return masked_docs.drop(identifiers_col, lookup_col).union(
        unchanged_docs.drop(identifiers_col)
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the `entity`, `term`, `disclosure` and `replacement` of each policy violation."""
    return _select_revealing_terms(_compute_entity_statistics(docs, policy), policy)


def _build_replacement_maps(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Build a term-to-replacement map per affected `doc_key`. Removal takes precedence."""
    stats = _compute_entity_statistics(docs, policy)
    revealing_terms = materialize(_select_revealing_terms(stats, policy))
    strictest_replacement = F.max_by("replacement", F.col("replacement") == REMOVED)
    entries = F.collect_list(F.struct("term", "replacement"))

    def aggregate_replacements(key_col: str, occurrences: DataFrame) -> DataFrame:
        return materialize(
            occurrences.groupBy(key_col, "term")
            .agg(strictest_replacement.alias("replacement"))
            .groupBy(key_col)
            .agg(F.map_from_entries(entries).alias("replacements"))
        )

    if policy.everywhere:
        terms = _contents(docs).select("doc_key", _explode_terms())
        return aggregate_replacements("doc_key", terms.join(revealing_terms, "term"))
    maps_by_text = aggregate_replacements(
        "text_key", stats.pairs.join(revealing_terms, ["entity", "term"])
    )
    keys = materialize(stats.holders.distinct())
    return materialize(keys.join(maps_by_text, "text_key").drop("text_key"))


def _contents(docs: DataFrame) -> DataFrame:
    """Return each row's keys, `text` and identifier spans (`found`)."""
    text = F.col("text")
    scanned = with_column_evaluated_once(
        docs.select("doc_id", "text"), "found", find_identifier_spans(text)
    )
    return scanned.withColumns(
        {"doc_key": document_key(), "text_key": F.xxhash64(text)}
    )


def _compute_entity_statistics(
    docs: DataFrame, policy: DisclosurePolicy
) -> _EntityStatistics:
    """Compute document frequencies and candidate entity-term pairs over the full texts.

    A pair is pruned if its entity or term occurs in too few texts, or if the term is too common to
    exceed the disclosure threshold even if it appeared in every document with the entity.
    """
    scanned = _contents(docs)
    distinct_entities = F.array_distinct("found.entity").alias("entities")
    docs_with_entities = materialize(
        scanned.filter(F.size("found") > 0).select(
            "doc_key", "text_key", distinct_entities, _extract_terms()
        )
    )
    vocabulary = materialize(
        scanned.select(_explode_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    mentions = materialize(
        docs_with_entities.select("text_key", F.explode("entities").alias("entity"))
        .groupBy("text_key", "entity")
        .agg(F.count("*").alias("copies"))
    )
    recurring_entities = materialize(
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .withColumn("information", F.log(F.lit(docs.count()) / F.col("with_entity")))
        .drop("texts")
    )
    recurring_mentions = materialize(
        mentions.join(broadcast_if_small(recurring_entities), "entity")
    )
    terms = materialize(
        docs_with_entities.join(
            broadcast_if_small(recurring_mentions.select("text_key")),
            "text_key",
            "left_semi",
        )
        .select("text_key", F.explode("terms").alias("term"))
        .distinct()
    )
    pairs = (
        terms.join(vocabulary.filter(F.col("with_term") >= policy.min_texts), "term")
        .join(recurring_mentions, "text_key")
        .filter(_disclosure_score("with_entity", "with_term") > policy.max_disclosure)
    )
    return _EntityStatistics(
        docs_with_entities.select("doc_key", "text_key"), vocabulary, pairs
    )


def _select_revealing_terms(
    stats: _EntityStatistics, policy: DisclosurePolicy
) -> DataFrame:
    prefix = F.substring("term", 1, policy.general_length)
    max_doc_frequency = F.max("with_term").alias("with_general")
    prefix_frequencies = materialize(
        stats.vocabulary.groupBy(prefix.alias("general")).agg(max_doc_frequency)
    )

    # Upper bound: count only the prefix's most frequent term, and assume maximal co-occurrence.
    is_safe = _disclosure_score("with_entity", "with_general") <= policy.max_disclosure
    is_longer_than_prefix = F.length("term") > policy.general_length
    replacement = F.when(
        is_safe & is_longer_than_prefix, F.concat(prefix, F.lit("*"))
    ).otherwise(REMOVED)
    violations = materialize(
        stats.pairs.groupBy("entity", "term", "with_entity", "with_term", "information")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .withColumn("disclosure", _disclosure_score("with_both", "with_term"))
        .filter(F.col("disclosure") > policy.max_disclosure)
    )
    joined = violations.join(
        broadcast_if_small(prefix_frequencies), prefix == F.col("general"), "left"
    )
    return joined.select(
        "entity", "term", "disclosure", replacement.alias("replacement")
    )


def _disclosure_score(joint_count_col: str, term_count_col: str) -> Column:
    return 1 + F.try_divide(
        F.log(F.col(joint_count_col) / F.greatest(term_count_col, joint_count_col)),
        "information",
    )


def _extract_terms() -> Column:
    """Extract the distinct `terms` of the full `text`, excluding the identifier spans in `found`."""
    text = F.col("text")
    identifier_spans = F.col("found")
    gap_text = let(
        sort_by_start(identifier_spans),
        lambda sorted_spans: F.array_join(
            extract_gaps(text, sorted_spans)["value"], " "
        ),
    )
    visible_text = F.when(F.size(identifier_spans) > 0, gap_text).otherwise(text)
    return F.array_distinct(regex_matches(F.lower(visible_text), _TERM_PATTERN)).alias(
        "terms"
    )


def _explode_terms() -> Column:
    return F.explode(_extract_terms()).alias("term")


def _span(kind: Column, start: Column, end: Column, replacement: Column) -> Column:
    fields = {"kind": kind, "start": start, "end": end, "replacement": replacement}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_mask_span(found: Column) -> Column:
    placeholder = F.concat(F.lit("["), F.upper(found["kind"]), F.lit("]"))
    return _span(found["kind"], found["start"], found["end"], placeholder)


def _find_term_spans(text: Column, found: Column, replacements: Column) -> Column:
    """Return spans for the terms in `replacements` that occur outside the identifier spans."""

    def find_spans_in_gap(gap: Column) -> Column:
        def build_term_span(term: Column) -> Column:
            start = gap["start"] + term["start"]
            end = gap["start"] + term["end"]
            replacement = F.try_element_at(replacements, F.lower(term["value"]))
            return _span(F.lit("term"), start, end, replacement)

        term_spans = F.transform(
            find_pattern_spans(gap["value"], _TERM_PATTERN), build_term_span
        )
        return F.filter(term_spans, lambda span: span["replacement"].isNotNull())

    return let(
        sort_by_start(found),
        lambda sorted_spans: F.flatten(
            F.transform(extract_gaps(text, sorted_spans), find_spans_in_gap)
        ),
    )
