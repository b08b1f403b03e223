"""Column expressions for text spans: structs with a `start` and an exclusive `end`.

Offsets are zero-based and in code points. Runtime is roughly linear in the text length, regardless
of the number of spans.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import let, regex_matches, prefix_scan

# Prepended to each UTF-32 slice so that the decoder never mistakes its first character for a BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_pattern_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping regex match."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        preceding_gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            preceding_gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = let(segment_lengths, lambda lengths: prefix_scan(lengths, add))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, end_offsets, build_span)
        ).otherwise(F.array())

    return let(regex_matches(text, pattern), locate_matches)


def extract_gaps(text: Column, sorted_spans: Column) -> Column:
    """Return the `start` and `value` of the gap before each span and after the last one.

    Spans must be sorted by start and may overlap. The text is sliced as fixed-width UTF-32, which
    allows random access to an offset without scanning from the beginning.
    """
    gap_starts = prefix_scan(
        F.concat(F.array(F.lit(0)), sorted_spans["end"]), F.greatest
    )
    gap_ends = F.concat(sorted_spans["start"], F.array(F.length(text)))

    def slice_gaps(utf32_bytes: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            value = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            return F.struct(start.alias("start"), value.alias("value"))

        return F.zip_with(gap_starts, gap_ends, build_gap)

    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), slice_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Overlapping spans each emit their replacement."""

    def apply_replacements(sorted_spans: Column) -> Column:
        segments = F.zip_with(
            extract_gaps(text, sorted_spans),
            sorted_spans,
            lambda gap, span: F.concat_ws("", gap["value"], span["replacement"]),
        )
        return F.array_join(segments, "")

    return let(sort_by_start(spans), apply_replacements)


def sort_by_start(spans: Column) -> Column:
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])
