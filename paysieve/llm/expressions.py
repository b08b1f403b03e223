"""Column expressions shared by the text operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Hash `doc_id` and `text` to a 64-bit key, to distinguish rows with duplicate or null ids."""
    return F.xxhash64("doc_id", "text")


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(0)


def text_bytes(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A-Z. `translate` is slow, so pure ASCII text uses `lower`."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per reference or array element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Each pass doubles the stride, for O(n log n) work; appending to an array would be O(n^2).
    """
    passes = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(passes, values, apply_pass)


def array_literal(value: list, data_type: str) -> Column:
    """Build a single literal from a nested list. `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
