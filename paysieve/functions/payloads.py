"""Strict parsing of JSON payloads with Spark's built-in parser."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_STRING_PREFIX = "s"
# Randomized so that producers cannot predict this key and include it in a payload.
_SENTINEL = f"seal_{uuid4().hex[:16]}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FLAT_TOKEN_PATTERN = rf'"{_STRING_BODY_PATTERN}"|[^"{{}}\[\]]++'
_MAX_DEPTH = 16
# Matches a string, a run of scalars and punctuation, or a complete object or array.
_TOKEN_PATTERN = reduce(
    lambda inner, _: rf"{_FLAT_TOKEN_PATTERN}|[{{\[](?:{inner})*+[}}\]]",
    range(_MAX_DEPTH),
    _FLAT_TOKEN_PATTERN,
)
_NUMBER_PATTERN = (
    r"(?:-?(?:(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|Infinity)|NaN)(?=\s*+[,}])"
)
# Matches the parser's normalised output for numbers like 1e2, -0 or NaN when read as strings.
_NORMALISED_NUMBER_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|0|"(?:NaN|-?Infinity)")\z'


def parse_payload(payload: Column, key_types: Mapping[str, str]) -> Column:
    """Parse the given keys into a struct; null unless the payload is exactly one JSON object.

    Each key is read as a `string` or a `variant`. Spark resolves names case-insensitively, so the
    fields are named `_0`, `_1` and so on. Numbers under string keys keep their original formatting.
    An object or array under a variant key never affects other keys, regardless of its contents.
    Only payloads that need this special handling, or are malformed, are parsed a second time.
    """
    fields_ddl = ",".join(
        f"`{key}`:{dtype}" for key, dtype in {**key_types, _SENTINEL: "string"}.items()
    )
    field_types = {f"_{index}": dtype for index, dtype in enumerate(key_types.values())}
    result_type = f"struct<{','.join(map(':'.join, field_types.items()))},seal:string>"

    def parse_if_needed(acc: Column, is_retry: Column) -> Column:
        string_values = (
            acc[field] for field, dtype in field_types.items() if dtype == "string"
        )
        # The comparison short-circuits the regex for strings that start with a letter.
        normalised_checks = (
            (value < ":") & value.rlike(_NORMALISED_NUMBER_PATTERN)
            for value in string_values
        )
        json_text = F.when(is_retry, _rewrite_payload(payload, key_types)).otherwise(
            payload
        )
        parsed = F.transform(
            F.array(_parse_framed(json_text, f"struct<{fields_ddl}>")), parsed_object
        )[0]
        needs_parse = reduce(or_, normalised_checks, acc.isNull())
        return F.when(needs_parse, parsed.cast(result_type)).otherwise(acc)

    return F.aggregate(
        F.lit([False, True]), F.lit(None).cast(result_type), parse_if_needed
    )


def parsed_object(parsed: Column) -> Column:
    """Extract the payload from a parsed envelope; null unless it is exactly one JSON object."""
    items = parsed[_SENTINEL]
    is_single_object = (
        parsed["error"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_SENTINEL].isNotNull()
    )
    return F.when(is_single_object, F.get(items, 0))


def _parse_framed(payload: Column, object_type: str) -> Column:
    """Parse the payload inside a sentinel envelope to detect trailing content.

    `from_json` ignores anything after the first value, so the payload is wrapped in an array that
    is keyed by the sentinel and ends with a sentinel element. A payload cannot close that array
    or inject a replacement without being detected.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    return F.from_json(
        envelope, f"{_SENTINEL} array<{object_type}>, error string", _PARSER_OPTIONS
    )


def _rewrite_payload(payload: Column, key_types: Mapping[str, str]) -> Column:
    """Quote numbers under string keys, and move nested values from variant keys to a dummy key."""
    string_keys = [key for key, dtype in key_types.items() if dtype == "string"]
    variant_keys = [key for key in key_types if key not in string_keys]
    quoted = _rewrite_members(payload, string_keys, _NUMBER_PATTERN, '"$2"')
    return _rewrite_members(quoted, variant_keys, r"[{\[]", 'false,"":$2')


def _rewrite_members(
    payload: Column, keys: Sequence[str], value: str, replacement: str
) -> Column:
    """Replace matches of the `value` regex, captured as `$2`, under the given top-level keys."""
    if not keys:
        return payload
    key_alternatives = "|".join(
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in key) for key in keys
    )
    key_pattern = rf'"(?:{key_alternatives})"\s*+:\s*+'
    skip_pattern = rf"(?:\A\s*+\{{)?+(?:(?!{key_pattern}{value})(?:{_TOKEN_PATTERN}))*+"
    return F.regexp_replace(
        payload, rf"\G({skip_pattern}{key_pattern})({value})", f"$1{replacement}"
    )


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.btrim(text, F.lit(" \t\r\n")) == "")


def json_double(value: Column) -> Column:
    """Cast a variant to double; null unless it is a number or a bare or quoted NaN or infinity."""
    is_castable = _may_be_number(value) | value.cast("string").isin(*_NON_FINITE)
    return F.when(is_castable, value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint, truncating fractions; null unless it is a number in range."""
    return F.when(_may_be_number(value), value.try_cast("bigint"))


def _may_be_number(value: Column) -> Column:
    """Return false for strings and booleans, which a cast would coerce to numbers."""
    return ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def parse_members(payload: Column) -> Column:
    """Parse a payload with unknown keys. Use `parsed_object` on the result to get the map.

    Values are read as strings, which would make `"7"` and `7` indistinguishable, so every JSON
    string, including keys, is prefixed first.
    """
    prefixed = F.regexp_replace(
        payload, f'"({_STRING_BODY_PATTERN})"', f'"{_STRING_PREFIX}$1"'
    )
    return _parse_framed(prefixed, "map<string,string>")


def unprefix_member_key(prefixed_key: Column) -> Column:
    return F.substr(prefixed_key, F.lit(len(_STRING_PREFIX) + 1))


def member_json_type(prefixed_value: Column) -> Column:
    """Return the JSON type name of a value produced by `parse_members`."""
    return (
        F.when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith(_STRING_PREFIX), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
