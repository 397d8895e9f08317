"""Strict JSON parsing in the JVM, using Spark's VARIANT type.

``from_json`` is too lenient for model output: it accepts single quotes, ignores trailing text and
coerces numbers and objects to strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from floodpulse.functions import ColumnOrName
from floodpulse.functions.text import empty_to_null

# Captures the trimmed text after an optional opening code fence.
_AFTER_OPENING_FENCE = r"(?sU)\A\s*+(?:```(?:json)?+)?+\s*+(.*\S)"
# Captures the trimmed text before a closing code fence.
_BEFORE_CLOSING_FENCE = r"(?sU)\A(.*\S)\s*+```\z"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def parse_strict(text: ColumnOrName) -> Column:
    """Parse a string that is exactly one JSON value; anything else returns null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if the text is a single complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap_if_valid(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    return _evaluate_once(wrapped, unwrap_if_valid)


def _cast_if_type(value: Column, type_name: str) -> Column:
    return when(
        schema_of_variant(value) == type_name.upper(), value.try_cast(type_name)
    )


def get_string_field(document: ColumnOrName, path: str) -> Column:
    """Return the field at a dotted path if it is a JSON string; otherwise null."""
    return _cast_if_type(try_variant_get(document, f"$.{path}", "variant"), "string")


def get_boolean_field(document: ColumnOrName, path: str) -> Column:
    """Return the field at a dotted path if it is a JSON boolean; otherwise null."""
    return _cast_if_type(try_variant_get(document, f"$.{path}", "variant"), "boolean")


def get_string_array_field(document: ColumnOrName, path: str) -> Column:
    """Return the field at a dotted path if it is an array. Non-string elements become null."""
    elements = try_variant_get(document, f"$.{path}", "array<variant>")
    return transform(elements, lambda element: _cast_if_type(element, "string"))


def strip_fences(reply: ColumnOrName) -> Column:
    """Remove the Markdown code fence (plain or tagged ``json``) and whitespace around a reply."""

    def strip_closing(text: Column) -> Column:
        inner = regexp_extract(text, _BEFORE_CLOSING_FENCE, 1)
        return when(text.endswith("```"), inner).otherwise(text)

    return _evaluate_once(regexp_extract(reply, _AFTER_OPENING_FENCE, 1), strip_closing)


def extract_outer_braces(text: ColumnOrName) -> Column:
    """Return the substring from the first ``{`` to the last ``}``, or null if there is none."""
    return empty_to_null(regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1))


def recover_json(reply: ColumnOrName) -> Column:
    """Parse a reply as JSON after stripping code fences, falling back to its outermost ``{...}``.

    Returns a struct of the last ``text`` attempted, its parsed ``value`` or null, and ``is_whole``.
    """

    def try_parse(text: Column, is_whole: bool) -> Column:
        return struct(
            text.alias("text"),
            parse_strict(text).alias("value"),
            lit(is_whole).alias("is_whole"),
        )

    def apply_fallback(parsed: Column) -> Column:
        fallback = _evaluate_once(
            extract_outer_braces(parsed["text"]), lambda text: try_parse(text, False)
        )
        return when(parsed["value"].isNotNull(), parsed).otherwise(fallback)

    return _evaluate_once(
        _evaluate_once(strip_fences(reply), lambda text: try_parse(text, True)),
        apply_fallback,
    )
