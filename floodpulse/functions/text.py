"""String expressions for parsing codes, ids and numbers, and for formatting values as text."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    when,
)

from floodpulse.functions import ColumnOrName, as_column
from floodpulse.labels import NOT_AVAILABLE

# Strings that spreadsheets and pandas treat as missing values.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FACILITY_ID_WIDTH = 7

_TRIM_PATTERN = r"(?sU)\A\s*+(.*\S)"
_PLAIN_INTEGER = r"\A[0-9]{1,15}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _trim(text: Column) -> Column:
    # This regex is several times slower than checking whether a value is already clean, and most
    # are. The functions below therefore check first and trim only the values that fail.
    return regexp_extract(text, _TRIM_PATTERN, 1)


def _has_printable_ends(text: Column) -> Column:
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    return when(_has_printable_ends(text), text).otherwise(_trim(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def clean_code(code: ColumnOrName, upper: bool = False) -> Column:
    """Trim a code and optionally uppercase it. Blank codes become null."""
    stripped = empty_to_null(strip(code))
    return F.upper(stripped) if upper else stripped


def pad_id(raw: ColumnOrName, width: int = FACILITY_ID_WIDTH) -> Column:
    """Trim an id and left-pad with zeros. Longer ids are not truncated; blank ids become null."""
    raw = as_column(raw)
    stripped = _trim(raw)
    padded = lpad(stripped, greatest(length(stripped), lit(width)), "0")
    is_clean = (length(raw) >= width) & _has_printable_ends(raw)
    return when(is_clean, raw).when(stripped != "", padded)


def state_code(municipality_code: ColumnOrName) -> Column:
    """Extract the state code, the first two characters of a municipality code."""
    return substring(municipality_code, 1, 2)


def parse_number(raw: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; otherwise null.

    This is stricter than a cast, which also accepts ``NaN``, ``Infinity`` and ``1d``.
    """
    raw = as_column(raw)
    stripped = _trim(raw)
    number = stripped.try_cast("double")
    return when(raw.rlike(_PLAIN_INTEGER), raw.try_cast("long").cast("double")).when(
        stripped.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number
    )


def number_or_zero(raw: ColumnOrName) -> Column:
    """Parse a number, defaulting to 0 for null or malformed values."""
    return coalesce(parse_number(raw), lit(0.0))


def parse_boolean(value: ColumnOrName) -> Column:
    """Parse a boolean or 0/1 value, treating null as false."""
    return coalesce(as_column(value).try_cast("boolean"), lit(False))


def format_integer(number: ColumnOrName) -> Column:
    """Format a number as an integer, truncated toward zero and never in scientific notation."""
    number = as_column(number)
    return coalesce(
        number.try_cast("long").cast("string"),
        format_string("%.0f", number.cast("double")),
    )


def missing_to_null(
    text: ColumnOrName, tokens: Iterable[str] = MISSING_TOKENS
) -> Column:
    """Convert missing-value tokens to null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def fill_template(template: str, **slots: Column) -> Column:
    """Fill a template's ``{name}`` placeholders from ``slots``, or else from columns of that name.

    Values are inserted verbatim, including braces and percent signs. Nulls render as ``N/A``.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            value = as_column(slots.get(name, name)).cast("string")
            parts.append(coalesce(value, lit(NOT_AVAILABLE)))
    return concat(*parts)
