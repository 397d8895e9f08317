"""Date and month expressions. Months are ``YYYY-MM`` strings, which sort chronologically.

None of these expressions depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_sub,
    floor,
    format_string,
    get,
    lit,
    overlay,
    substring,
    weekday,
    when,
)

from floodpulse.functions import ColumnOrName, as_column
from floodpulse.functions.text import strip
from floodpulse.labels import MONTH_NAMES

# Years 1678 to 2261, the range of a nanosecond timestamp. Other years are typos or sentinel
# values such as 99991231, and would break downstream readers of the exported tables.
_YEAR = "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
_MONTH_NUMBER = "(?:0[1-9]|1[0-2])"


def parse_date(raw: ColumnOrName) -> Column:
    """Parse exactly eight digits as ``YYYYMMDD``. Invalid dates return null."""
    raw = as_column(raw)
    iso = concat_ws(
        "-", substring(raw, 1, 4), substring(raw, 5, 2), substring(raw, 7, 2)
    )
    return when(
        raw.rlike(rf"\A{_YEAR}{_MONTH_NUMBER}[0-9]{{2}}\z"), iso.try_cast("date")
    )


def month_of_date(date: ColumnOrName) -> Column:
    """Return a date's month as ``YYYY-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def month_of_period(period: ColumnOrName) -> Column:
    """Parse the month from a string that starts with ``YYYYMM`` after trimming; otherwise null."""
    period = as_column(period)
    digits = substring(strip(period), 1, 6)
    is_valid = period.rlike(rf"(?U)\A\s*+{_YEAR}{_MONTH_NUMBER}")
    return when(is_valid, overlay(digits, lit("-"), 5, 0))


def month_number(month: ColumnOrName) -> Column:
    """Return the month of the year, 1 to 12."""
    return substring(month, 6, 2).try_cast("int")


def month_index(month: ColumnOrName) -> Column:
    """Convert a month to a sequential index, so subtracting indexes gives a number of months."""
    return substring(month, 1, 4).try_cast("int") * 12 + month_number(month) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a :func:`month_index` value back to ``YYYY-MM``."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of a month."""
    return concat(month, lit("-01")).try_cast("date")


def month_band_columns(month: ColumnOrName, days: int = 15) -> dict[str, Column]:
    """Return a month's first day and the date range around it, for seasonal shading in charts."""
    start = month_start(month)
    return {
        "month_start": start,
        "band_start": date_sub(start, days),
        "band_end": date_add(start, days),
    }


def month_label(
    month: ColumnOrName, month_names: Sequence[str] = MONTH_NAMES
) -> Column:
    """Format ``2025-02`` as ``Fev / 2025``. Anything but a valid ``YYYY-MM`` returns null."""
    month = as_column(month)
    month_name = get(lit(list(month_names)), month_number(month) - 1)
    return when(
        month.rlike(rf"\A[0-9]{{4}}-{_MONTH_NUMBER}\z"),
        concat_ws(" / ", month_name, substring(month, 1, 4)),
    )


def count_months(
    first_index: Column, last_index: Column, month_numbers: Sequence[int]
) -> Column:
    """Count the months in an inclusive index range whose month of year is in ``month_numbers``."""
    selected = set(month_numbers)
    prefix_counts = lit(
        [sum(month <= elapsed for month in selected) for elapsed in range(12)]
    )

    def count_before(index: Column) -> Column:
        return floor(index / 12) * len(selected) + get(prefix_counts, index % 12)

    return (count_before(last_index + 1) - count_before(first_index)).cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
