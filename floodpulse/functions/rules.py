"""Surveillance rules: seasons, length of stay, capacity, pressure, watchlist diseases and drops."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    get,
    greatest,
    lit,
    nullif,
    replace,
    right,
    substring,
    try_divide,
    when,
)

from floodpulse import labels
from floodpulse.errors import InputError
from floodpulse.functions import ColumnOrName, as_column
from floodpulse.functions.dates import month_number
from floodpulse.functions.text import parse_boolean, strip
from floodpulse.settings import Thresholds

# Management codes for facilities run directly by a municipality or state.
PUBLIC_MANAGEMENT = ("M", "E")

Watchlist = Sequence[tuple[str, str]]


def _season(month_of_year: Column, low_water_months: Sequence[int]) -> Column:
    return (
        when(month_of_year.isin(*low_water_months), labels.LOW_WATER)
        .when(month_of_year.isNotNull(), labels.FLOOD)
        .otherwise(labels.UNKNOWN_SEASON)
    )


def season_of_date(date: ColumnOrName, low_water_months: Sequence[int]) -> Column:
    """Return the river season for a date."""
    return _season(F.month(date), low_water_months)


def season_of_month(month: ColumnOrName, low_water_months: Sequence[int]) -> Column:
    """Return the river season for a ``YYYY-MM`` month."""
    return _season(month_number(month), low_water_months)


def season_of_period(
    care_period: ColumnOrName,
    reporting_period: ColumnOrName,
    low_water_months: Sequence[int],
) -> Column:
    """Return an outpatient record's season from its raw care period, or reporting period if null.

    Any two digits outside the low-water months are treated as flood season, even ``13``.
    """
    digits = coalesce(
        substring(strip(care_period), 5, 2), right(strip(reporting_period), lit(2))
    )
    return (
        when(
            digits.isin([f"{month:02d}" for month in low_water_months]),
            labels.LOW_WATER,
        )
        .when(digits.rlike(r"\A[0-9]{2}\z"), labels.FLOOD)
        .otherwise(labels.UNKNOWN_SEASON)
    )


def length_of_stay(
    admission_date: ColumnOrName, discharge_date: ColumnOrName
) -> Column:
    """Return the length of stay in days; 0 if the discharge date is null or before admission."""
    return greatest(datediff(discharge_date, admission_date), lit(0))


def is_river_unit(unit_type: ColumnOrName, river_unit_types: Sequence[str]) -> Column:
    """Return whether a facility is a boat-based health unit."""
    return parse_boolean(strip(unit_type).isin(*river_unit_types))


def effective_capacity(
    management: ColumnOrName, existing_beds: ColumnOrName, public_beds: ColumnOrName
) -> Column:
    """Return the number of beds available to public patients.

    Publicly run facilities often declare no contracted beds because all their beds are public.
    """
    public_beds = as_column(public_beds)
    is_undeclared = as_column(management).isin(*PUBLIC_MANAGEMENT) & (public_beds == 0)
    return when(is_undeclared, as_column(existing_beds)).otherwise(public_beds)


def is_waterborne(diagnosis_code: ColumnOrName, prefix: str) -> Column:
    """Return whether a diagnosis is a waterborne disease; false for a null code."""
    return parse_boolean(as_column(diagnosis_code).startswith(prefix))


def has_condition(code: ColumnOrName, conditions: Sequence[str]) -> Column:
    """Return whether a code, ignoring dots, matches a prefix or a range such as A15-A19."""
    by_length: dict[int, list[str]] = {}
    for condition in conditions:
        match = re.fullmatch(r"([A-Z])([0-9]+)(?:-\1([0-9]+))?", condition)
        letter, start, end = match.groups(match[2]) if match else ("", "", "")
        if not match or len(start) != len(end) or start > end:
            raise InputError(
                f"{condition!r} is neither a code nor a range within one letter"
            )
        numbers = range(int(start), int(end) + 1)
        prefixes = by_length.setdefault(len(start) + 1, [])
        prefixes += [f"{letter}{number:0{len(start)}d}" for number in numbers]
    normalized = replace(as_column(code), lit("."))
    checks = (
        substring(normalized, 1, length).isin(group)
        for length, group in by_length.items()
    )
    return parse_boolean(reduce(or_, checks, lit(False)))


def watchlist_index(diagnosis: ColumnOrName, watchlist: Watchlist) -> Column:
    """Return the zero-based index of the first matching watchlist prefix, or null if none match."""
    diagnosis = as_column(diagnosis)
    matches = [
        when(diagnosis.startswith(prefix), i) for i, (prefix, _) in enumerate(watchlist)
    ]
    return coalesce(*matches, lit(None).cast("int"))


def watchlist_prefix(index: ColumnOrName, watchlist: Watchlist) -> Column:
    """Return the diagnosis prefix at a watchlist index."""
    return get(lit([prefix for prefix, _ in watchlist]).cast("array<string>"), index)


def watchlist_disease(index: ColumnOrName, watchlist: Watchlist) -> Column:
    """Return the disease name at a watchlist index."""
    return get(lit([name for _, name in watchlist]).cast("array<string>"), index)


def format_weak_signal(watchlist_match: Column, secondary: Column) -> Column:
    """Format a month's early signal: a watchlist disease, else the second most common diagnosis."""
    return coalesce(
        concat(lit(labels.WATCHLIST_SIGNAL), watchlist_match),
        concat(
            lit(labels.EMERGING_SIGNAL), nullif(secondary, lit(labels.NOT_AVAILABLE))
        ),
        lit(labels.STABLE_SIGNAL),
    )


def occupancy(admissions: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Estimate occupancy as monthly admissions per bed; 0 for a facility without beds."""
    return when(as_column(capacity) > 0, try_divide(admissions, capacity)).otherwise(
        0.0
    )


def pressure_status(
    rate: ColumnOrName, production: ColumnOrName, thresholds: Thresholds
) -> Column:
    """Classify a facility-month by occupancy, falling back to whether it provided primary care."""
    rate = as_column(rate)
    return (
        when(rate > thresholds.critical_rate, labels.CRITICAL)
        .when(rate > thresholds.high_rate, labels.HIGH)
        .when(as_column(production) > 0, labels.NORMAL)
        .otherwise(labels.UNDETERMINED)
    )


def is_pressured(status: ColumnOrName) -> Column:
    """Return whether a pressure status is high or critical."""
    return as_column(status).isin(labels.HIGH, labels.CRITICAL)


def is_abrupt_drop(
    current: ColumnOrName, baseline: ColumnOrName, thresholds: Thresholds
) -> Column:
    """Return whether volume fell sharply from a large enough baseline; false with no baseline."""
    baseline = as_column(baseline)
    has_dropped = as_column(current) < baseline * thresholds.drop_ratio
    return parse_boolean((baseline > thresholds.drop_floor) & has_dropped)


def drop_percent(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage decrease: negative for an increase, null if ``before`` is 0."""
    before = as_column(before)
    return try_divide(100 * (before - as_column(after)), before)
