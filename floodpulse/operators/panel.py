"""Window functions for unbalanced panel data: at most one row per unit and period.

A unit has no more rows than the calendar has periods, so these windows cannot become skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    lag,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from floodpulse.functions import ColumnOrName, as_column


def timeline_window(unit: str, period: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by unit and ordered by period."""
    return Window.partitionBy(unit).orderBy(period)


def preceding_rows(columns: Sequence[str], window: WindowSpec, lookback: int) -> Column:
    """Return up to ``lookback`` preceding rows as an array of structs, oldest first."""
    row = struct(*columns)
    return array_compact(
        array(*(lag(row, offset).over(window) for offset in range(lookback, 0, -1)))
    )


def trailing_mean(value: ColumnOrName, window: WindowSpec, lookback: int) -> Column:
    """Return the mean over up to ``lookback`` preceding rows, or null if there are none."""
    return avg(value).over(window.rowsBetween(-lookback, -1))


def latest_peak(
    history: ColumnOrName, field: str, mean: ColumnOrName, factor: float, floor: float
) -> Column:
    """Return the latest history row above both ``floor`` and ``factor`` times a positive mean."""
    mean = as_column(mean)
    peaks = F.filter(
        history, lambda row: (row[field] > factor * mean) & (row[field] > floor)
    )
    return when(mean > 0, try_element_at(peaks, lit(-1)))


def consecutive_run_id(period_index: ColumnOrName, window: WindowSpec) -> Column:
    """Return an ID shared by the rows in a run of consecutive periods (gaps and islands)."""
    return as_column(period_index) - row_number().over(window)
