"""Aggregate expressions with deterministic tie-breaking, so results never depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, lit, struct, when

from floodpulse.functions import ColumnOrName, as_column


def _mode_candidate(label: Column, count: Column) -> Column:
    sort_key = struct((-count).alias("deficit"), label.alias("label"))
    return when(label.isNotNull() & (count > 0), sort_key)


def weighted_mode(label: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the label with the highest count, given one row per label.

    Ties go to the smallest label. Null labels and zero counts are ignored.
    """
    return F.min(_mode_candidate(as_column(label), as_column(count)))["label"]


def weighted_mode_from_columns(counts: dict[str, Column]) -> Column:
    """Like :func:`weighted_mode`, for a few known labels with one count column each."""
    if not counts:
        return lit(None).cast("string")
    candidates = [_mode_candidate(lit(label), count) for label, count in counts.items()]
    return array_min(array(*candidates))["label"]


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum a value over the rows in a group that match a condition; 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))
