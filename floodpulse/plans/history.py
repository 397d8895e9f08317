"""Compare each facility-month with the facility's recent history to detect peaks and drops.

History is a row-based window over the facility's preceding rows, regardless of gaps between months.
Remote facilities skip months, so a calendar window would be empty when they resume reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    count,
    isnotnull,
    size,
    transform,
    when,
)

from floodpulse.functions.dates import month_index
from floodpulse.functions.rules import is_abrupt_drop
from floodpulse.functions.text import format_integer, fill_template
from floodpulse.operators.panel import (
    latest_peak,
    preceding_rows,
    timeline_window,
    trailing_mean,
)
from floodpulse.plans import wording
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.settings import DEFAULTS, Settings

_HISTORY_COLUMNS = (
    "competencia",
    "estacao_amazonica",
    "total_internacoes",
    "total_producao_ap",
    "diagnostico_predominante",
    "procedimento_ap_predominante",
    "sinais_fracos",
)


def facility_timeline_window() -> WindowSpec:
    """Return a window partitioned by facility and ordered by month."""
    return timeline_window(*FACILITY_MONTH_KEY)


def with_drops(facility_months: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the trailing ``mean_production`` and an ``abrupt_drop`` flag relative to that mean."""
    thresholds = settings.thresholds
    mean = trailing_mean(
        "total_producao_ap", facility_timeline_window(), thresholds.history_rows
    )
    return facility_months.withColumn("mean_production", mean).withColumn(
        "abrupt_drop",
        is_abrupt_drop("total_producao_ap", "mean_production", thresholds),
    )


def with_findings(monitoring: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``history`` array, its means and peaks, and the abrupt-drop flag.

    ``production_peak`` and ``admission_peak`` hold the latest peak row in the history, or null.
    """
    thresholds = settings.thresholds
    window = facility_timeline_window()
    history_columns = [name for name in _HISTORY_COLUMNS if name in monitoring.columns]

    def find_peak(field: str, mean_column: str, min_value: float) -> Column:
        return latest_peak(
            "history", field, mean_column, thresholds.peak_factor, min_value
        )

    with_history = monitoring.withColumns(
        {
            "history": preceding_rows(history_columns, window, thresholds.history_rows),
            "mean_admissions": trailing_mean(
                "total_internacoes", window, thresholds.history_rows
            ),
        }
    )
    return with_drops(with_history, settings).withColumns(
        {
            "production_peak": find_peak(
                "total_producao_ap", "mean_production", thresholds.production_peak_floor
            ),
            "admission_peak": find_peak(
                "total_internacoes", "mean_admissions", thresholds.admission_peak_floor
            ),
        }
    )


def has_finding() -> Column:
    """Return whether a row from :func:`with_findings` has a peak or a drop."""
    return (
        isnotnull("production_peak") | isnotnull("admission_peak") | col("abrupt_drop")
    )


def history_text() -> Column:
    """Format the history of a row from :func:`with_findings`, one line per month, oldest first."""

    def format_line(row: Column) -> Column:
        return fill_template(
            wording.HISTORY_LINE, **{name: row[name] for name in _HISTORY_COLUMNS}
        )

    lines = array_join(transform("history", format_line), "\n")
    return when(size("history") > 0, lines).otherwise(wording.FIRST_RECORD)


def alert_text() -> Column:
    """Format the peaks and drop of a row from :func:`with_findings` as an alert message."""

    def format_peak(peak_column: str, template: str, amount: str, label: str) -> Column:
        row = col(peak_column)
        message = fill_template(
            template,
            month=row["competencia"],
            amount=format_integer(row[amount]),
            label=row[label],
        )
        return when(row.isNotNull(), message)

    drop_message = fill_template(
        wording.ABRUPT_DROP,
        amount=format_integer("total_producao_ap"),
        mean=format_integer("mean_production"),
    )
    messages = concat_ws(
        " | ",
        format_peak(
            "production_peak",
            wording.PRODUCTION_PEAK,
            "total_producao_ap",
            "procedimento_ap_predominante",
        ),
        format_peak(
            "admission_peak",
            wording.ADMISSION_PEAK,
            "total_internacoes",
            "diagnostico_predominante",
        ),
        when(col("abrupt_drop"), drop_message),
    )
    return (
        when(has_finding(), messages)
        .when(size("history") > 0, wording.NO_FINDING)
        .otherwise(wording.NO_HISTORY)
    )


def build_facility_history(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the history months, trailing means and history text for each facility-month."""
    return with_findings(monitoring, settings).select(
        *FACILITY_MONTH_KEY,
        col("history.competencia").alias("history_months"),
        "mean_production",
        "mean_admissions",
        history_text().alias("history_text"),
    )


def detect_peaks_and_drops(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the peaks and drops for each facility-month as flat columns and alert text."""
    return with_findings(monitoring, settings).select(
        *FACILITY_MONTH_KEY,
        col("production_peak.competencia").alias("production_peak_month"),
        col("production_peak.total_producao_ap").alias("production_peak_volume"),
        col("production_peak.procedimento_ap_predominante").alias(
            "production_peak_procedure"
        ),
        col("admission_peak.competencia").alias("admission_peak_month"),
        col("admission_peak.total_internacoes").alias("admission_peak_count"),
        col("admission_peak.diagnostico_predominante").alias(
            "admission_peak_diagnosis"
        ),
        "abrupt_drop",
        alert_text().alias("alert_text"),
    )


def ninety_day_drops(monitoring: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag drops relative to the three preceding calendar months, alongside the row-based flag."""
    three_month_window = timeline_window(
        "cnes", month_index("competencia")
    ).rangeBetween(-3, -1)
    mean = avg("total_producao_ap").over(three_month_window)
    return with_drops(monitoring, settings).select(
        *FACILITY_MONTH_KEY,
        count("*").over(three_month_window).cast("int").alias("history_rows"),
        mean.alias("mean_90_days"),
        is_abrupt_drop("total_producao_ap", mean, settings.thresholds).alias(
            "drop_90_days"
        ),
        "abrupt_drop",
    )
