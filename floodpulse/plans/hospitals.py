"""Admission time series: bed occupancy, watchlist cases and waterborne outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    make_ym_interval,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from floodpulse.functions import rules
from floodpulse.functions.dates import month_index, month_of_date, week_start
from floodpulse.operators.panel import timeline_window
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize


def bed_day_occupancy(admissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute bed-days, peak occupied beds and occupancy rate per facility and month.

    To avoid exploding stays into days, each stay emits +1 on admission and -1 on discharge, and
    the running sum of these deltas is the number of occupied beds. Deltas are aggregated by day
    first, so each facility has at most one row per calendar day.
    """
    discharge = date_add("dt_inter", "tempo_permanencia")
    bed_deltas = array(
        struct(col("dt_inter").alias("day"), lit(1).alias("change")),
        struct(discharge.alias("day"), lit(-1).alias("change")),
    )
    window = timeline_window("cnes", "day")
    occupancy_intervals = (
        admissions.where(col("tempo_permanencia") > 0)
        .select("cnes", inline(bed_deltas))
        .groupBy("cnes", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"beds": F.sum("change").over(window), "until": lead("day").over(window)}
        )
        .where(col("beds") > 0)
    )
    interval_months = sequence(
        trunc("day", "month"), date_sub("until", 1), make_ym_interval(months=lit(1))
    )
    start = greatest("day", "month")
    end = least("until", add_months("month", 1))
    bed_days = col("beds") * datediff(end, start)
    monthly_usage = (
        occupancy_intervals.withColumn("month", explode(interval_months))
        .groupBy("cnes", "month")
        .agg(F.sum(bed_days).alias("bed_days"), F.max("beds").alias("peak_beds"))
    )
    capacity = col("capacidade_real_sus") * dayofmonth(last_day("month"))
    return monthly_usage.join(
        facilities.select("cnes", "capacidade_real_sus"), "cnes"
    ).select(
        "cnes",
        month_of_date("month").alias("competencia"),
        "bed_days",
        "peak_beds",
        when(capacity > 0, try_divide("bed_days", capacity)).alias("occupancy"),
    )


def filter_watchlist_admissions(
    admissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter admissions to watchlist diseases and add the ``prefix`` and ``disease`` name."""
    watchlist = settings.watchlist
    match_index = rules.watchlist_index("diag_princ", watchlist)
    return admissions.where(match_index.isNotNull()).withColumns(
        {
            "prefix": rules.watchlist_prefix(match_index, watchlist),
            "disease": rules.watchlist_disease(match_index, watchlist),
        }
    )


def count_weekly_watchlist_cases(
    admissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count watchlist cases by disease, municipality of residence and week.

    ``weeks_since_previous`` is the gap since the previous week with cases.
    """
    weekly_counts = (
        filter_watchlist_admissions(admissions, settings)
        .groupBy(
            "munic_res", "prefix", week_start("dt_inter").alias("week_start"), "disease"
        )
        .agg(count("*").alias("cases"), count_distinct("cnes").alias("facilities"))
    )
    previous_week = lag("week_start").over(
        Window.partitionBy("munic_res", "prefix").orderBy("week_start")
    )
    gap_weeks = (datediff("week_start", previous_week) / 7).cast("int")
    return weekly_counts.withColumn("weeks_since_previous", gap_weeks)


def detect_waterborne_outbreaks(
    admissions: DataFrame,
    settings: Settings = DEFAULTS,
    years: int = 5,
    min_cases: int = 5,
) -> DataFrame:
    """Detect waterborne disease outbreaks by municipality of residence and month.

    The seasonal baseline is the mean of the same calendar month over up to ``years`` prior years
    covered by the extracts. An outbreak has at least ``min_cases`` cases and exceeds the baseline
    by more than three Poisson standard deviations.
    """
    is_waterborne = rules.is_waterborne("diag_princ", settings.waterborne_prefix)
    counts = materialize(
        admissions.groupBy(
            "munic_res", month_of_date("dt_inter").alias("competencia")
        ).agg(
            count_if(is_waterborne).alias("cases"),
            F.min("extract_month").alias("first_extract"),
        )
    )
    coverage_start = counts.agg(
        month_index(month_of_date(F.min("first_extract")))
    ).scalar()
    offset = col("age")
    cases = col("cases")
    expected = col("expected_cases")
    baseline_window = (
        Window.partitionBy("munic_res", offset % 12)
        .orderBy(offset)
        .rangeBetween(-12 * years, -12)
    )
    historical_cases = coalesce(F.sum(cases).over(baseline_window), lit(0))
    return (
        counts.withColumn("age", month_index("competencia") - coverage_start)
        .where(offset >= 0)
        .withColumn("history_years", least(floor(offset / 12), lit(years)).cast("int"))
        .withColumn("expected_cases", try_divide(historical_cases, "history_years"))
        .where((cases >= min_cases) & (cases > expected + 3 * sqrt(expected)))
        .drop("first_extract", "age")
    )
