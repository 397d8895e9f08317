"""Patient-level stay analysis: readmissions, preventable admissions and missed primary care."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    make_date,
    struct,
    substring,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from floodpulse.functions.aggregates import sum_where
from floodpulse.functions.dates import month_number, month_of_date
from floodpulse.functions.rules import has_condition, season_of_date
from floodpulse.functions.text import clean_code
from floodpulse.operators.shaping import drop_null_rows, filter_region, union_extracts
from floodpulse.settings import DEFAULTS, Settings


def _has_patient() -> Column:
    return clean_code("cns_pac").isNotNull()


def build_patient_stays(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one stay per admission number, with ``begin``, ``discharge`` and ``cns_pac``.

    A discharge date before the admission date is set to null. ``cns_pac`` is the smallest
    pseudonymized patient ID linked to the stay, or null if there is none.
    """
    ids = (
        patients.where(_has_patient())
        .groupBy("n_aih")
        .agg(F.min("cns_pac").alias("cns_pac"))
    )
    return _aggregate_stays(admissions).join(ids, "n_aih", "left")


def _aggregate_stays(admissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    first_day = F.min("dt_inter")
    last_day = F.max("dt_saida")
    discharge = when(last_day >= first_day, last_day)
    grouped = drop_null_rows(admissions, ["n_aih"]).groupBy("n_aih")
    return grouped.agg(
        first_day.alias("begin"), discharge.alias("discharge"), *extra_aggs
    )


def count_preventable_admissions(
    admissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count stays and days preventable by primary care, by municipality of residence and month.

    Stays billed more than once are deduplicated, using the earliest row's residence and diagnosis.
    """
    first_row = F.min(
        struct("dt_inter", "munic_res", isnull("diag_princ"), "diag_princ")
    )
    is_preventable = has_condition("first.diag_princ", settings.preventable_conditions)
    return (
        _aggregate_stays(admissions, first_row.alias("first"))
        .groupBy(
            col("first.munic_res").alias("munic_res"),
            month_of_date("begin").alias("competencia"),
            season_of_date("begin", settings.low_water_months).alias(
                "estacao_amazonica"
            ),
        )
        .agg(
            count("*").alias("stays"),
            count_if(is_preventable).alias("preventable_stays"),
            avg(is_preventable.cast("int")).alias("preventable_share"),
            sum_where(is_preventable, zeroifnull(datediff("discharge", "begin"))).alias(
                "preventable_days"
            ),
        )
    )


def readmissions(
    stays: DataFrame, settings: Settings = DEFAULTS, days: int = 30
) -> DataFrame:
    """Count, by season, stays that begin 1 to ``days`` days after the same patient's discharge.

    Uses a range window to avoid a self-join. Admission and discharge events are aggregated by
    patient and day, so even a heavily skewed patient ID has at most one row per calendar day.
    """
    events = array(
        *(
            struct(col(name).alias("day"), lit(name == "begin").alias("begins"))
            for name in ("begin", "discharge")
        )
    )
    lookback_window = (
        Window.partitionBy("cns_pac").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    is_linked = isnotnull("cns_pac")
    return (
        drop_null_rows(stays.select("cns_pac", inline(events)), ["day"])
        .groupBy("cns_pac", "day")
        .agg(count_if("begins").alias("begun"), bool_or(~col("begins")).alias("left"))
        .withColumn("is_back", is_linked & F.max("left").over(lookback_window))
        .where(col("begun") > 0)
        .groupBy(
            season_of_date("day", settings.low_water_months).alias("estacao_amazonica")
        )
        .agg(
            F.sum("begun").alias("stays"),
            sum_where(is_linked, "begun").alias("linked_stays"),
            sum_where(col("is_back"), "begun").alias("readmissions"),
        )
        .withColumn("readmission_share", try_divide("readmissions", "linked_stays"))
    )


def get_common_coverage(*raw_facts: DataFrame) -> DataFrame:
    """Return one row with the ``first`` and ``last`` extract month covered by all fact tables."""
    spans = union_extracts(
        [
            fact.agg(
                F.min("extract_month").alias("first"),
                F.max("extract_month").alias("last"),
            )
            for fact in raw_facts
        ]
    )
    all_dated = bool_and(isnotnull("first"))
    return spans.agg(
        when(all_dated, F.max("first")).alias("first"), F.min("last").alias("last")
    )


def compute_missed_care_admission_risk(
    production: DataFrame,
    stays: DataFrame,
    coverage: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare admission risk for chronic patients with and without a low-water season checkup.

    Each yearly cohort consists of patients with a checkup before that year's low-water season, and
    is followed through the next flood season. Only years whose low-water season and follow-up
    period fall within ``coverage`` are included.
    """
    start_month = min(settings.low_water_months)
    end_month = max(settings.low_water_months)
    month = month_number("competencia")
    year = col("year")
    bounds = coverage.select(struct("first", "last")).scalar()
    low_water_start = make_date(year, lit(start_month), lit(1))
    checkups = drop_null_rows(production, ["competencia"]).where(
        col("proc_id").isin(*settings.chronic_markers) & _has_patient()
    )
    cohorts = (
        filter_region(checkups, "ufmun", settings.state_prefix)
        .groupBy("cns_pac", substring("competencia", 1, 4).cast("int").alias("year"))
        .agg(
            F.min(month).alias("first_check"),
            (~bool_or(month.isin(*settings.low_water_months))).alias("missed_care"),
        )
        .where(col("first_check") < start_month)
    )
    low_water_year = F.year("begin") - (F.month("begin") < start_month).cast("int")
    follow_up_stays = (
        stays.where(~F.month("begin").between(start_month, end_month))
        .groupBy("cns_pac", low_water_year.alias("year"))
        .agg(count("*").alias("own_stays"))
    )
    return (
        cohorts.join(follow_up_stays, ["cns_pac", "year"], "left")
        .groupBy("year", "missed_care")
        .agg(
            count("*").alias("patients"),
            count("own_stays").alias("admitted_patients"),
            coalesce(F.sum("own_stays"), lit(0)).alias("stays"),
        )
        .where(
            low_water_start.between(bounds["first"], add_months(bounds["last"], -11))
        )
        .withColumn("admission_risk", col("admitted_patients") / col("patients"))
    )
