"""Continuity-of-care analyses: sustained pressure, care gaps and subsequent admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    size,
    struct,
    substring,
    try_divide,
    when,
    year,
)

from floodpulse import labels
from floodpulse.functions import rules
from floodpulse.functions.aggregates import sum_where
from floodpulse.functions.dates import (
    count_months,
    month_from_index,
    month_index,
    month_number,
    month_of_date,
)
from floodpulse.functions.text import clean_code
from floodpulse.operators.panel import consecutive_run_id, timeline_window
from floodpulse.operators.shaping import drop_null_rows
from floodpulse.plans.facts import clean_production
from floodpulse.plans.history import with_drops
from floodpulse.plans.rollups import aggregate_monthly_markers
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize


def _materialize_with_month_index(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, Column]:
    """Return ``columns`` materialized with a ``month`` index, and a subquery for its maximum."""
    monthly_df = materialize(
        df.select(month_index("competencia").alias("month"), *columns)
    )
    return monthly_df, monthly_df.agg(F.max("month")).scalar()


def find_pressure_streaks(monitoring: DataFrame) -> DataFrame:
    """Find each facility's streaks of consecutive months under high or critical pressure."""
    monthly_df, latest_month = _materialize_with_month_index(
        monitoring,
        "cnes",
        "status_pressao",
        "total_internacoes",
        "taxa_ocupacao_estimada",
    )
    is_critical = col("status_pressao") == labels.CRITICAL
    streaks_df = (
        monthly_df.where(rules.is_pressured("status_pressao"))
        .withColumn(
            "spell", consecutive_run_id("month", timeline_window("cnes", "month"))
        )
        .groupBy("cnes", "spell")
        .agg(
            month_from_index(F.min("month")).alias("first_month"),
            month_from_index(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("months"),
            count_if(is_critical).cast("int").alias("critical_months"),
            F.sum("total_internacoes").alias("total_internacoes"),
            F.max("taxa_ocupacao_estimada").alias("peak_rate"),
        )
    )
    return streaks_df.drop("spell").withColumn(
        "is_ongoing", month_index("last_month") == latest_month
    )


def find_reporting_gaps(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of missing months between each facility's first month and the table's latest.

    Gaps are derived from consecutive rows, so no date spine is needed.
    """
    monthly_df, latest_month = _materialize_with_month_index(
        monitoring, "cnes", "total_producao_ap", "is_ubs_fluvial"
    )
    next_reported_month = lead("month").over(timeline_window("cnes", "month"))
    gaps_df = monthly_df.withColumn("resumed", next_reported_month).withColumns(
        {"first": col("month") + 1, "last": coalesce(col("resumed") - 1, latest_month)}
    )
    gap_start, gap_end = col("first"), col("last")
    return gaps_df.where(gap_start <= gap_end).select(
        "cnes",
        month_from_index(gap_start).alias("first_month"),
        month_from_index(gap_end).alias("last_month"),
        (gap_end - gap_start + 1).alias("months"),
        count_months(gap_start, gap_end, settings.low_water_months).alias(
            "low_water_months"
        ),
        col("total_producao_ap").alias("production_before"),
        isnotnull("resumed").alias("has_resumed"),
        "is_ubs_fluvial",
    )


def marker_collapses(
    production: DataFrame, facilities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find months in which a marker's volume dropped abruptly or stopped across a municipality.

    A month without records has volume 0. Each volume is exploded into the later months whose
    baseline includes it, which generates only the missing months that could qualify as a drop.
    """
    thresholds = settings.thresholds
    municipality_totals_df = (
        aggregate_monthly_markers(production)
        .join(facilities.select("cnes", "codufmun"), "cnes")
        .groupBy("codufmun", "proc_id", "competencia")
        .agg(F.sum("quantity").alias("quantity"))
    )
    volumes_df, latest_month = _materialize_with_month_index(
        municipality_totals_df, "codufmun", "proc_id", "quantity"
    )
    month_offset = col("age")
    with_baseline_df = (
        volumes_df.withColumn(
            "age", explode(sequence(lit(0), lit(thresholds.history_rows)))
        )
        .withColumn("month", col("month") + month_offset)
        .where(col("month") <= latest_month)
        .groupBy("codufmun", "proc_id", month_from_index("month").alias("competencia"))
        .agg(
            sum_where(month_offset == 0, "quantity").alias("volume"),
            (sum_where(month_offset > 0, "quantity") / thresholds.history_rows).alias(
                "baseline"
            ),
        )
    )
    return with_baseline_df.where(
        rules.is_abrupt_drop("volume", "baseline", thresholds)
    ).withColumns(
        {
            "drop_percent": rules.drop_percent("baseline", "volume"),
            "is_halt": col("volume") == 0,
        }
    )


def count_low_water_care_gaps(
    raw_production: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count chronic patients lost to follow-up during low water, per municipality and year.

    Patients are assigned to the municipality of their last chronic-care visit before that year's
    low-water season, and are lost if they had no such visit anywhere during it.
    ``months_observed`` counts the low-water months whose extract has arrived, and ``lost_share``
    is null until all of them have.
    """
    production_df = clean_production(raw_production, settings)
    observed_months_df = (
        raw_production.where(F.month("extract_month").isin(*settings.low_water_months))
        .groupBy(year("extract_month").alias("year"))
        .agg(size(collect_set(F.month("extract_month"))).alias("months_observed"))
    )
    is_season_complete = col("months_observed") == len(set(settings.low_water_months))
    lost_share = 1 - col("seen_in_low_water") / col("patients")
    month = month_number("competencia")
    municipality = clean_code("ufmun")
    is_preseason_visit = (
        month < min(settings.low_water_months)
    ) & municipality.isNotNull()
    last_preseason_visit = F.max(
        when(is_preseason_visit, struct("competencia", municipality.alias("ufmun")))
    )
    patients_df = (
        drop_null_rows(production_df, ["cns_pac", "competencia"])
        .where(col("proc_id").isin(*settings.chronic_markers))
        .groupBy("cns_pac", substring("competencia", 1, 4).cast("int").alias("year"))
        .agg(
            last_preseason_visit["ufmun"].alias("ufmun"),
            bool_or(month.isin(*settings.low_water_months)).alias("returned"),
        )
    )
    return (
        drop_null_rows(patients_df, ["ufmun"])
        .groupBy("ufmun", "year")
        .agg(
            count("*").alias("patients"),
            count_if("returned").alias("seen_in_low_water"),
        )
        .join(observed_months_df, "year", "left")
        .fillna({"months_observed": 0})
        .select("ufmun", "year", "patients", "seen_in_low_water", "months_observed")
        .withColumn("lost_share", when(is_season_complete, lost_share))
    )


def compare_admissions_after_drops(
    monitoring: DataFrame, admissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare residents' next-month admissions after months with and without a local drop."""
    municipality_drops_df = (
        with_drops(monitoring, settings)
        .groupBy("codufmun", "competencia", "estacao_amazonica")
        .agg(bool_or("abrupt_drop").alias("had_drop"))
    )
    monthly_df, latest_month = _materialize_with_month_index(
        municipality_drops_df, "codufmun", "estacao_amazonica", "had_drop"
    )

    is_waterborne = rules.is_waterborne("diag_princ", settings.waterborne_prefix)
    admission_counts_df = admissions.groupBy(
        col("munic_res").alias("codufmun"),
        month_of_date("dt_inter").alias("competencia"),
    ).agg(count("*").alias("records"), count_if(is_waterborne).alias("waterborne"))
    # Count each month's admissions for that month and as "next" for the previous month.
    is_next_month = col("ahead") == 1
    outcomes_df = (
        admission_counts_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("codufmun", (month_index("competencia") - col("ahead")).alias("month"))
        .agg(
            sum_where(~is_next_month, "records").alias("admissions_same"),
            sum_where(is_next_month, "records").alias("admissions_next"),
            sum_where(is_next_month, "waterborne").alias("waterborne_next"),
        )
    )
    count_columns = ["admissions_same", "admissions_next", "waterborne_next"]
    sum_exprs = (F.sum(name).alias(name) for name in count_columns)
    return (
        monthly_df.where(col("month") < latest_month)
        .join(outcomes_df, ["codufmun", "month"], "left")
        .fillna(0, count_columns)
        .groupBy("estacao_amazonica", "had_drop")
        .agg(count("*").alias("municipality_months"), *sum_exprs)
        .withColumn("growth", try_divide("admissions_next", "admissions_same"))
    )
