"""Data quality checks that assess the monitoring table and identify records to repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from floodpulse.functions.aggregates import sum_where
from floodpulse.functions.dates import month_index, month_of_date, parse_date
from floodpulse.functions.rules import is_waterborne
from floodpulse.functions.text import (
    parse_boolean,
    clean_code,
    number_or_zero,
    pad_id,
    strip,
)
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import drop_null_rows, union_extracts
from floodpulse.plans import dimensions
from floodpulse.plans.dictionaries import (
    DIAGNOSIS_FILE,
    PROCEDURE_FILE,
    parse_code_entries,
)
from floodpulse.plans.facts import ADMISSIONS, PRODUCTION, month_of_care
from floodpulse.settings import DEFAULTS, Settings

IDENTIFIED = "identified"

# Outcomes of in-scope rows excluded from the monitoring table by missing or unmatched values.
_REPAIRABLE_OUTCOMES = ("no_month", "no_facility_id", "unknown_facility", "unnamed")


def classify_facility_status(
    registry: DataFrame,
    names: DataFrame | None,
    municipalities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each registered facility's status in ``standing``: identified, or a failure reason."""
    in_state = dimensions.attach_names(
        dimensions.registered_facilities(registry, settings), names
    )
    status = (
        when(isnull("codufmun"), "other_state")
        .when(isnull("no_estabelecimento"), "no_name")
        .when(isnull("no_municipio"), "no_municipality")
        .otherwise(IDENTIFIED)
    )
    return (
        registry.select(pad_id("cnes").alias("cnes"))
        .distinct()
        .join(dimensions.attach_municipality(in_state, municipalities), "cnes", "left")
        .select("cnes", status.alias("standing"))
    )


def classify_row_outcomes(
    raw_admissions: DataFrame,
    raw_production: DataFrame,
    facility_status: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Union the raw facts, adding each row's ``source``, ``volume`` and outcome (``fate``)."""

    def rejection_reason(in_scope: Column, scope_reason: str, month: Column) -> Column:
        return when(~parse_boolean(in_scope), scope_reason).when(
            month.isNull(), "no_month"
        )

    is_resident = strip("munic_res").startswith(settings.state_prefix)
    admissions = raw_admissions.withColumns(
        {
            "source": lit(ADMISSIONS),
            "facility": pad_id("cnes"),
            "volume": isnotnull("n_aih").cast("double"),
            "fate": rejection_reason(
                is_resident, "other_state", parse_date("dt_inter")
            ),
        }
    )
    is_marker = strip("proc_id").isin(*settings.markers)
    production = raw_production.withColumns(
        {
            "source": lit(PRODUCTION),
            "facility": pad_id("coduni"),
            "volume": number_or_zero("qt_aprov"),
            "fate": rejection_reason(is_marker, "not_marker", month_of_care()),
        }
    )
    facility_outcome = (
        when(isnull("facility"), "no_facility_id")
        .when(col("standing") == IDENTIFIED, "kept")
        .when(col("standing").isin("no_name", "no_municipality"), "unnamed")
        .otherwise("unknown_facility")
    )
    facts = union_extracts([admissions, production])
    return (
        attach(
            facts, facility_status.withColumnRenamed("cnes", "facility"), ["facility"]
        )
        .withColumn("fate", coalesce("fate", facility_outcome))
        .drop("facility", "standing")
    )


def summarize_row_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``records`` and ``volume`` by source and outcome."""
    totals = count("*").alias("records"), F.sum("volume").alias("volume")
    return outcomes.groupBy("source", "fate").agg(*totals)


def filter_repairable_rows(outcomes: DataFrame) -> DataFrame:
    """Return rejected rows that could be repaired, with their raw values and outcome."""
    return outcomes.where(col("fate").isin(*_REPAIRABLE_OUTCOMES)).drop("volume")


def unidentified_facilities(
    facility_months: DataFrame, facility_status: DataFrame
) -> DataFrame:
    """List facilities in the joined rollups that are excluded from the monitoring table."""
    facility_totals = facility_months.groupBy("cnes").agg(
        count("*").alias("months"),
        F.max("competencia").alias("last_month"),
        F.sum("total_internacoes").alias("total_internacoes"),
        F.sum("total_producao_ap").alias("total_producao_ap"),
    )
    reason = coalesce("standing", lit("unregistered"))
    return (
        facility_totals.join(facility_status, "cnes", "left")
        .where(reason != IDENTIFIED)
        .select("cnes", reason.alias("reason"), *facility_totals.columns[1:])
    )


def find_duplicate_keys(
    registry: DataFrame,
    names: DataFrame,
    municipalities: DataFrame,
    diagnosis_lines: DataFrame,
    procedure_lines: DataFrame,
) -> DataFrame:
    """List duplicate keys in the raw lookup tables, with their row and distinct value counts."""
    lookups = {
        "facility_registry": registry.select(pad_id("cnes"), clean_code("codufmun")),
        "facility_names": names.select(pad_id("cnes"), clean_code("fantasia")),
        "municipalities": municipalities.select(
            clean_code("co_municip"), clean_code("ds_nome")
        ),
        "diagnosis_lines": parse_code_entries(diagnosis_lines, DIAGNOSIS_FILE).drop(
            "line_no"
        ),
        "procedure_lines": parse_code_entries(procedure_lines, PROCEDURE_FILE).drop(
            "line_no"
        ),
    }
    entries = union_extracts(
        [
            lookup.toDF("key_value", "value").withColumn("table_name", lit(name))
            for name, lookup in lookups.items()
        ]
    )
    return (
        drop_null_rows(entries, ["key_value"])
        .groupBy("table_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
        )
        .where(col("row_count") > 1)
    )


def unmatched_diagnoses(
    admissions: DataFrame, diagnoses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """List admission diagnosis codes that have no description in the dictionary."""
    codes = (
        drop_null_rows(admissions, ["diag_princ"])
        .groupBy("diag_princ")
        .agg(
            count("*").alias("records"),
            count_distinct("cnes").alias("facilities"),
            F.min("dt_inter").alias("first_seen"),
            F.max("dt_inter").alias("last_seen"),
            is_waterborne("diag_princ", settings.waterborne_prefix).alias(
                "is_waterborne"
            ),
        )
    )
    return codes.join(drop_null_rows(diagnoses, ["desc_diag"]), "diag_princ", "anti")


def repeated_admission_numbers(admissions: DataFrame) -> DataFrame:
    """List repeated admission numbers. One version means duplicate rows; several mean rebilling."""
    versions = (
        drop_null_rows(admissions, ["n_aih"])
        .groupBy("n_aih", "cnes", "dt_inter", "dt_saida")
        .agg(
            count("*").alias("records"),
            F.min("extract_month").alias("first_extract"),
            F.max("extract_month").alias("last_extract"),
        )
    )
    by_admission = versions.groupBy("n_aih").agg(
        F.sum("records").alias("records"),
        count("*").alias("versions"),
        F.min("first_extract").alias("first_extract"),
        F.max("last_extract").alias("last_extract"),
        F.min("dt_inter").alias("first_admission"),
        F.max("dt_saida").alias("last_discharge"),
    )
    return by_admission.where(by_admission["records"] > 1)


def compute_reporting_delay(admissions: DataFrame, production: DataFrame) -> DataFrame:
    """Compute the cumulative share of records received by delay, per source and month of care."""
    arrivals = admissions.select(
        lit(ADMISSIONS).alias("source"),
        month_of_date("dt_inter").alias("competencia"),
        "extract_month",
    ).union(production.select(lit(PRODUCTION), "competencia", "extract_month"))
    by_extract = (
        drop_null_rows(arrivals, ["competencia"]).groupBy(*arrivals.columns).count()
    )
    delay = month_index(month_of_date("extract_month")) - month_index("competencia")
    by_delay = by_extract.groupBy(
        "source", "competencia", delay.alias("delay_months")
    ).agg(F.sum("count").alias("records"))
    window = Window.partitionBy("source", "competencia")
    running_total = F.sum("records").over(window.orderBy("delay_months"))
    return by_delay.withColumn(
        "cumulative_share", running_total / F.sum("records").over(window)
    )


def nowcast_records(delays: DataFrame, closing_months: int = 12) -> DataFrame:
    """Estimate the final record count for months that are still receiving late records.

    A month closes ``closing_months`` after it ends. Using the chain-ladder method, older months
    provide the ratio of cumulative records at each age to those one month later. An open month's
    ``completeness`` is the product of these ratios from its current age onward, or null if there is
    no older month. Months before the first extract contain only late records and are excluded.
    ``delays`` comes from :func:`compute_reporting_delay`, so its size is bounded by the date range.
    """
    month = month_index("competencia")
    window = Window.partitionBy("source")
    age = col("age_months")
    delay = col("delay_months")
    with_age = delays.withColumns(
        {
            "age_months": F.max(month + delay).over(window) - month,
            "is_covered": month >= F.min(month + delay).over(window),
        }
    )

    def completion_ratio(lag: int) -> Column:
        arrival = when(
            age > lag, when(delay > closing_months, closing_months).otherwise(delay)
        )
        total, next_total = (
            sum_where(arrival <= n, "records").over(window) for n in (lag, lag + 1)
        )
        return try_divide(total, next_total)

    ratios = array_compact(F.slice("shares", age + 1, lit(closing_months)))
    completeness = when(
        size(ratios) > 0, aggregate(ratios, lit(1.0), lambda a, b: a * b)
    )
    return (
        with_age.where("is_covered")
        .withColumn("shares", array(*map(completion_ratio, range(closing_months))))
        .where(age.between(0, closing_months - 1))
        .groupBy("source", "competencia", "age_months")
        .agg(
            F.sum("records").alias("records"), F.min(completeness).alias("completeness")
        )
        .withColumn("expected_records", try_divide("records", "completeness"))
    )
