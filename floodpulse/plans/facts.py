"""The admission and production fact tables. Cleaning is row-level and never shuffles an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, lit

from floodpulse import labels
from floodpulse.functions.dates import month_of_period, parse_date
from floodpulse.functions.rules import length_of_stay, season_of_date, season_of_period
from floodpulse.functions.text import clean_code, pad_id
from floodpulse.operators.counting import summarize_table, top_values
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import (
    drop_null_rows,
    evaluate_once,
    filter_markers,
    filter_region,
    union_extracts,
)
from floodpulse.reporting import ObservedMetrics
from floodpulse.schemas import PRODUCTION_FACT
from floodpulse.settings import DEFAULTS, Settings

ADMISSIONS = "admissions"
PRODUCTION = "production"


def clean_admissions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    counters: ObservedMetrics | None = None,
) -> DataFrame:
    """Filter to state residents' admissions with a valid date, regardless of treatment location.

    Cleans ids, codes and dates, adds season and length of stay, and keeps all other columns.
    """
    residents_df = filter_region(raw, "munic_res", settings.state_prefix)
    cleaned_df = evaluate_once(
        residents_df, "dt_inter", parse_date("dt_inter")
    ).withColumns(
        {
            "cnes": pad_id("cnes"),
            "diag_princ": clean_code("diag_princ", upper=True),
            "dt_saida": parse_date("dt_saida"),
        }
    )
    if counters:
        cleaned_df = counters.watch(
            cleaned_df,
            after_state_filter=count("*"),
            after_date_check=count("dt_inter"),
        )
    return drop_null_rows(cleaned_df, ["dt_inter"]).withColumns(
        {
            "estacao_amazonica": season_of_date("dt_inter", settings.low_water_months),
            "tempo_permanencia": length_of_stay("dt_inter", "dt_saida"),
        }
    )


def attach_diagnoses(admissions: DataFrame, diagnoses: DataFrame | None) -> DataFrame:
    """Add ``desc_diag`` by exact code match, or a default if the entry or dictionary is missing."""
    if diagnoses is None:
        return admissions.withColumn("desc_diag", lit(labels.UNKNOWN_DIAGNOSIS))
    description = coalesce("desc_diag", lit(labels.UNKNOWN_DIAGNOSIS))
    joined_df = attach(admissions, diagnoses, ["diag_princ"])
    return joined_df.select(admissions["*"], description.alias("desc_diag"))


def build_admission_fact(
    raw: DataFrame,
    diagnoses: DataFrame | None,
    settings: Settings = DEFAULTS,
    counters: ObservedMetrics | None = None,
) -> DataFrame:
    """Build the admission fact: cleaned columns, then description, season and length of stay."""
    enriched_df = attach_diagnoses(clean_admissions(raw, settings, counters), diagnoses)
    derived_columns = ("desc_diag", "estacao_amazonica", "tempo_permanencia")
    return enriched_df.select(enriched_df.drop(*derived_columns)["*"], *derived_columns)


def month_of_care() -> Column:
    """Return a raw outpatient record's month of care, falling back to its reporting month."""
    return month_of_period(coalesce("dt_atend", "cmp"))


def clean_production(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to marker procedure records from any state.

    Cleans ids and codes, adds season and month, and keeps all other columns.
    """
    return filter_markers(raw, "proc_id", settings.markers).withColumns(
        {
            "cnes": pad_id("coduni"),
            "cidpri": clean_code("cidpri", upper=True),
            "estacao_amazonica": season_of_period(
                "dt_atend", "cmp", settings.low_water_months
            ),
            "competencia": month_of_care(),
        }
    )


def attach_procedures(production: DataFrame, procedures: DataFrame | None) -> DataFrame:
    """Add ``no_procedimento``: null for unmatched codes, or a default if there is no dictionary."""
    if procedures is None:
        return production.withColumn("no_procedimento", lit(labels.UNKNOWN_PROCEDURE))
    # Safe to broadcast: the dictionary has at most one row per marker.
    return production.join(broadcast(procedures), "proc_id", "left")


def production_fact(
    raw: DataFrame, procedures: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the production fact from batch or streaming outpatient records."""
    enriched_df = attach_procedures(clean_production(raw, settings), procedures)
    return enriched_df.select(*PRODUCTION_FACT.names)


def summarize_stays(admissions: DataFrame) -> DataFrame:
    """Compute the admission count and mean length of stay, by season and overall."""
    summary_df = summarize_table(
        admissions, "estacao_amazonica", "tempo_permanencia", labels.ALL
    )
    return summary_df.withColumnRenamed("mean", "mean_stay")


def commonest_codes(fact: DataFrame, column: str, limit: int = 5) -> DataFrame:
    """Return a fact's top diagnosis codes by row count as ``place``, ``code`` and ``records``."""
    top_codes_df = top_values(fact, {column: limit}).select("place", "label", "count")
    return top_codes_df.toDF("place", "code", "records")


def get_top_codes_by_source(
    admissions: DataFrame, production: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most frequent diagnosis codes of both facts, labeled by ``source``."""
    facts_by_source = {
        ADMISSIONS: (admissions, "diag_princ"),
        PRODUCTION: (production, "cidpri"),
    }
    return union_extracts(
        [
            commonest_codes(fact, column, limit).select(
                lit(source).alias("source"), "*"
            )
            for source, (fact, column) in facts_by_source.items()
        ]
    )
