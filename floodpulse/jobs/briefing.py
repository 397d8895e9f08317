"""Jobs that compare each facility-month with its history and build a prompt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodpulse import workspace
from floodpulse.plans import examples, history, prompts
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.schemas import META, PROMPT_CONFIG
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.json_records import write_prompt_records
from floodpulse.storage import materialize, with_shuffle_reuse
from floodpulse.workspace import Workspace


def facility_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each facility-month with means and a text summary of the two preceding rows."""
    return history.build_facility_history(
        Workspace(spark, data_dir, settings).monitoring(), settings
    )


def peaks_and_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect recent production peaks, admission peaks and abrupt production drops."""
    return history.detect_peaks_and_drops(
        Workspace(spark, data_dir, settings).monitoring(), settings
    )


def ninety_day_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect drops against three calendar months, alongside the two-row rule that ignores gaps."""
    monitoring = Workspace(spark, data_dir, settings).monitoring_figures()
    return history.ninety_day_drops(monitoring, settings)


def context_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each facility-month's focus, demand profile, seasonal note and capacity note."""
    return prompts.context_notes(Workspace(spark, data_dir, settings).monitoring())


def build_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one prompt record per monitoring row as JSON Lines, ordered by facility and month."""
    ws = Workspace(spark, data_dir, settings)
    monitoring = ws.stored_monitoring()
    records = prompts.all_prompts(monitoring, settings)
    write_prompt_records(
        records, ws.path(workspace.PROMPTS), _needs_gzip(monitoring, settings)
    )
    return records.select("id", *META.names, "prompt", *PROMPT_CONFIG.names)


def anomaly_triggered_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write prompts only for facility-months whose production is low for their municipality."""
    ws = Workspace(spark, data_dir, settings)
    records = prompts.anomaly_prompts(ws.stored_monitoring(), settings)
    path = ws.path("final/anomaly_prompts")
    write_prompt_records(
        records.orderBy(*FACILITY_MONTH_KEY), path, _needs_gzip(records, settings)
    )
    return records.select(
        *FACILITY_MONTH_KEY,
        "no_municipio",
        "z_prod",
        "abrupt_drop",
        "priority",
        "prompt",
    )


def few_shot_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write few-shot prompts that use similar earlier months and their valid replies as examples.

    ``settings.examples_per_prompt`` sets the number of examples. Records have the same schema as in
    ``build_prompts``, with the examples prepended to the unchanged base prompt.
    """
    ws = Workspace(spark, data_dir, settings)
    monitoring = ws.stored_monitoring()
    candidates = materialize(
        examples.select_example_candidates(ws.replies(), monitoring, settings)
    )
    records = with_shuffle_reuse(
        examples.few_shot_prompts(monitoring, candidates, settings)
    )
    path = ws.path("final/few_shot_prompts")
    write_prompt_records(records, path, _needs_gzip(monitoring, settings))
    return records.select(
        *FACILITY_MONTH_KEY, "example_reply_ids", "nearest_distance", "prompt"
    )


def _needs_gzip(df: DataFrame, settings: Settings) -> bool:
    """Return whether there are enough prompts to gzip. They are repetitive and compress well."""
    threshold = settings.max_plain_prompts
    return threshold is not None and df.count() > threshold
