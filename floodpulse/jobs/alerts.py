"""Jobs that turn stored model replies into results, alerts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodpulse import workspace
from floodpulse.errors import MissingInputError
from floodpulse.operators.shaping import segment
from floodpulse.plans import alerts, replies
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.json_records import read_results, write_results
from floodpulse.storage import materialize
from floodpulse.workspace import Workspace


def parse_replies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the JSON in raw model replies into typed columns. Unparseable replies are kept."""
    return Workspace(spark, data_dir, settings).replies()


def results_store_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write parsed replies as JSON results, then read them back."""
    ws = Workspace(spark, data_dir, settings)
    results_path = ws.path("final/reply_results")
    write_results(ws.replies().withColumnRenamed("prompt_id", "id"), results_path)
    return replies.flatten_results(read_results(spark, results_path))


def alert_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the alert feed for the dashboard."""
    ws = Workspace(spark, data_dir, settings)
    return ws.save(alerts.alert_feed(ws.replies()), workspace.ALERT_FEED)


def alert_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each alert's analysis and recommended actions for dashboard lookups.

    The output is hash-partitioned by prompt id, and subsequent runs write only what changed.
    """
    ws = Workspace(spark, data_dir, settings)
    store = ws.alert_store(workspace.ALERT_DETAILS)
    store.replace(alerts.alert_details(ws.raw("model_replies")))
    return store.read()


def find_alert(
    spark: SparkSession, data_dir: str, settings: Settings, prompt_id: str
) -> DataFrame:
    """Look up an alert and its actions, reading only the matching partition of each store.

    Alerts from ``alert_refresh`` take precedence over those from ``alert_details``. An unknown or
    withdrawn id returns no rows.
    """
    ws = Workspace(spark, data_dir, settings)
    stores = map(ws.alert_store, (workspace.REFRESHED_ALERTS, workspace.ALERT_DETAILS))
    results = [store.find(prompt_id) for store in stores if store.exists()]
    if not results:
        raise MissingInputError(
            "no alerts are stored; run alert_refresh or alert_details first"
        )
    alert_df = next((df for df in results[:-1] if not df.isEmpty()), results[-1])
    return alert_df.select(*alerts.DETAIL_COLUMNS)


def recommended_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every action the model recommended, in order, with its municipality and month."""
    parsed_df = Workspace(spark, data_dir, settings).replies()
    context_columns = ("prompt_id", "municipality", "competence", "nivel_alerta")
    return alerts.recommended_actions(parsed_df, *context_columns)


def reply_shape_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate replies against the JSON schema the prompt requires and quarantine invalid ones."""
    ws = Workspace(spark, data_dir, settings)
    validated_df = materialize(replies.validate_reply_schema(ws.replies()))
    ws.set_aside(segment(validated_df, is_valid=False).drop("is_valid"), "replies")
    return validated_df.select("reply_id", "is_valid", "violations")


def escalation_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the model raised the alert level wherever the data show a peak or a drop."""
    ws = Workspace(spark, data_dir, settings)
    return alerts.escalation_audit(ws.replies(), ws.monitoring_figures(), settings)


def alert_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize alert levels and strategies by municipality and season, one reply per prompt."""
    return alerts.alert_mix(Workspace(spark, data_dir, settings).replies())
