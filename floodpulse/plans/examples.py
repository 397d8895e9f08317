"""Few-shot examples for prompts, drawn from similar earlier months and their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from floodpulse.functions.text import fill_template
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach
from floodpulse.operators.similar import join_nearest_earlier
from floodpulse.plans import alerts, prompts, replies, wording
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize

# Neighbors must share a season and unit type. Distance is computed on the log-scaled volumes.
_GROUP_COLUMNS = ("estacao_amazonica", "is_ubs_fluvial")
_VOLUME_COLUMNS = ("total_producao_ap", "total_internacoes", "internacoes_hidricas")


def select_example_candidates(
    parsed_replies: DataFrame, monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join monitoring rows to their latest eligible reply, dropping rows without one.

    An eligible reply matches the schema and escalates when the data show a peak or a drop.
    """
    valid_df = parsed_replies.where(size(replies.schema_violations()) == 0)
    audited_df = alerts.escalation_audit(
        valid_df, monitoring, settings, "replied_at", "response_json"
    )
    eligible_df = audited_df.where(
        col("verdict").isin("escalated", "not_required")
    ).select(
        "cnes",
        col("competence").alias("competencia"),
        "replied_at",
        "reply_id",
        "response_json",
    )
    latest_df = dedupe_by_key(
        eligible_df, FACILITY_MONTH_KEY, ["replied_at", "reply_id"], keep="last"
    )
    return monitoring.select(
        *FACILITY_MONTH_KEY, *_GROUP_COLUMNS, *_VOLUME_COLUMNS
    ).join(latest_df, list(FACILITY_MONTH_KEY))


def few_shot_prompts(
    monitoring: DataFrame, candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a prompt record per monitoring row, prefixed with its most similar earlier examples.

    Adds ``example_reply_ids``, nearest first, and ``nearest_distance``. Examples come only from
    strictly earlier months to prevent data leakage. Inputs should be materialized.
    """
    features = {
        f"log_{name}": log(1 + greatest(name, lit(0))) for name in _VOLUME_COLUMNS
    }
    queries_df = monitoring.select(
        *FACILITY_MONTH_KEY, *_GROUP_COLUMNS, *_VOLUME_COLUMNS
    ).withColumns(features)
    num_examples = settings.examples_per_prompt
    candidate_features_df = candidates.withColumns(features).where(
        lit(num_examples > 0)
    )
    neighbors_df = join_nearest_earlier(
        queries_df,
        candidate_features_df,
        "reply_id",
        _GROUP_COLUMNS,
        list(features),
        "competencia",
        num_examples or 1,
    )
    selected_df = materialize(
        neighbors_df.select(*FACILITY_MONTH_KEY, inline("nearest")), bulky=True
    )
    example = struct("distance", "id", "text").alias("example")
    examples_df = attach(
        selected_df, _format_example_texts(candidates), ["id"], "inner"
    ).select(*FACILITY_MONTH_KEY, example)
    examples_section = fill_template(
        wording.EXAMPLES, examples=array_join("chosen.text", "")
    )
    prompt_inputs_df = _attach_selected_examples(monitoring, examples_df).select(
        *monitoring.columns,
        col("chosen.id").alias("example_reply_ids"),
        get("chosen.distance", 0).alias("nearest_distance"),
        when(size("chosen") == 0, "").otherwise(examples_section).alias("examples"),
    )
    return prompts.ranged_prompts(
        prompt_inputs_df, settings, "{examples}" + wording.PROMPT
    )


def _attach_selected_examples(monitoring: DataFrame, examples: DataFrame) -> DataFrame:
    """Add a sorted array of examples to each row, range-partitioning the result by facility.

    The long example texts are attached in the one shuffle that history and ordering already need.
    """
    combined_df = monitoring.unionByName(
        examples, allowMissingColumns=True
    ).repartitionByRange("cnes")
    with_examples_df = combined_df.withColumn(
        "chosen", collect_list("example").over(Window.partitionBy(*FACILITY_MONTH_KEY))
    )
    return with_examples_df.where(isnull("example")).withColumn(
        "chosen", sort_array("chosen")
    )


def _format_example_texts(candidates: DataFrame) -> DataFrame:
    number_format = lit("0.######")
    formatted_volumes = {
        name: call_function("format_number", col(name), number_format)
        for name in _VOLUME_COLUMNS
    }
    text = fill_template(wording.EXAMPLE, **formatted_volumes)
    return candidates.groupBy(col("reply_id").alias("id")).agg(
        F.min(text).alias("text")
    )
