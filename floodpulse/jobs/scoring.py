"""Jobs that run a language model over queued prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from floodpulse import workspace
from floodpulse.models.chat import load_transformers_model
from floodpulse.operators.generation import (
    ModelLoader,
    answered,
    batch_generate,
    failed,
)
from floodpulse.operators.shaping import segment
from floodpulse.plans import scoring
from floodpulse.reporting import ObservedMetrics
from floodpulse.schemas import META, RAW_TABLES
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.json_records import write_results
from floodpulse.storage import is_complete, materialize
from floodpulse.workspace import Workspace

_COMMITTED_REPLIES = "final/committed_replies"
_FAILED_PROMPTS = "failed_prompts"


def read_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read prompt JSON lines, fill in metadata defaults and flag which lines are runnable."""
    prompts = Workspace(spark, data_dir, settings).prompts()
    return prompts.select("line_no", "status", "id", *META.names, "prompt")


def trial_chat_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    limit: int | None = scoring.TRIAL_SIZE,
) -> DataFrame:
    """Build trial chat requests from the first ``limit`` runnable prompts; 0 means all."""
    return scoring.build_chat_requests(
        Workspace(spark, data_dir, settings).prompts(), limit
    )


def _load_validated_prompts(work: Workspace) -> DataFrame:
    """Parse the prompt queue once, report validation metrics and quarantine malformed lines."""
    metrics = ObservedMetrics()
    status = col("status")
    observed = metrics.watch(
        work.prompts(),
        runnable=count_if(status == scoring.RUNNABLE),
        runnable_without_id=count_if((status == scoring.RUNNABLE) & isnull("id")),
        skipped_as_empty=count_if(status == scoring.EMPTY),
    )
    malformed_text = when(status == scoring.MALFORMED, col("raw_line"))
    prompts = materialize(observed.withColumn("raw_line", malformed_text))
    metrics.report("prompt lines")
    malformed = segment(prompts, status=scoring.MALFORMED).select("line_no", "raw_line")
    work.set_aside(malformed, "prompt_lines")
    return prompts


def _publish(work: Workspace, outcomes: DataFrame) -> DataFrame:
    """Parse the replies once, save them for the alert jobs and quarantine failed prompts."""
    work.save(scoring.as_stored_results(answered(outcomes)), workspace.REPLIES)
    return _export(work, outcomes)


def _export(work: Workspace, outcomes: DataFrame) -> DataFrame:
    results = work.stored(workspace.REPLIES).select("result.*")
    write_results(results, work.path("final/results"))
    failures = failed(outcomes).select(
        *scoring.PROMPT_COLUMNS, "error", "attempt", "failed_at"
    )
    work.set_aside(failures, _FAILED_PROMPTS)
    return results


def generate_model_advice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_model: ModelLoader = load_transformers_model,
    limit: int | None = None,
) -> DataFrame:
    """Run a chat model on every runnable prompt and write the parsed results as JSON.

    ``limit`` caps the number of prompts for a trial run. Replies are committed in batches, so
    neither this job nor :func:`resume_scoring` regenerates them after an interruption. Prompts on
    which the model raises go to ``set_aside/failed_prompts``, for :func:`retry_failed_prompts`.
    """
    work = Workspace(spark, data_dir, settings)
    prompts = _load_validated_prompts(work)
    commit_dir = work.path(_COMMITTED_REPLIES)
    return _publish(
        work, scoring.run_inference(prompts, load_model, settings, limit, commit_dir)
    )


def resume_scoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_model: ModelLoader = load_transformers_model,
) -> DataFrame:
    """Resume an interrupted scoring run, generating only the missing replies.

    Reuses any replies in ``model_replies`` and those committed by an earlier run. The results
    contain one reply per prompt id, and a further restart makes no model calls.
    """
    work = Workspace(spark, data_dir, settings)
    was_published = settings.use_stored and is_complete(
        spark, work.path(workspace.REPLIES)
    )
    if work.has("model_replies") or was_published:
        existing_replies = work.raw("model_replies")
    else:
        existing_replies = spark.createDataFrame([], RAW_TABLES["model_replies"].schema)
    prompts = scoring.dedupe_prompts(_load_validated_prompts(work))
    commit_dir = work.path(_COMMITTED_REPLIES)
    return _publish(
        work,
        scoring.backfill_replies(
            prompts, existing_replies, load_model, settings, commit_dir
        ),
    )


def retry_failed_prompts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_model: ModelLoader = load_transformers_model,
) -> DataFrame:
    """Retry inference for quarantined prompts only, without reading the prompt queue.

    Appends successful replies and returns the full results. Prompts that fail again stay
    quarantined with their new error. If interrupted, rerun this job; if the failure table was only
    partially written, the scoring job restores it without calling the model.
    """
    work = Workspace(spark, data_dir, settings)
    published = work.stored(workspace.REPLIES)
    pending = work.stored(f"set_aside/{_FAILED_PROMPTS}").select(
        *scoring.PROMPT_COLUMNS
    )
    commit_dir = work.path(_COMMITTED_REPLIES)
    outcomes = batch_generate(
        materialize(pending),
        "line_no",
        load_model,
        settings.generation,
        commit_dir,
        retry_failed=True,
    )
    unpublished = scoring.as_stored_results(answered(outcomes)).join(
        published, "reply_id", "anti"
    )
    new_replies = published.limit(0).unionByName(unpublished, allowMissingColumns=True)
    materialize(new_replies).write.parquet(work.path(workspace.REPLIES), mode="append")
    return _export(work, outcomes)
