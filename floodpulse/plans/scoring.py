"""Prompt parsing and batch model inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from floodpulse import labels
from floodpulse.functions.json_values import (
    get_boolean_field,
    parse_strict,
    get_string_field,
)
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.generation import ModelLoader, batch_generate, chat_messages
from floodpulse.operators.joins import join_asof_forward
from floodpulse.operators.ordering import take_first_n
from floodpulse.operators.shaping import drop_null_rows, evaluate_once, segment
from floodpulse.plans.replies import with_parsed_reply
from floodpulse.schemas import META
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize

RUNNABLE = "runnable"
EMPTY = "empty"
MALFORMED = "malformed"
STORED, SCORED = "stored", "scored"

PROMPT_COLUMNS = ("line_no", "id", *META.names, "prompt")

TRIAL_SIZE = 50

MINUTE_MICROS = 60_000_000

_META_DEFAULTS = {
    "cnes": None,
    "municipality": labels.UNKNOWN_MUNICIPALITY,
    "competence": labels.NOT_AVAILABLE,
    "season": labels.NOT_AVAILABLE,
}


def parse_prompt_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into columns and add a ``status``: runnable, empty or malformed."""
    starts_with_brace = col("raw_line").rlike(r"\A\s*\{")
    parsed = evaluate_once(
        lines, "_record", when(starts_with_brace, parse_strict("raw_line"))
    )
    is_object = isnotnull("_record")
    meta_columns = {
        name: coalesce(
            get_string_field("_record", f"meta.{name}"), when(is_object, default)
        )
        for name, default in _META_DEFAULTS.items()
    }
    extracted = parsed.withColumns(
        {
            "id": get_string_field("_record", "id"),
            **meta_columns,
            "is_fluvial": get_boolean_field("_record", "meta.is_fluvial"),
            "prompt": get_string_field("_record", "prompt"),
        }
    )
    status = (
        when(col("prompt") != "", RUNNABLE).when(is_object, EMPTY).otherwise(MALFORMED)
    )
    return extracted.withColumn("status", status).drop("_record")


def filter_runnable(prompts: DataFrame) -> DataFrame:
    """Return the rows with a non-empty prompt."""
    return segment(prompts, status=RUNNABLE)


def build_chat_requests(
    prompts: DataFrame, limit: int | None = TRIAL_SIZE
) -> DataFrame:
    """Build numbered chat requests from the first ``limit`` runnable prompts (all if ``None``)."""
    runnable = filter_runnable(prompts).select("line_no", "id", "prompt")
    return take_first_n(runnable, "line_no", limit, "case_no").select(
        col("case_no").cast("int"),
        "line_no",
        "id",
        chat_messages("prompt").alias("messages"),
    )


def run_inference(
    prompts: DataFrame,
    load_model: ModelLoader,
    settings: Settings = DEFAULTS,
    limit: int | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Generate ``reply`` and ``replied_at`` for all runnable prompts, or the first ``limit``.

    Replies are committed to ``checkpoint_dir`` incrementally, and any already there are reused.
    """
    runnable = filter_runnable(prompts).select(*PROMPT_COLUMNS)
    if limit:
        runnable = take_first_n(runnable, "line_no", limit, "case_no").drop("case_no")
    return batch_generate(
        runnable, "line_no", load_model, settings.generation, checkpoint_dir
    )


def as_stored_results(replies: DataFrame) -> DataFrame:
    """Return the ``model_replies`` columns plus the parsed reply as a ``result`` struct."""
    parsed = with_parsed_reply(replies.withColumn("text", col("reply")))
    return parsed.select(
        col("line_no").alias("reply_id"),
        col("id").alias("prompt_id"),
        struct(*META.names).alias("meta"),
        col("text").alias("reply"),
        "replied_at",
        struct(*parsed.drop("text").columns).alias("result"),
    )


def dedupe_prompts(prompts: DataFrame) -> DataFrame:
    """Deduplicate runnable prompts by id, keeping the first line and dropping null ids."""
    valid_prompts = drop_null_rows(filter_runnable(prompts), ["id"]).select(
        *PROMPT_COLUMNS
    )
    return dedupe_by_key(valid_prompts, ["id"], ["line_no"])


def backfill_replies(
    prompts: DataFrame,
    stored_replies: DataFrame,
    load_model: ModelLoader,
    settings: Settings = DEFAULTS,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Join each prompt to its latest stored ``reply``, running inference for those without one.

    ``origin`` records the source. A null stored reply counts as missing; an empty string does not.
    New replies are committed to ``checkpoint_dir`` incrementally, and any already there are reused.
    """
    valid_replies = drop_null_rows(stored_replies, ["prompt_id", "reply"]).select(
        col("prompt_id").alias("id"), "replied_at", "reply_id", "reply"
    )
    latest_replies = dedupe_by_key(
        valid_replies, ["id"], ["replied_at", "reply_id"], keep="last"
    )
    joined = materialize(prompts.join(latest_replies, "id", "left"))
    pending = joined.where(isnull("reply")).select(*PROMPT_COLUMNS)
    generated = batch_generate(
        pending, "line_no", load_model, settings.generation, checkpoint_dir
    )
    reused = drop_null_rows(joined, ["reply"]).drop("prompt")
    return reused.withColumn("origin", lit(STORED)).unionByName(
        generated.withColumn("origin", lit(SCORED)), allowMissingColumns=True
    )


def match_requests_to_replies(
    requests: DataFrame, replies: DataFrame, timeout_micros: int
) -> DataFrame:
    """As-of join each request to the next reply with the same id within ``timeout_micros``.

    Both inputs need ``id`` and the event time ``micros``. Requests also have ``line_no``, and
    replies have ``reply_id``.
    """
    joined = join_asof_forward(
        requests, replies, "id", "micros", "reply_id", MINUTE_MICROS
    )
    latency = col("next_event.micros") - col("micros")
    within_timeout = coalesce(latency <= timeout_micros, lit(False))
    return joined.select(
        *requests.drop("micros").columns,
        when(within_timeout, col("next_event.reply_id")).alias("reply_id"),
        when(within_timeout, latency).alias("wait_micros"),
        (~within_timeout).alias("timed_out"),
    )
