"""Parse and validate the JSON in model replies. Replies are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    size,
    when,
)

from floodpulse import labels
from floodpulse.functions import json_values
from floodpulse.functions.text import parse_boolean
from floodpulse.operators.shaping import evaluate_once
from floodpulse.schemas import META

DIRECT = "direct"
RECOVERED = "recovered"
RAW = "raw"

ANSWER_COLUMNS = (
    "analise_situacional",
    "recomendacoes_prioritarias",
    "nivel_alerta",
    "estrategia_logistica",
)


def _answer_fields(response_column: str) -> dict[str, Column]:
    return {
        name: (
            json_values.get_string_array_field(response_column, name)
            if name == "recomendacoes_prioritarias"
            else json_values.get_string_field(response_column, name)
        )
        for name in ANSWER_COLUMNS
    }


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with ``parse_status``, the typed answer fields and the JSON or raw text.

    The status is ``direct`` if the reply is a single JSON value once its code fence is stripped,
    or ``recovered`` if the span between its outermost braces parses. Otherwise it is ``raw``, and
    the original text is kept in ``response_raw``.
    """
    is_parsed = isnotnull("_json.value")
    status = (
        when(~is_parsed, RAW).when(col("_json.is_whole"), DIRECT).otherwise(RECOVERED)
    )
    output_columns = {
        "parse_status": status,
        **_answer_fields("_json.value"),
        "response_json": when(is_parsed, col("_json.text")),
        "response_raw": when(~is_parsed, col("reply")),
    }
    parsed = evaluate_once(replies, "_json", json_values.recover_json("reply"))
    return parsed.withColumns(output_columns).drop("reply", "_json")


def parse_replies(stored_replies: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of stored replies and flatten the ``meta`` struct."""
    flattened = stored_replies.select(
        "reply_id", "prompt_id", "replied_at", "meta.*", "reply"
    )
    return with_parsed_reply(flattened)


def flatten_results(records: DataFrame) -> DataFrame:
    """Flatten result records read from a JSON store into typed columns."""
    fields = (value.alias(name) for name, value in _answer_fields("response").items())
    return records.select(
        "id",
        *(f"meta.{name}" for name in META.names),
        isnotnull("response").alias("has_response"),
        *fields,
        "response_raw",
    )


def schema_violations() -> Column:
    """Return an array of schema violation codes for a parsed reply."""
    actions = col("recomendacoes_prioritarias")
    checks = {
        "no_analysis": col("analise_situacional") != "",
        "not_three_actions": (size(actions) == 3) & forall(actions, isnotnull),
        "bad_level": col("nivel_alerta").isin(*labels.ALERT_LEVELS),
        "bad_strategy": col("estrategia_logistica").isin(*labels.STRATEGIES),
    }
    violations = [when(~parse_boolean(passed), code) for code, passed in checks.items()]
    return (
        when(col("parse_status") == RAW, lit(["unparsed"]))
        .when(~col("response_json").startswith("{"), lit(["not_object"]))
        .otherwise(array_compact(array(*violations)))
    )


def validate_reply_schema(parsed_replies: DataFrame) -> DataFrame:
    """Return the schema ``violations`` for each reply, including the ``text`` of invalid ones."""
    is_valid = size("violations") == 0
    return parsed_replies.withColumn("violations", schema_violations()).select(
        "reply_id",
        "prompt_id",
        is_valid.alias("is_valid"),
        "violations",
        when(~is_valid, coalesce("response_json", "response_raw")).alias("text"),
    )
