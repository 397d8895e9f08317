"""Test the scoring and alert jobs. All prompts, models and replies are synthetic."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from floodpulse import Generation
from floodpulse.errors import ModelUnavailableError
from floodpulse.jobs import alerts, scoring
from tests.support import (
    START,
    read_json_lines,
    make_prompt_line,
    rows_of,
    make_stored_reply,
)


def make_echo_model_loader():
    """Return a loader for a stub model that echoes each prompt."""
    return lambda generation: lambda batch: [
        messages[0]["content"] for messages in batch
    ]


def test_each_runnable_line_produces_one_result(spark, raw_folder, settings, caplog):
    lines = [
        make_prompt_line(1, "a", '{"nivel_alerta": "Alto"}'),
        make_prompt_line(2, "a", 'Segue: {"nivel_alerta": "Baixo"}'),
        make_prompt_line(3, "b", ""),
        make_prompt_line(4, None, " "),
        {"line_no": 5, "raw_line": '{"id": "cortada', "queued_at": START},
    ]
    folder = raw_folder(prompt_lines=lines)
    with caplog.at_level(logging.INFO, "floodpulse"):
        result_df = scoring.generate_model_advice(
            spark, folder, settings, make_echo_model_loader()
        )

    assert rows_of(
        result_df, "line_no", "parse_status", "nivel_alerta", "response_raw"
    ) == [
        (1, "direct", "Alto", None),
        (2, "recovered", "Baixo", None),
        (4, "raw", None, " "),
    ]
    output_records = read_json_lines(f"{settings.output_dir}/final/results")
    assert sorted(map(list, output_records)) == [
        ["id", "meta", "response"],
        ["id", "meta", "response"],
        ["meta", "response_raw"],
    ]
    malformed_df = spark.read.parquet(f"{settings.output_dir}/set_aside/prompt_lines")
    assert rows_of(malformed_df) == [(5, '{"id": "cortada')]
    assert "runnable=3, runnable_without_id=1, skipped_as_empty=1" in caplog.text


def test_trial_limit_selects_first_runnable_lines(spark, raw_folder):
    folder = raw_folder(
        prompt_lines=[
            make_prompt_line(n, "a", "x" * (n % 2)) for n in range(140, 0, -1)
        ]
    )
    trial_df = scoring.generate_model_advice(
        spark, folder, load_model=make_echo_model_loader(), limit=2
    )
    assert rows_of(trial_df, "line_no") == [(1,), (3,)]
    assert scoring.trial_chat_requests(spark, folder).count() == 50
    unlimited_df = scoring.trial_chat_requests(spark, folder, limit=0)
    assert rows_of(unlimited_df, "case_no", "line_no") == [
        (n + 1, 2 * n + 1) for n in range(70)
    ]


def test_resume_scores_only_unanswered_prompts_and_is_idempotent(
    spark, raw_folder, settings
):
    folder = raw_folder(
        prompt_lines=[
            make_prompt_line(1, "answered"),
            make_prompt_line(2, "empty"),
            make_prompt_line(3, "null", "primeira"),
            make_prompt_line(4, "null", "segunda"),
            make_prompt_line(5, None),
        ],
        model_replies=[
            make_stored_reply(1, "answered", "empate", minute=9),
            make_stored_reply(2, "answered", "última", minute=9),
            make_stored_reply(3, "answered", "antiga"),
            make_stored_reply(4, "answered", None, minute=20),
            make_stored_reply(5, "empty", ""),
            make_stored_reply(6, "null", None),
            make_stored_reply(7, "other"),
        ],
    )
    expected = [
        ("answered", "stored", 2, "última"),
        ("empty", "stored", 5, ""),
        ("null", "scored", None, "primeira"),
    ]

    def fail_on_load(generation):
        raise AssertionError("the model must not be needed")

    for load_model in (make_echo_model_loader(), fail_on_load):
        result_df = scoring.resume_scoring(spark, folder, settings, load_model)
        assert (
            rows_of(result_df, "id", "origin", "reply_id", "response_raw") == expected
        )


def test_partial_failure_preserves_committed_replies(
    spark, raw_folder, settings, tmp_path
):
    def make_limited_loader(max_prompts: int, log_path):
        def generate_replies(batch):
            prompts = [messages[0]["content"] for messages in batch]
            if len(log_path.read_text().split()) + len(prompts) > max_prompts:
                raise ModelUnavailableError("stopped")
            log_path.write_text(" ".join([log_path.read_text(), *prompts]))
            return prompts

        log_path.write_text("")
        return lambda generation: generate_replies

    folder = raw_folder(
        prompt_lines=[make_prompt_line(n, f"id{n}", f"p{n}") for n in range(40)]
    )
    batch_settings = replace(
        settings, generation=Generation(prompts_per_task=10, concurrent_models=1)
    )
    initial_log = tmp_path / "first"
    resume_log = tmp_path / "second"
    with pytest.raises(PythonException, match="stopped"):
        scoring.generate_model_advice(
            spark, folder, batch_settings, make_limited_loader(34, initial_log)
        )
    result_df = scoring.resume_scoring(
        spark, folder, batch_settings, make_limited_loader(40, resume_log)
    )

    assert rows_of(result_df, "line_no", "response_raw") == [
        (n, f"p{n}") for n in range(40)
    ]
    initial_prompts = initial_log.read_text().split()
    resumed_prompts = resume_log.read_text().split()
    assert len(initial_prompts) > 20
    assert sorted(initial_prompts + resumed_prompts) == sorted(
        f"p{n}" for n in range(40)
    )


def test_find_alert_returns_actions_from_first_reply(spark, raw_folder, settings):
    def get_alert_rows(prompt_id: str) -> list[tuple]:
        return rows_of(
            alerts.find_alert(spark, folder, settings, prompt_id), "reply_id", "actions"
        )

    payload = '{"recomendacoes_prioritarias": ["b", null, "", "b"]}'
    replies = [
        (1, "a", payload, 9),
        (2, "a", "{}", 0),
        (3, "b", "sem JSON", 0),
        (4, "b", payload, 1),
    ]
    folder = raw_folder(model_replies=[make_stored_reply(*reply) for reply in replies])
    alerts.alert_details(spark, folder, settings)
    assert [get_alert_rows("a"), get_alert_rows("b"), get_alert_rows("c")] == [
        [(1, ["b", "", "b"])],
        [(3, [])],
        [],
    ]


def test_invalid_replies_are_quarantined_with_raw_text(spark, raw_folder, settings):
    folder = raw_folder(
        model_replies=[make_stored_reply(1, "a", "[1]"), make_stored_reply(2, "b", "?")]
    )
    alerts.reply_shape_check(spark, folder, settings)
    assert rows_of(spark.read.parquet(f"{settings.output_dir}/set_aside/replies")) == [
        (1, "a", ["not_object"], "[1]"),
        (2, "b", ["unparsed"], "?"),
    ]
