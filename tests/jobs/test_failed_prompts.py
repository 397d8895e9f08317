"""Tests for model error handling and alert delivery to the dashboard. All models are stubs."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from floodpulse.jobs import alerts, scoring
from tests.support import read_json_lines, make_prompt_line, rows_of, corrupt_files


def make_failing_model_loader(log_path: Path, **errors: str):
    """Return a loader for a stub model that logs prompts and raises on keywords in ``errors``."""

    def generate(batch):
        prompts = [messages[0]["content"] for messages in batch]
        with log_path.open("a") as file:
            file.write("".join(f"{prompt}|" for prompt in prompts))
        for keyword, error in errors.items():
            if any(keyword in prompt for prompt in prompts):
                raise RuntimeError(error)
        history = [
            [line[2:9] for line in prompt.split("\n") if line[:3] == "- 2"]
            for prompt in prompts
        ]
        return [
            json.dumps({"recomendacoes_prioritarias": months}) for months in history
        ]

    log_path.write_text("")
    return lambda generation: generate


@pytest.mark.parametrize("job", [scoring.generate_model_advice, scoring.resume_scoring])
def test_only_failed_prompts_are_quarantined_and_retried(
    spark, raw_folder, settings, tmp_path, monkeypatch, job
):
    def read_failures() -> list[tuple]:
        failed_df = spark.read.parquet(
            f"{settings.output_dir}/set_aside/failed_prompts"
        )
        return rows_of(failed_df, "line_no", "prompt", "error", "attempt")

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    log_path = tmp_path / "asked"
    prompts = ["long", "later", *["fine"] * 30]
    lines = [make_prompt_line(n, str(n), text) for n, text in enumerate(prompts)]
    folder = raw_folder(prompt_lines=lines)
    results_df = job(
        spark,
        folder,
        settings,
        make_failing_model_loader(log_path, long="too long", later="busy"),
    )
    assert rows_of(results_df, "line_no") == [(n,) for n in range(2, 32)]
    assert read_failures() == [(0, "long", "too long", 1), (1, "later", "busy", 1)]

    corrupt_files(tmp_path / "raw" / "prompt_lines.parquet")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(scoring, "write_results", raise_interrupt)
        scoring.retry_failed_prompts(
            spark, folder, settings, make_failing_model_loader(log_path, long="no")
        )
    assert set(log_path.read_text().split("|")) == {"long", "later", ""}
    results_df = scoring.retry_failed_prompts(
        spark, folder, settings, make_failing_model_loader(log_path, long="never")
    )
    assert log_path.read_text() == "long|"
    assert rows_of(results_df, "line_no", "attempt") == [
        (1, 2),
        *((n, 1) for n in range(2, 32)),
    ]
    assert read_failures() == [(0, "long", "never", 3)]
    assert len(read_json_lines(f"{settings.output_dir}/final/results")) == 31
