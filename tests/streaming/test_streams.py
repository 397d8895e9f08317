"""Tests for streaming jobs restarted between file arrivals. Prompts and replies are synthetic."""

import os
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from floodpulse.errors import MissingColumnError, MissingInputError
from floodpulse.jobs import streams
from floodpulse.jobs.sql import statement
from floodpulse.streaming.base import await_all
from floodpulse.streaming.replies import CurrentAlertStream, TurnaroundStream
from floodpulse.streaming.watchlist import WatchlistAlertStream
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    START,
    make_admission,
    assert_matches_sql,
    make_df,
    read_json_lines,
    procedure,
    make_prompt_line,
    rows_of,
    make_stored_reply,
    write_rows,
)


@pytest.fixture
def deliver(spark, awkward_folder, settings, tmp_path):
    """Write one inbox file per given table, then run a job until all input is processed."""
    file_numbers = count()

    def run(job, **tables):
        for name, rows in tables.items():
            write_rows(
                tmp_path / "inbox" / name / f"{next(file_numbers)}.parquet", name, rows
            )
        return job(
            spark, awkward_folder, replace(settings, inbox_dir=str(tmp_path / "inbox"))
        )

    return run


def delete_last_commit(settings) -> None:
    """Delete each checkpoint's latest commit to simulate a stop between write and commit."""
    for commits_dir in Path(settings.output_dir).glob("live/*/checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "inputs", "expected"),
    [
        (streams.stream_production_fact, ["production"], "build_production"),
        (streams.stream_monitoring, ["admissions", "production"], "build_monitoring"),
        (streams.stream_watchlist_alerts, ["admissions"], "watchlist_alerts"),
        (streams.stream_drop_alerts, ["production"], "drop_alerts"),
        (streams.stream_current_alerts, ["model_replies"], "current_alerts"),
        (streams.stream_reply_health, ["model_replies"], "reply_health"),
        (
            streams.stream_prompt_turnaround,
            ["prompt_lines", "model_replies"],
            "prompt_turnaround",
        ),
    ],
)
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    deliver, awkward_folder, settings, job, inputs, expected
):
    tables = {name: make_edge_case_tables()[name] for name in inputs}
    for rows in tables.values():
        Random(2).shuffle(rows)
    deliver(job, **{name: rows[0::3] for name, rows in tables.items()})
    deliver(job, **{name: rows[1::3] for name, rows in tables.items()})
    delete_last_commit(settings)
    result_df = deliver(job, **{name: rows[2::3] for name, rows in tables.items()})
    assert_matches_sql(result_df, awkward_folder, statement(expected))


def test_watchlist_alert_is_announced_once_then_updated(spark, deliver, settings):
    cholera = make_admission(diag_princ="A00")
    earlier_extract = {"extract_month": date(2025, 2, 1)}
    deliver(streams.stream_watchlist_alerts, admissions=[cholera])
    delete_last_commit(settings)
    late_rows = [
        cholera | earlier_extract,
        cholera | {"n_aih": None},
        make_admission(diag_princ="A27"),
    ]
    alerts_df = deliver(streams.stream_watchlist_alerts, admissions=late_rows)

    assert rows_of(alerts_df, "prefix", "cases", "first_extract") == [
        ("A00", 2, date(2025, 2, 1)),
        ("A27", 1, date(2025, 3, 1)),
    ]
    stream = WatchlistAlertStream(spark, f"{settings.output_dir}/live/watchlist_alerts")
    assert rows_of(stream.announcements(), "prefix", "version") == [
        ("A00", 0),
        ("A27", 1),
    ]


def test_late_records_retract_and_create_drop_alerts(deliver):
    def run_drop_alerts(**quantities: int) -> list[tuple]:
        months = {"january": "202501", "march": "202503", "june": "202506"}
        rows = [
            procedure(dt_atend=months[name], qt_aprov=str(n))
            for name, n in quantities.items()
        ]
        alerts_df = deliver(streams.stream_drop_alerts, production=rows)
        return rows_of(alerts_df, "competencia", "total_producao_ap", "mean_production")

    assert run_drop_alerts(january=100, march=10, june=60) == [("2025-03", 10, 100)]
    assert run_drop_alerts(march=90) == []
    assert run_drop_alerts(january=100) == [("2025-06", 60, 150)]


def test_drop_alerts_run_without_broadcast_or_state_store(
    deliver, settings, no_broadcasts
):
    january_row = procedure(dt_atend="202501", qt_aprov="40")
    deliver(streams.stream_drop_alerts, production=[january_row, procedure()])
    alerts_df = deliver(streams.stream_drop_alerts, production=[january_row])
    assert rows_of(alerts_df) == [("0000001", "2025-03", 1, 80)]
    assert not list(Path(settings.output_dir).glob("live/*/checkpoints/*/state/*"))


def test_late_reply_does_not_overwrite_newer_month(spark, deliver, settings):
    deliver(
        streams.stream_current_alerts,
        model_replies=[make_stored_reply(1, "a", cnes="7", competence="2025-05")],
    )
    late_replies = [
        make_stored_reply(2, "b", minute=5, cnes="0000007", competence="2025-04"),
        make_stored_reply(3, "c", "sem JSON", minute=6, cnes="7", competence="2025-06"),
    ]
    alerts_df = deliver(streams.stream_current_alerts, model_replies=late_replies)
    assert rows_of(alerts_df, "cnes", "reply_id") == [("0000007", 1)]
    stream = CurrentAlertStream(spark, f"{settings.output_dir}/live/current_alerts")
    assert rows_of(stream.unparsed(), "reply_id", "response_raw") == [(3, "sem JSON")]


def test_retries_only_prompts_unanswered_within_one_hour(spark, deliver, settings):
    job = streams.stream_prompt_turnaround
    lines = [
        make_prompt_line(1, "in_time"),
        make_prompt_line(2, "too_late"),
        make_prompt_line(3, "x", minute=90),
    ]
    deliver(
        job,
        prompt_lines=lines,
        model_replies=[make_stored_reply(1, "too_late", minute=60.001)],
    )
    turnaround_df = deliver(
        job, model_replies=[make_stored_reply(2, "in_time", minute=60)]
    )

    assert rows_of(turnaround_df, "line_no", "wait_micros") == [
        (1, 3_600_000_000),
        (2, None),
        (3, None),
    ]
    retries = read_json_lines(f"{settings.output_dir}/set_aside/prompts_to_retry")
    assert sorted(record["id"] for record in retries) == ["too_late", "x"]
    stream = TurnaroundStream(spark, f"{settings.output_dir}/live/prompt_turnaround")
    assert rows_of(stream.overdue_lines(START + timedelta(minutes=100)), "line_no") == [
        (2,)
    ]


def test_production_fact_applies_and_restores_codegen_and_writer_configs(
    spark, deliver, monkeypatch
):
    conf_keys = (
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.maxConcurrentOutputFileWriters",
    )
    original_values = [spark.conf.get(key) for key in conf_keys]
    effective_values = []

    def await_and_capture_conf(query):
        await_all(query)
        query_conf = query._jsq.streamingQuery().lastExecution().sparkSession().conf()
        effective_values.extend(
            [query_conf.get(conf_keys[0]), spark.conf.get(conf_keys[1])]
        )

    monkeypatch.setattr(streams, "await_all", await_and_capture_conf)
    months = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(20)] * 2
    rows = [procedure(extract_month=month) for month in months]
    fact_df = deliver(streams.stream_production_fact, production=rows)
    assert effective_values == ["8000", "16"]
    assert [spark.conf.get(key) for key in conf_keys] == original_values
    assert rows_of(fact_df, "extract_month") == [(month,) for month in sorted(months)]


def test_missing_inbox_raises_error_with_table_name(deliver):
    with pytest.raises(MissingInputError, match="no inbox for model_replies"):
        deliver(streams.stream_reply_health)


def test_reads_file_with_old_mtime_and_prefixed_columns(deliver, tmp_path):
    deliver(streams.stream_production_fact, production=[procedure()] * 3)
    late_file = tmp_path / "inbox" / "production" / "late.parquet"
    write_rows(late_file, "production", [procedure(cmp="202507", qt_aprov=None)] * 2)
    table = pq.read_table(late_file).drop_columns(["dt_atend", "extract_month"])
    pq.write_table(
        table.rename_columns([f"PA_{n.upper()}" for n in table.column_names]), late_file
    )
    os.utime(
        late_file, (0, late_file.stat().st_mtime - timedelta(days=365).total_seconds())
    )

    fact_df = deliver(streams.stream_production_fact)
    assert rows_of(fact_df, "competencia", "qt_aprov", "extract_month") == [
        *[("2025-03", "1", date(2025, 3, 1))] * 3,
        *[("2025-07", None, None)] * 2,
    ]


@pytest.mark.parametrize(
    ("job", "name", "row", "column"),
    [
        (streams.stream_production_fact, "production", procedure(), "proc_id"),
        (
            streams.stream_reply_health,
            "model_replies",
            make_stored_reply(1, "a"),
            "meta",
        ),
    ],
)
def test_file_missing_required_column_is_rejected_until_fixed(
    deliver, tmp_path, job, name, row, column
):
    path = tmp_path / "inbox" / name / "faulty.parquet"
    write_rows(path, name, [row])
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnError, match=f"faulty.parquet lacks .*: {column}$"):
        deliver(job)
    write_rows(path, name, [row])
    assert deliver(job).count() == 1


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (streams.stream_monitoring, ["admissions", "production"]),
        (streams.stream_watchlist_alerts, ["admissions"]),
        (streams.stream_drop_alerts, ["production"]),
        (streams.stream_prompt_turnaround, ["prompt_lines", "model_replies"]),
    ],
)
def test_micro_batch_prunes_partitions_of_unaffected_months(
    spark, deliver, settings, monkeypatch, job, inputs
):
    # Stub out the retry list, which is built outside the micro-batch and scans all days.
    empty_df = make_df(spark, "raw_line string", [])
    monkeypatch.setattr(TurnaroundStream, "overdue_lines", lambda *_: empty_df)

    def make_inputs_for_months(*months: int) -> dict[str, list[dict]]:
        rows_by_table = {
            "admissions": [
                make_admission(diag_princ="A00", dt_inter=f"20250{n}01") for n in months
            ],
            "production": [procedure(dt_atend=f"20250{n}") for n in months],
            "prompt_lines": [
                make_prompt_line(n, "a", minute=(n - 1) * 50_000) for n in months
            ],
            "model_replies": [
                make_stored_reply(n, "a", minute=(n - 1) * 50_000) for n in months
            ],
        }
        return {name: rows_by_table[name] for name in inputs}

    deliver(job, **make_inputs_for_months(1, 2, 3))
    start_epoch_day = (START.date() - date(1970, 1, 1)).days
    live_dir = Path(settings.output_dir, "live")
    january_files = [
        file
        for partition in ("2025-01", start_epoch_day)
        for file in live_dir.rglob(f"*={partition}/part-*")
    ]
    assert january_files
    # Corrupt these files so that the micro-batch fails if it reads any of them.
    for file in january_files:
        file.write_bytes(b"unreadable")
    deliver(job, **make_inputs_for_months(6))
