"""Tests for prompts and their sections. Wording may vary, so only required content is checked."""

from dataclasses import replace
from itertools import groupby

import pytest

from floodpulse.errors import MissingInputError
from floodpulse.jobs import briefing
from floodpulse.jobs.sql import statement
from floodpulse.plans import history
from tests.support import make_df, read_json_lines, rows_of, run_named_sql


def index_by_facility_month(rows, month_col: str = "competencia") -> dict:
    return {(row["cnes"], row[month_col]): row for row in rows}


def assert_in_order(text: str, substrings: list[str]) -> None:
    for substring in substrings:
        assert substring in text
        text = text[text.index(substring) + len(substring) :]


def test_history_spans_gaps_and_thresholds_are_exclusive(spark):
    monitoring_df = make_df(
        spark,
        "cnes string, competencia string, total_producao_ap double, total_internacoes long",
        [
            ("a", "2025-01", 100, 1),
            ("a", "2025-02", 400, 6),
            ("a", "2025-03", 20, 2),
            ("a", "2025-11", 100, 0),
            ("b", "2025-01", 100, 0),
            ("b", "2025-02", 300, 5),
            ("b", "2025-03", 100, 0),
            ("c", "2025-01", 0, 0),
            ("c", "2025-02", 50, 0),
            ("c", "2025-03", 0, 0),
        ],
    )
    findings_df = history.with_findings(monitoring_df).where(history.has_finding())
    peak_cols = ("production_peak.competencia", "admission_peak.competencia")
    assert rows_of(
        findings_df, "cnes", "competencia", "mean_production", *peak_cols, "abrupt_drop"
    ) == [
        ("a", "2025-03", 250, "2025-02", "2025-02", True),
        ("a", "2025-11", 210, "2025-02", None, True),
    ]


def test_context_notes_match_monitoring_rows(tables):
    notes = index_by_facility_month(tables.run(briefing.context_notes).collect())
    monitoring_rows = index_by_facility_month(
        run_named_sql(tables.folder, "build_monitoring")
    )
    assert notes.keys() == monitoring_rows.keys()
    for key, row in monitoring_rows.items():
        note = notes[key]
        season = row["estacao_amazonica"]
        diagnosis = row["diagnostico_predominante"]
        procedure = row["procedimento_ap_predominante"]
        assert None not in tuple(note)

        is_hospital = row["total_internacoes"] > 0 and diagnosis != "N/A"
        assert note.focus_type.startswith("CLÍNICO" if is_hospital else "PREVENÇÃO")
        assert_in_order(
            note.task_text, [diagnosis if is_hospital else procedure, season]
        )
        if diagnosis.lower() in ("nan", "n/a", "none", ""):
            assert procedure in note.demand_profile != diagnosis
        else:
            assert note.demand_profile == diagnosis

        if season == "Vazante" and row["internacoes_hidricas"]:
            assert note.seasonal_kind == "contamination"
            assert row["doenca_hidrica_predominante"].lower() in note.seasonal_note
        else:
            assert (
                note.seasonal_kind == {"Vazante": "low_water", "Cheia": "flood"}[season]
            )

        if row["is_ubs_fluvial"]:
            assert note.capacity_kind == "mobile"
        elif row["status_pressao"] == "Indetermined":
            assert note.capacity_kind == "inconclusive"
        else:
            assert note.capacity_kind == "status"
            assert row["status_pressao"] in note.capacity_note


def test_every_facility_month_has_prompt_with_ordered_sections(tables):
    prompts = index_by_facility_month(
        tables.run(briefing.build_prompts).collect(), "competence"
    )
    monitoring_rows = index_by_facility_month(
        run_named_sql(tables.folder, "build_monitoring")
    )
    sections = [
        index_by_facility_month(row.asDict() for row in tables.run(job).collect())
        for job in (
            briefing.facility_history,
            briefing.peaks_and_drops,
            briefing.context_notes,
        )
    ]
    fields = (
        "no_municipio",
        "no_estabelecimento",
        "competencia",
        "estacao_amazonica",
        "history_text",
        "alert_text",
        "focus_type",
        "demand_profile",
        "sinais_fracos",
        "doenca_hidrica_predominante",
        "procedimento_ap_predominante",
        "capacity_note",
        "seasonal_note",
        "task_text",
    )
    response_format = [
        "30 dias",
        "analise_situacional",
        "recomendacoes_prioritarias",
        "nivel_alerta",
        "Baixo, Médio, Alto",
        "estrategia_logistica",
        "Tratamento Local, Remoção, Itinerância",
        "Médio ou Alto",
    ]
    assert prompts.keys() == monitoring_rows.keys()
    assert len({record.id for record in prompts.values()}) == len(monitoring_rows)
    for key, monitoring_row in monitoring_rows.items():
        values = monitoring_row | sections[0][key] | sections[1][key] | sections[2][key]
        assert_in_order(
            prompts[key].prompt, [values[name] for name in fields] + response_format
        )


def test_prompt_records_are_nested_and_sorted(sample):
    records = read_json_lines(f"{sample.settings.output_dir}/final/prompts")
    keys = [
        (record["meta"]["cnes"], record["meta"]["competence"]) for record in records
    ]
    assert keys == sorted(keys)
    assert list(records[0]) == ["id", "meta", "prompt", "config"]
    assert records[0]["config"] == {
        "model": sample.settings.generation.model,
        "temperature": 0.2,
        "max_output_tokens": 1024,
    }


def test_prompt_order_and_ids_are_stable_across_multiple_files(
    sample, settings, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        len(briefing.build_prompts(sample.spark, sample.folder, settings).inputFiles())
        > 1
    )
    expected = read_json_lines(f"{sample.settings.output_dir}/final/prompts")
    assert read_json_lines(f"{settings.output_dir}/final/prompts") == expected


def test_build_prompts_requires_stored_monitoring_table(
    spark, awkward_folder, settings
):
    with pytest.raises(MissingInputError, match="final/monitoring"):
        briefing.build_prompts(
            spark, awkward_folder, replace(settings, use_stored=True)
        )


def test_only_low_outliers_are_queued_in_ascending_production_order(sample):
    outliers = [
        row
        for row in run_named_sql(sample.folder, "production_zscores")
        if row["is_low"]
    ]
    outliers.sort(key=lambda row: row["cnes"])
    outliers.sort(key=lambda row: row["competencia"], reverse=True)
    outliers.sort(key=lambda row: (row["no_municipio"], row["total_producao_ap"]))
    prompts = index_by_facility_month(
        sample.run(briefing.build_prompts).collect(), "competence"
    )
    drops = index_by_facility_month(
        run_named_sql(sample.folder, "peak_and_drop_figures")
    )
    expected = [
        (
            *key,
            municipality,
            pytest.approx(row["z_prod"]),
            drops[key]["abrupt_drop"],
            rank,
            prompts[key].prompt,
        )
        for municipality, rows in groupby(outliers, lambda row: row["no_municipio"])
        for rank, (key, row) in enumerate(index_by_facility_month(rows).items(), 1)
    ]
    assert expected
    assert rows_of(sample.run(briefing.anomaly_triggered_prompts)) == sorted(expected)

    records = read_json_lines(f"{sample.settings.output_dir}/final/anomaly_prompts")
    assert [record["id"] for record in records] == [
        prompts[key].id for key in sorted(index_by_facility_month(outliers))
    ]
