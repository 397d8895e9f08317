import logging
from dataclasses import replace
from datetime import date

import pytest

from floodpulse import Settings
from floodpulse.errors import InputError, MissingInputError
from floodpulse.jobs import monitoring, quality
from floodpulse.settings import PRIMARY_CARE_MARKERS as MARKERS
from floodpulse.sources.versioned import UpsertTable
from floodpulse.streaming.monitoring import MonitoringStore
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    make_admission,
    make_single_facility_lookups,
    procedure,
    rows_of,
)

APRIL = {"extract_month": date(2025, 4, 1)}


def test_rollups_count_rows_not_distinct_ids_or_quantities(spark, raw_folder):
    folder = raw_folder(
        **make_single_facility_lookups(),
        admissions=[
            make_admission(),
            make_admission(),
            make_admission(n_aih=None, diag_princ="A09", dt_saida=""),
        ],
        production=[
            procedure(),
            procedure(),
            procedure(proc_id=MARKERS[1], qt_aprov="100"),
        ],
    )
    row = monitoring.build_monitoring(spark, folder).first()
    assert (row.total_internacoes, row.internacoes_hidricas) == (2, 1)
    assert row.permanencia_media == pytest.approx(4 / 3)
    assert row.diagnostico_predominante == "Pneumonia"
    assert row.sinais_fracos == "Emergentes: Diarreia"
    assert (row.total_producao_ap, row.procedimento_ap_predominante) == (
        102,
        "PRE-NATAL",
    )


@pytest.mark.parametrize(
    ("changes", "signal"),
    [
        ({}, "ALERT: Case(s) of Malária por Plasmodium falciparum"),
        ({"watchlist_column": "desc_diag"}, "Emergentes: Malária"),
        (
            {"watchlist": (("A0", "Infecção intestinal"),)},
            "ALERT: Case(s) of Infecção intestinal",
        ),
    ],
)
def test_watchlist_order_takes_precedence_over_case_counts(
    spark, raw_folder, changes, signal
):
    cases = [make_admission(diag_princ="A010")] * 5 + [
        make_admission(diag_princ="B509")
    ]
    folder = raw_folder(**make_single_facility_lookups(), admissions=cases)
    signals_df = monitoring.weak_signals(spark, folder, Settings(**changes))
    assert signals_df.first().sinais_fracos == signal


def test_monitoring_is_independent_of_input_row_order(
    spark, awkward_folder, raw_folder
):
    reversed_folder = raw_folder(
        **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    result_df = monitoring.build_monitoring(spark, reversed_folder)
    assert rows_of(result_df) == rows_of(
        monitoring.build_monitoring(spark, awkward_folder)
    )
    assert (
        result_df.dropDuplicates(["cnes", "competencia"]).count() == result_df.count()
    )


def test_monitoring_requires_facility_names(spark, raw_folder):
    lookups = {
        name: rows
        for name, rows in make_single_facility_lookups().items()
        if name != "facility_names"
    }
    folder = raw_folder(
        **lookups, admissions=[make_admission()], production=[procedure()]
    )
    with pytest.raises(MissingInputError, match="facility_names"):
        monitoring.build_monitoring(spark, folder)


def test_dropped_row_counts_are_logged(spark, raw_folder, caplog):
    records = [
        procedure(),
        procedure(coduni="2"),
        procedure(coduni=" "),
        procedure(dt_atend="x"),
    ]
    folder = raw_folder(
        **make_single_facility_lookups(), admissions=[], production=records
    )
    with caplog.at_level(logging.INFO, "floodpulse"):
        monitoring.monthly_production(spark, folder)
        monitoring.build_monitoring(spark, folder)
    assert "records_without_month_or_facility=2" in caplog.text
    assert (
        "dropped_for_lack_of_names=1, rows=1, Critical=0, High=0, Normal=1"
        in caplog.text
    )


def test_output_and_quarantined_rows_reconcile_with_input(tables):
    outcomes_df = tables.run(quality.volume_reconciliation)
    stored_df = tables.spark.read.parquet(
        f"{tables.settings.output_dir}/final/monitoring"
    )
    totals = stored_df.groupBy().sum("total_internacoes", "total_producao_ap").first()
    retained_volumes = rows_of(outcomes_df.where("fate = 'kept'"), "source", "volume")
    assert [volume for _, volume in retained_volumes] == pytest.approx(list(totals))

    quarantined_df = tables.spark.read.parquet(
        f"{tables.settings.output_dir}/set_aside/fact_rows"
    )
    rejected_df = outcomes_df.where("fate NOT IN ('kept', 'other_state', 'not_marker')")
    quarantine_counts_df = quarantined_df.groupBy("source", "fate").count()
    assert rows_of(quarantine_counts_df) == rows_of(rejected_df.drop("volume"))


def test_overwrites_only_selected_state_partition(spark, awkward_folder, settings):
    def count_by_state(df) -> dict:
        return dict(rows_of(df.groupBy("coduf").count()))

    old_counts = count_by_state(
        monitoring.all_states_monitoring(spark, awkward_folder, settings)
    )
    state_settings = replace(settings, state_prefix="15", markers=MARKERS[:1])
    new_df = monitoring.all_states_monitoring(
        spark, awkward_folder, state_settings, states=["15"]
    )

    assert count_by_state(new_df)["13"] == old_counts["13"]
    assert 0 < count_by_state(new_df)["15"] < old_counts["15"]
    single_state_df = monitoring.build_monitoring(spark, awkward_folder, state_settings)
    assert rows_of(new_df.where("coduf = '15'").drop("coduf")) == rows_of(
        single_state_df
    )


def test_state_partition_is_cleared_when_input_is_empty(spark, raw_folder, settings):
    folder = raw_folder(
        **make_single_facility_lookups(), admissions=[make_admission()], production=[]
    )
    assert monitoring.all_states_monitoring(spark, folder, settings).count() == 1
    raw_folder(admissions=[])
    assert monitoring.all_states_monitoring(
        spark, folder, settings, states=["13"]
    ).isEmpty()
    with pytest.raises(InputError, match="two digits"):
        monitoring.all_states_monitoring(spark, folder, settings, states=["../13"])


def test_upsert_is_atomic_and_idempotent(spark, raw_folder, settings, monkeypatch):
    def run_upsert() -> list[tuple]:
        merged_df = monitoring.monitoring_upsert(spark, folder, settings)
        return rows_of(
            merged_df,
            "competencia",
            "total_internacoes",
            "diagnostico_predominante",
            "change",
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    initial_rows = [make_admission(), make_admission(dt_inter="20250210")]
    folder = raw_folder(
        **make_single_facility_lookups(), admissions=initial_rows, production=[]
    )
    assert run_upsert() == [
        ("2025-02", 1, "Pneumonia", "inserted"),
        ("2025-03", 1, "Pneumonia", "inserted"),
    ]

    late_rows = [make_admission(diag_princ="J45", **APRIL)] * 2
    raw_folder(
        admissions=initial_rows + late_rows,
        production=[procedure(dt_atend="202504", **APRIL)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(UpsertTable, "commit", raise_interrupt)
        run_upsert()
    store = MonitoringStore(spark, f"{settings.output_dir}/final/monitoring_store")
    assert rows_of(store.table.read(), "total_internacoes") == [(1,), (1,)]

    expected = [
        ("2025-02", 1, "Pneumonia", "untouched"),
        ("2025-03", 3, "Asma", "revised"),
        ("2025-04", 0, "N/A", "inserted"),
    ]
    assert run_upsert() == expected
    assert run_upsert() == expected


def test_upsert_rejects_null_extract_key(spark, raw_folder):
    folder = raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission(extract_uf=None)],
        production=[],
    )
    with pytest.raises(InputError, match="extract_uf"):
        monitoring.monitoring_upsert(spark, folder)
