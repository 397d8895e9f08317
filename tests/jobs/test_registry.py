"""Test registry and code dictionary updates. All facilities and descriptions are synthetic."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from floodpulse.errors import MissingInputError
from floodpulse.jobs import ingest, monitoring, refresh, registry
from floodpulse.sources.versioned import UpsertTable
from floodpulse.streaming.monitoring import MonitoringStore
from tests.awkward_tables import make_zip_archive
from tests.support import (
    make_admission,
    make_single_facility_lookups,
    rows_of,
    corrupt_files,
)


def make_registry_tables(**beds: int) -> dict[str, list[dict]]:
    """Build the registry, name and bed tables. For example, ``f1=10`` gives facility 1 ten beds."""
    beds_by_cnes = {name[1:]: str(count) for name, count in beds.items()}
    return {
        "facility_registry": [
            {"cnes": cnes, "codufmun": "130260"} for cnes in beds_by_cnes
        ],
        "facility_names": [{"cnes": cnes, "fantasia": "Unidade"} for cnes in "123"],
        "beds": [
            {"cnes": cnes, "qt_exist": "99", "qt_sus": count}
            for cnes, count in beds_by_cnes.items()
        ],
    }


def test_historical_pressure_uses_point_in_time_bed_counts(
    spark, raw_folder, settings, caplog
):
    def ingest_snapshot(
        month: int, groups: tuple[str, ...] = ("ST", "LT"), **beds: int
    ) -> None:
        raw_folder(**make_registry_tables(**beds))
        ingest.land_registry(spark, folder, settings, f"2025-0{month}", groups)

    stays = [
        make_admission(cnes=cnes, dt_inter=f"20250{month}10")
        for cnes in "12"
        for month in "12346"
    ]
    folder = raw_folder(
        **make_single_facility_lookups(), admissions=stays, production=[]
    )
    with pytest.raises(MissingInputError, match="no complete registry"):
        registry.facility_versions(spark, folder, settings)
    ingest_snapshot(5, f1=10, f2=1)
    ingest_snapshot(2, f1=1, f2=1)
    ingest_snapshot(3, ("ST",), f3=1)
    ingest_snapshot(4, f1=10)

    with caplog.at_level(logging.INFO, "floodpulse"):
        versions_df = registry.facility_versions(spark, folder, settings)
        pressure_df = registry.historical_pressure(spark, folder, settings)
    validity_df = versions_df.selectExpr(
        "int(cnes)", "version_no", "month(valid_from)", "month(valid_to)", "qt_sus"
    )
    assert rows_of(validity_df) == [
        (1, 1, 2, 4, 1),
        (1, 2, 4, None, 10),
        (2, 1, 2, 4, 1),
        (2, 2, 5, None, 1),
    ]
    status_exprs = ("int(cnes)", "int(right(competencia, 2))", "status_pressao")
    status_rows = rows_of(pressure_df.selectExpr(*status_exprs, "is_reclassified"))
    assert status_rows == [
        (1, 2, "High", True),
        (1, 3, "High", True),
        (1, 4, "Indetermined", False),
        (1, 6, "Indetermined", False),
        (2, 2, "High", None),
        (2, 3, "High", None),
        (2, 6, "High", None),
    ]
    assert "months_without_beds=['2025-03'], months_without_registry=[]" in caplog.text
    assert "without_a_version=3, rows=7, reclassified=2" in caplog.text

    as_of_df = monitoring.build_monitoring(
        spark, folder, replace(settings, dated_facilities=True)
    )
    assert rows_of(as_of_df.selectExpr(*status_exprs)) == [
        row[:3] for row in status_rows
    ]


def test_new_snapshot_preserves_history_with_dated_facilities(
    spark, raw_folder, settings
):
    def apply_snapshot(month: str, beds: int) -> list[tuple]:
        ingest.land_registry(
            spark, raw_folder(**make_registry_tables(f1=beds)), dated_settings, month
        )
        changes_df = registry.dimension_change_refresh(spark, folder, dated_settings)
        return rows_of(changes_df, "competencia", "side", "qt_sus")

    dated_settings = replace(settings, dated_facilities=True)
    stage = "facility_versions"
    stays = [make_admission(dt_inter="20250110"), make_admission()]
    folder = raw_folder(
        **make_single_facility_lookups(), admissions=stays, production=[]
    )
    assert apply_snapshot("2025-01", beds=1) == []
    assert rows_of(refresh.full_refresh(spark, folder, dated_settings, [stage])) == [
        (stage, 1, 1)
    ]
    assert apply_snapshot("2025-03", beds=5) == [
        ("2025-03", "new", 5),
        ("2025-03", "old", 1),
    ]
    assert rows_of(refresh.full_refresh(spark, folder, dated_settings, [stage])) == [
        (stage, 2, 2)
    ]


def test_dimension_refresh_reports_changed_rows_without_reading_facts(
    spark, raw_folder, settings, tmp_path, monkeypatch
):
    def apply_changes(*columns: str) -> list[tuple]:
        changes_df = registry.dimension_change_refresh(spark, folder, job_settings)
        return rows_of(changes_df.selectExpr("cause", "int(cnes)", "side", *columns))

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    job_settings = replace(settings, use_stored=True)
    stays = [make_admission(diag_princ=code) for code in ("J18", "J45", "A09")]
    stays += [
        make_admission(cnes="2", diag_princ="A09"),
        make_admission(cnes="3", diag_princ="A09"),
    ]
    folder = raw_folder(
        **make_single_facility_lookups() | make_registry_tables(f1=10, f2=10),
        admissions=stays,
        production=[],
    )
    refresh.full_refresh(
        spark, folder, job_settings, ["build_municipalities", "build_facilities"]
    )
    assert apply_changes() == []
    corrupt_files(
        tmp_path / "raw" / "admissions.parquet", tmp_path / "raw" / "production.parquet"
    )

    refresh.full_refresh(
        spark,
        raw_folder(**make_registry_tables(f1=20, f3=10)),
        job_settings,
        ["build_facilities"],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(UpsertTable, "commit", raise_interrupt)
        apply_changes()
    store = MonitoringStore(spark, f"{settings.output_dir}/final/monitoring_store")
    assert rows_of(store.table.read(), "cnes", "qt_sus") == [
        ("0000001", 10),
        ("0000002", 10),
    ]
    changed_columns = ["capacidade_real_sus", "qt_sus", "taxa_ocupacao_estimada"]
    assert apply_changes("change", "changed_columns", "qt_sus") == [
        ("registry", 1, "new", "revised", changed_columns, 20),
        ("registry", 1, "old", "revised", changed_columns, 10),
        ("registry", 2, "old", "removed", [], 10),
        ("registry", 3, "new", "inserted", [], 10),
    ]

    # This release maps two codes to the same description, making it the most frequent diagnosis.
    release = {
        "archive_id": 1,
        "archive_kind": "codes",
        "release_month": date(2025, 5, 1),
    }
    raw_folder(
        lookup_archives=[
            release | {"zip_bytes": make_zip_archive({"tb_cid.txt": "J45 Pneumonia"})}
        ]
    )
    refresh.dictionary_release_refresh(spark, folder, job_settings)
    assert apply_changes("diagnostico_predominante") == [
        ("dictionary", 1, "new", "Pneumonia"),
        ("dictionary", 1, "old", "Asma"),
    ]
    rerun_df = refresh.dictionary_release_refresh(spark, folder, job_settings)
    assert rows_of(rerun_df, "completed_in_run") == [(3,)] * 3
    assert apply_changes() == []
    assert rows_of(store.lookup_changes().groupBy("version").count()) == [
        (1, 4),
        (2, 2),
    ]
