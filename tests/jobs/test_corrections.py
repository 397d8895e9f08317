"""Tests for redelivered extracts, using synthetic data."""

from datetime import date

import pytest

from floodpulse.jobs import monitoring
from floodpulse.jobs.sql import statement
from tests.support import (
    make_admission,
    assert_same_rows,
    data_dir,
    numbered,
    make_single_facility_lookups,
    procedure,
    rows_of,
    run_named_sql,
)


def make_procedure_in_month(month: int, quantity: int) -> dict:
    dates = {"dt_atend": f"2025{month:02d}", "extract_month": date(2025, month, 1)}
    return procedure(qt_aprov=str(quantity), **dates)


def make_correction_tables(
    *files: tuple[int, int, list[dict]]
) -> dict[str, list[dict]]:
    """Build correction tables from outpatient files given as (month, revision, records) tuples."""
    file_metadata = [
        {
            "correction_id": file_id,
            "extract_group": "BI",
            "extract_uf": "AM",
            "revision": revision,
            "extract_month": date(2025, month, 1),
        }
        for file_id, (month, revision, _) in enumerate(files)
    ]
    records = [
        row | {"correction_id": n} for n, (*_, rows) in enumerate(files) for row in rows
    ]
    return {
        "correction_files": file_metadata,
        "corrected_production": records,
        "corrected_admissions": [],
    }


def test_redelivered_extract_replaces_previous_version(spark, raw_folder, settings):
    raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission(dt_inter="20250210")],
        production=[],
    )
    monitoring.monitoring_upsert(spark, raw_folder(), settings)
    merged_df = monitoring.monitoring_upsert(
        spark, raw_folder(admissions=[make_admission()]), settings
    )
    assert rows_of(merged_df, "competencia", "total_internacoes") == [("2025-03", 1)]


def test_upsert_applies_dimension_changes_to_stored_rows(spark, raw_folder, settings):
    def upsert_and_check(names: dict[str, str], **tables) -> list[str]:
        name_rows = [{"cnes": cnes, "fantasia": name} for cnes, name in names.items()]
        folder = raw_folder(facility_names=name_rows, **tables)
        merged_df = monitoring.monitoring_upsert(spark, folder, settings)
        assert_same_rows(
            merged_df.drop("change").collect(),
            run_named_sql(folder, "build_monitoring"),
        )
        return [change for _, change in rows_of(merged_df, "cnes", "change")]

    registry = [
        {"cnes": cnes, "codufmun": "130260", "tp_unid": "05"} for cnes in "123456"
    ]
    admissions = [
        make_admission(cnes="6", diag_princ="J45"),
        *(make_admission(cnes=n) for n in "12345"),
    ]
    raw_folder(**make_single_facility_lookups() | {"facility_registry": registry})
    names = {"1": "Um", "2": "Dois", "3": "Três", "6": "Seis"}
    assert (
        upsert_and_check(names | {"4": "Quatro"}, admissions=admissions, production=[])
        == ["inserted"] * 5
    )
    assert upsert_and_check(
        names | {"2": "Segundo", "5": "Cinco"},
        beds=[{"cnes": "1", "qt_exist": "1", "qt_sus": "1"}],
        diagnosis_lines=numbered(["J18 Pneumonia", "J45 Asma brônquica"]),
    ) == ["revised", "revised", "untouched", "inserted", "revised"]
