"""Settings changes update the stored monitoring table, reading only the affected inputs."""

import os
from dataclasses import replace
from datetime import date

import pytest
from floodpulse.jobs import monitoring
from floodpulse.settings import PRIMARY_CARE_MARKERS
from floodpulse.sources.manifest import RawFiles, refresh_manifest
from tests.support import (
    procedure,
    rows_of,
)

PRENATAL, PRESSURE = PRIMARY_CARE_MARKERS[:2]


def records(month: int, quantities: dict[str, int], **overrides) -> list[dict]:
    dates = {"dt_atend": f"2025{month:02d}", "extract_month": date(2025, month, 1)}
    return [
        procedure(proc_id=code, qt_aprov=str(qty), **dates) | overrides
        for code, qty in quantities.items()
    ]


def test_verify_detects_content_change_with_same_size_and_mtime(spark, tmp_path):
    def get_manifest_states(verify: bool) -> list[tuple]:
        files = RawFiles.at(spark, "production", str(file))
        manifest_df = refresh_manifest(
            files, str(tmp_path / "manifest"), ["extract_uf"], verify
        )
        return rows_of(manifest_df, "extract_uf")

    file = tmp_path / "production.csv"
    for state in ("AM", "PA"):
        file.write_text(f"CODUNI,PROC_ID,QT_APROV,CMP,extract_uf\n1,2,3,4,{state}")
        os.utime(file, (1e9, 1e9))
        assert get_manifest_states(verify=False) == [("AM",)]
    assert get_manifest_states(verify=True) == [("PA",)]
