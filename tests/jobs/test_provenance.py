"""Test that the stored table's lineage is built from its aggregates, without reading fact tables."""

from datetime import date
from pathlib import Path

import pytest
from floodpulse.plans.provenance import build_lineage
from tests.support import (
    make_admission,
    make_df,
    get_physical_plan,
    procedure,
    rows_of,
)

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
ON_TIME_RECORDS = {
    "admissions": [make_admission()] * 8
    + [make_admission(n_aih=None), make_admission(cnes="unregistered")],
    "production": [procedure(qt_aprov="5"), procedure(qt_aprov="junk")],
}
LATE_RECORDS = {
    "admissions": [make_admission(extract_month=MAY, diag_princ="A09")] * 9,
    "production": [
        procedure(extract_month=APRIL),
        procedure(dt_atend="202505", extract_month=MAY),
    ],
}


def test_lineage_avoids_broadcast_and_shuffles_before_aggregating(spark):
    key_schema = "cnes string, competencia string"
    extract_schema = (
        "source string, extract_uf string, extract_month date, revision long"
    )
    row = ("1", "2025-03", "production", "AM", MARCH, None, None, 2.0)
    aggregates_df = make_df(
        spark,
        f"{key_schema}, {extract_schema}, numbered long, quantity double",
        [row] * 2,
    )
    lineage_df = build_lineage(
        aggregates_df,
        make_df(spark, f"{key_schema}, estacao_amazonica string", [(*row[:2], "")]),
    )
    plan = get_physical_plan(lineage_df)
    assert "Broadcast" not in plan
    assert plan.rindex(") Exchange") < plan.index(") HashAggregate")
    assert rows_of(lineage_df, "total_internacoes", "total_producao_ap") == [(0, 4)]
