"""Check that tallies, the store's largest table, are aggregated without being copied to scratch."""

from dataclasses import replace

import pytest

from floodpulse import labels, storage
from floodpulse.streaming.monitoring import MonitoringStore, build_fact_measures
from floodpulse.workspace import Workspace
from tests.support import (
    make_admission,
    make_single_facility_lookups,
    procedure,
    rows_of,
)


@pytest.fixture
def work(spark, raw_folder) -> Workspace:
    production = [
        procedure(qt_aprov="5"),
        procedure(coduni=None),
        procedure(dt_atend=""),
    ]
    tables = make_single_facility_lookups() | {
        "admissions": [make_admission()],
        "production": production,
    }
    return Workspace(spark, raw_folder(**tables))


@pytest.fixture
def copied_columns(monkeypatch) -> set[str]:
    """Record the column names of every DataFrame the store materializes to scratch storage."""
    columns = set()
    original_materialize = storage.materialize

    def materialize_spy(df, **options):
        columns.update(df.columns)
        return original_materialize(df, **options)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    return columns


def test_incremental_batch_does_not_materialize_tallies(work, tmp_path, copied_columns):
    store = MonitoringStore(work.spark, str(tmp_path / "store"))
    lookups = work.lookups()
    for version in range(2):
        store.add(
            build_fact_measures(*work.open("admissions", "production")),
            lookups,
            version,
        )
    assert rows_of(store.table.read(), "total_internacoes", "total_producao_ap") == [
        (2, 10)
    ]
    assert "quantity" not in copied_columns


def test_lookup_update_does_not_materialize_tallies(work, tmp_path, copied_columns):
    store = MonitoringStore(work.spark, str(tmp_path / "store"))
    lookups = work.lookups()
    store.add(build_fact_measures(*work.open("admissions", "production")), lookups, 0)
    changes_df = store.apply_lookups(replace(lookups, diagnoses=None))
    assert rows_of(changes_df, "side", "diagnostico_predominante") == [
        ("new", labels.UNKNOWN_DIAGNOSIS),
        ("old", "Pneumonia"),
    ]
    assert "quantity" not in copied_columns
