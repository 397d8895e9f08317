from dataclasses import replace
from pathlib import Path

import pytest

from floodpulse.errors import InputError, MissingInputError
from floodpulse.jobs import cleaning, ingest
from floodpulse.settings import ExtractSelection
from floodpulse.sources.extracts import read_extracts
from tests.support import make_single_facility_lookups, rows_of


def test_dimension_uses_latest_complete_snapshot(spark, raw_folder, settings):
    def refresh(**overrides) -> list[tuple]:
        dimension_df = cleaning.registry_snapshot_refresh(
            spark, raw_dir, replace(settings, **overrides)
        )
        return rows_of(dimension_df, "snapshot", "cnes", "qt_sus")

    tables = make_single_facility_lookups()
    tables["facility_registry"].append({"cnes": "9", "codufmun": " 150140"})
    raw_dir = raw_folder(**tables)
    with pytest.raises(
        MissingInputError, match="no complete registry snapshot of state 13"
    ):
        refresh()
    ingest.land_registry(spark, raw_dir, settings, "2025-09")
    # Corrupt the other state's partition to verify that its files are never read.
    for file in Path(settings.output_dir).glob(
        "raw/extracts/*/landed_state=15/*/*/*.parquet"
    ):
        file.write_bytes(b"unreadable")

    raw_folder(facility_registry=[{"cnes": "2", "codufmun": "130260"}])
    complete_snapshots_df = ingest.land_registry(
        spark, raw_dir, settings, "2025-10", ["ST"]
    )
    assert rows_of(complete_snapshots_df) == [("2025-09",)]
    assert refresh() == [("2025-09", "0000001", 10)]
    ingest.land_registry(spark, raw_dir, settings, "2025-10", ["LT"])
    assert refresh() == [("2025-10", "0000002", 0)]
    assert refresh(registry_snapshot="2025-09") == [("2025-09", "0000001", 10)]


def test_error_names_unknown_group_or_invalid_month(spark, raw_folder, settings):
    raw_dir = raw_folder(**make_single_facility_lookups())
    with pytest.raises(InputError, match="unknown extract groups: EQ"):
        ingest.land_registry(spark, raw_dir, settings, "2025-09", ["ST", "EQ"])
    with pytest.raises(InputError, match="2025-13"):
        ingest.land_registry(spark, raw_dir, settings, "2025-13")
    with pytest.raises(InputError, match="unknown extract groups: PA"):
        read_extracts(spark, raw_dir, ExtractSelection(groups=("RD", "PA")))
