"""Incremental merges read only new and changed files. Tests corrupt the others to verify this."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from floodpulse.jobs import cleaning, ingest, monitoring
from floodpulse.sources.manifest import RawFiles, refresh_manifest
from tests.support import (
    make_admission,
    assert_same_rows,
    numbered,
    make_single_facility_lookups,
    procedure,
    rows_of,
    corrupt_files,
    run_named_sql,
    write_rows,
    write_tables,
)


def records(month: int, *quantities: int, cared_in: int | None = None) -> list[dict]:
    dates = {
        "dt_atend": f"2025{cared_in or month:02d}",
        "extract_month": date(2025, month, 1),
    }
    return [procedure(qt_aprov=str(quantity), **dates) for quantity in quantities]


def test_upsert_reads_only_changed_files_and_matches_rebuild(
    spark, raw_folder, settings, tmp_path
):
    def upsert_and_check(**changes: list[dict] | None) -> list[str]:
        corrupt_files(*source_dir.glob("*"))
        for name, rows in changes.items():
            (
                write_rows(source_dir / name, "production", rows)
                if rows
                else (source_dir / name).unlink()
            )
        rows_by_file.update(changes)
        all_rows = [row for rows in rows_by_file.values() for row in rows or ()]
        rebuild_folder = write_tables(
            tmp_path / "whole", tables | {"production": all_rows}
        )
        merged_rows = monitoring.monitoring_upsert(spark, folder, settings).collect()
        assert_same_rows(
            [row[:-1] for row in merged_rows],
            run_named_sql(rebuild_folder, "build_monitoring"),
        )
        return [row.change for row in sorted(merged_rows)]

    tables = make_single_facility_lookups() | {"admissions": [make_admission()]}
    rows_by_file = {}
    folder = raw_folder(**tables)
    source_dir = tmp_path / "raw" / "production.parquet"
    upsert_and_check(
        january=records(1, 1, 2), february=records(2, 4), more=records(2, 8, cared_in=1)
    )
    corrupt_files(tmp_path / "raw" / "admissions.parquet")
    assert upsert_and_check(february=records(2, 5)) == [
        "untouched",
        "revised",
        "untouched",
    ]
    # A merged extract can be archived without losing its rows, but an extract that still has
    # files is recomputed from their current contents.
    (source_dir / "january").unlink()
    assert upsert_and_check(more=None) == ["revised", "untouched", "untouched"]
    assert upsert_and_check(april=records(4, 3), twin=records(4, 3)) == [
        *["untouched"] * 3,
        "inserted",
    ]


def test_landed_extracts_are_merged_incrementally(
    spark, raw_folder, settings, tmp_path
):
    def ingest_and_upsert(production: list[dict]) -> list[tuple]:
        folder = raw_folder(
            **make_single_facility_lookups(), admissions=[], production=production
        )
        ingest.select_extracts(spark, folder, settings)
        merged_df = monitoring.monitoring_upsert(
            spark, folder, replace(settings, use_landed=True)
        )
        return rows_of(merged_df, "competencia", "total_producao_ap")

    assert ingest_and_upsert(records(1, 7)) == [("2025-01", 7)]
    corrupt_files(*(tmp_path / "out" / "raw" / "extracts").rglob("part-*"))
    assert ingest_and_upsert(records(2, 1, cared_in=1)) == [("2025-01", 8)]


def test_facts_are_rewritten_only_for_changed_months(
    spark, raw_folder, settings, tmp_path
):
    def build_and_check(**changes: list[dict] | None) -> set:
        for name, rows in changes.items():
            (
                write_rows(source_dir / name, "admissions", rows)
                if rows
                else (source_dir / name).unlink()
            )
        rows_by_file.update(changes)
        all_rows = [row for rows in rows_by_file.values() for row in rows or ()]
        rebuild_folder = write_tables(
            tmp_path / "whole", tables | {"admissions": all_rows}
        )
        stored_df = cleaning.build_admissions(
            spark, raw_folder(**tables), incremental_settings
        )
        assert_same_rows(
            stored_df.collect(), run_named_sql(rebuild_folder, "build_admissions")
        )
        return set(stored_df.inputFiles())

    incremental_settings = replace(settings, incremental_facts=True)
    tables = make_single_facility_lookups()
    rows_by_file = {}
    source_dir = tmp_path / "raw" / "admissions.parquet"
    april, may = ({"extract_month": date(2025, month, 1)} for month in (4, 5))
    build_and_check(
        march=[make_admission()],
        april=[make_admission(**april)],
        may=[make_admission(**may)],
    )
    tables["diagnosis_lines"] = numbered(["J18 Pneumonia aguda"])
    baseline_files = build_and_check(undated=[make_admission(extract_month=None)])
    corrupt_files(*source_dir.glob("*"))
    assert build_and_check() == baseline_files
    # April loses its only in-state admission, and May's only file is deleted.
    assert (
        len(
            build_and_check(
                april=[make_admission(munic_res="150000", **april)], may=None
            )
            & baseline_files
        )
        == 2
    )

    folder = raw_folder(production=records(1, 7))
    for _ in range(2):
        assert (
            cleaning.build_production(spark, folder, incremental_settings).count() == 1
        )
        corrupt_files(tmp_path / "raw" / "production.parquet")


def test_manifest_tracks_partitioned_files_with_arbitrary_names(spark, tmp_path):
    def summarize_manifest() -> list[tuple]:
        files = RawFiles.at(spark, "production", str(tmp_path / "in"))
        manifest_df = refresh_manifest(
            files, str(tmp_path / "manifest"), ["extract_uf"]
        )
        return rows_of(manifest_df.groupBy("extract_uf").sum("rows", "digest"))

    def write_file(name: str, *quantities: int):
        file = tmp_path / "in" / name
        write_rows(file, "production", records(1, *quantities))
        pq.write_table(pq.ParquetFile(file).read().drop_columns("extract_uf"), file)
        return file

    first_file = write_file("extract_uf=AM/a [1]+%20{x}", 1, 2)
    second_file = write_file("extract_uf=AM/ç", 3)
    other_files = write_file("extract_uf=PA/whole", 3, 2, 1), write_file(
        "extract_uf=RR/empty"
    )
    am_totals, pa_totals = summarize_manifest()
    assert (am_totals[:2], pa_totals[:2], am_totals[2]) == (
        ("AM", 3),
        ("PA", 3),
        pa_totals[2],
    )
    corrupt_files(first_file, *other_files)
    second_file.unlink()
    assert [row[:2] for row in summarize_manifest()] == [("AM", 2), ("PA", 3)]


def test_manifest_supports_csv_files(spark, tmp_path):
    file = tmp_path / "production.csv"
    file.write_text("PA_CODUNI,PROC_ID,QT_APROV,CMP,extract_uf\n1,2,3,4,AM")
    files = RawFiles.at(spark, "production", str(file))
    manifest_df = refresh_manifest(files, str(tmp_path / "manifest"), ["extract_uf"])
    assert rows_of(manifest_df, "extract_uf", "rows") == [("AM", 1)]
