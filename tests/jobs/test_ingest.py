from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from floodpulse.jobs import ingest
from floodpulse.schemas import PRODUCTION_FIELDS
from floodpulse.settings import ExtractSelection
from floodpulse.sources.extracts import read_extracts
from tests.awkward_tables import make_csv_texts
from tests.brute_force import (
    parse_csv_text,
    field,
    read_archive_member,
    split_text_lines,
)
from tests.support import (
    WHITE_SPACE,
    make_admission,
    assert_same_rows,
    make_single_facility_lookups,
    procedure,
    rows_of,
)

FIELD_NAMES = [name.upper() for name in PRODUCTION_FIELDS]


def read_raw_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def iter_production_files(folder: str):
    for file in read_raw_rows(folder, "production_files"):
        header, records = parse_csv_text(file["file_text"])
        header = [name.removeprefix("PA_") for name in header]
        required = [
            "CODUNI",
            "PROC_ID",
            "QT_APROV",
            "CMP" if "CMP" in header else "DT_ATEND",
        ]
        yield file["file_id"], header, records, [
            name for name in required if name not in header
        ]


def iter_code_files(folder: str):
    for archive in read_raw_rows(folder, "lookup_archives"):
        for target in ("tb_cid.txt", "tb_procedimento.txt"):
            member = read_archive_member(
                archive["zip_bytes"], target, match_suffix=True
            )
            if member and archive["archive_kind"] == "codes":
                yield archive, target, member[0], split_text_lines(member[1])


def test_union_of_production_files(tables):
    expected = [
        (file_id, *(field(header, record, name) for name in FIELD_NAMES))
        for file_id, header, records, missing in iter_production_files(tables.folder)
        if not missing
        for record in records
    ]
    assert_same_rows(tables.run(ingest.union_production_files).collect(), expected)


def test_production_file_check(tables):
    expected = [
        (
            file_id,
            not missing,
            missing,
            [name for name in header if name not in FIELD_NAMES],
            len(records),
            sum(len(record) != len(header) for record in records),
        )
        for file_id, header, records, missing in iter_production_files(tables.folder)
    ]
    assert_same_rows(tables.run(ingest.production_file_check).collect(), expected)


def test_split_csv_files_match_table_input(spark, awkward_folder, tmp_path, set_option):
    (tmp_path / "production_files").mkdir()
    for index, text in enumerate(make_csv_texts()):
        (tmp_path / "production_files" / f"lote {index}.csv").write_bytes(text.encode())
    jobs = (ingest.union_production_files, ingest.production_file_check)
    expected = [rows_of(job(spark, awkward_folder).drop("file_id")) for job in jobs]
    set_option("spark.sql.files.maxPartitionBytes", 40)
    assert [
        rows_of(job(spark, str(tmp_path)).drop("file_id")) for job in jobs
    ] == expected


def test_code_tables_are_extracted_line_by_line(tables):
    expected = [
        (archive["archive_id"], target, member, *numbered_line)
        for archive, target, member, lines in iter_code_files(tables.folder)
        for numbered_line in enumerate(lines, 1)
    ]
    assert_same_rows(tables.run(ingest.extract_code_tables).collect(), expected)


def test_code_name_history(tables):
    history, latest = defaultdict(list), {}
    for archive, target, _, lines in iter_code_files(tables.folder):
        if target == "tb_cid.txt":
            entries = {
                line[:4].strip(WHITE_SPACE).upper(): line[4:104]
                for line in reversed(lines)
            }
        else:
            entries = {line[:10].strip(WHITE_SPACE): line[10:260] for line in lines}
        release = (archive["release_month"], archive["archive_id"])
        for code, description in entries.items():
            if code and description.strip(WHITE_SPACE):
                history[target, code, description.strip(WHITE_SPACE)].append(release)
                latest[target, code] = max(latest.get((target, code), release), release)
    expected = [
        (
            *key,
            len(releases),
            min(releases)[0],
            max(releases)[0],
            max(releases) == latest[key[:2]],
        )
        for key, releases in history.items()
    ]
    assert_same_rows(tables.run(ingest.code_name_history).collect(), expected)


def test_municipalities_from_archives(tables):
    expected = []
    for archive in read_raw_rows(tables.folder, "lookup_archives"):
        member = read_archive_member(
            archive["zip_bytes"], "tb_municip.csv", match_suffix=False
        )
        if member and archive["archive_kind"] == "territory":
            header, records = parse_csv_text(member[1], ";")
            for record in records:
                values = [
                    field(header, record, name) for name in ("CO_MUNICIP", "DS_NOME")
                ]
                if all(values):
                    code, name = (text.strip(WHITE_SPACE) for text in values)
                    expected.append((archive["archive_id"], code, name, code[:2]))
    assert_same_rows(
        tables.run(ingest.municipalities_from_archives).collect(), expected
    )


def test_invalid_source_files_are_quarantined(spark, awkward_folder, settings):
    def run_and_read_quarantine(job, name: str, *columns: str) -> list[tuple]:
        job(spark, awkward_folder, settings)
        return rows_of(
            spark.read.parquet(f"{settings.output_dir}/set_aside/{name}"), *columns
        )

    procedures = ["tb_procedimento.txt"]
    assert run_and_read_quarantine(ingest.extract_code_tables, "code_archives") == [
        (2, True, [], True),
        (3, True, [], True),
        (4, False, ["tb_cid.txt", *procedures], True),
        (5, False, procedures, False),
        (6, False, procedures, False),
        (7, False, procedures, False),
    ]
    assert run_and_read_quarantine(
        ingest.municipalities_from_archives, "territory_archives"
    ) == [
        (10, "unreadable", None),
        (11, "missing", None),
        (12, "found", ["DS_NOME"]),
    ]
    rejected = run_and_read_quarantine(
        ingest.union_production_files, "production_files", "file_id"
    )
    assert rejected == [(5,), (7,), (8,)]


def test_reads_only_selected_extracts_and_redelivery_overwrites_its_partition(
    spark, raw_folder, settings
):
    april = {"extract_month": date(2025, 4, 1)}
    last_year = {"extract_month": date(2024, 3, 1)}
    folder = raw_folder(
        admissions=[
            make_admission(cnes=" 1"),
            make_admission(**april),
            make_admission(extract_uf="PA"),
        ],
        production=[procedure(coduni=""), procedure(**last_year)],
    )
    ingest.select_extracts(spark, folder, settings)
    raw_folder(admissions=[make_admission(**april)] * 2, production=[])
    assert rows_of(ingest.select_extracts(spark, folder, settings)) == [
        ("BI", 3, 1, 1),
        ("RD", 3, 1, 1),
        ("RD", 4, 2, 1),
    ]

    landing_dir = f"{settings.output_dir}/raw/extracts"
    march_df = read_extracts(spark, landing_dir, ExtractSelection(months=(3,)))
    assert rows_of(march_df, "extract_group", "cnes", "coduni") == [
        ("BI", None, ""),
        ("RD", " 1", None),
    ]
    assert all(
        "=AM/landed_year=2025/landed_month=3/" in file for file in march_df.inputFiles()
    )
    assert read_extracts(
        spark, landing_dir, replace(settings.extracts, states=("RR",))
    ).isEmpty()


def test_registry_cache_is_reused_unless_incomplete(
    spark, raw_folder, settings, tmp_path
):
    def load_registry(folder: str) -> list[tuple]:
        return rows_of(
            ingest.cache_registry(spark, folder, settings), "reused", "row_count"
        )

    folder = raw_folder(**make_single_facility_lookups())
    assert load_registry(folder) == [(False, 1), (False, 1)]
    assert load_registry(str(tmp_path / "no source here")) == [(True, 1), (True, 1)]

    Path(settings.output_dir, "raw", "beds", "_SUCCESS").unlink()
    raw_folder(facility_registry=[{"cnes": "1"}, {"cnes": "2"}])
    assert load_registry(folder) == [(False, 1), (False, 2)]
