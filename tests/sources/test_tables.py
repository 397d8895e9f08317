"""Tests for reading raw tables from their source file formats."""

import pytest

from floodpulse.errors import MissingInputError
from floodpulse.jobs import ingest, monitoring, scoring
from floodpulse.sources.tables import read_table
from tests.awkward_tables import make_zip_archive
from tests.support import make_df, rows_of


def test_builds_monitoring_from_csv_and_fixed_width_files(spark, tmp_path):
    utf8_files = {
        "facility_registry.csv": "CNES,CODUFMUN,TP_UNID,TPGESTAO,COD_CEP\n123,130260,73,M,069\n",
        "facility_names.csv": 'CNES,FANTASIA\n0000123,"Barco ""Açaí"",\nNorte"\n',
        "beds.csv": "CNES,QT_EXIST,QT_SUS\n123,1,0\n",
        "admissions.csv": (
            "N_AIH,CNES,MUNIC_RES,DIAG_PRINC,DT_INTER,DT_SAIDA,IDADE\n"
            "1,0000123,130260,a00,20250730,20250802,41\n"
        ),
        "production.csv": "PA_QT_APROV,PA_CODUNI,PA_PROC_ID,PA_CMP\r\n12,123,0301100039,202507\r\n",
    }
    latin1_files = {
        "municipalities.csv": "DS_NOME;CO_MUNICIP\r\nSão João;130260\r\n",
        "diagnosis_lines.txt": "A00 Cólera\r\nA00 Segunda\r\n",
        "procedure_lines.txt": "0301100039PRIMEIRO\r\n0301100039PRESSÃO\r\n",
    }
    for encoding, files in (("utf-8", utf8_files), ("latin-1", latin1_files)):
        for name, text in files.items():
            (tmp_path / name).write_bytes(text.encode(encoding))

    (row,) = monitoring.build_monitoring(spark, str(tmp_path)).collect()
    assert tuple(row) == (
        "2025-07",
        "Vazante",
        "São João",
        'Barco "Açaí",\nNorte',
        1,
        "Cólera",
        "ALERT: Case(s) of Cólera",
        1,
        "Cólera",
        12.0,
        "PRESSÃO",
        "High",
        True,
        1.0,
        "0000123",
        3.0,
        "130260",
        "73",
        "M",
        "069",
        None,
        None,
        1.0,
        0.0,
        1.0,
    )


def test_reads_prompts_from_jsonl_file(spark, tmp_path):
    # Synthetic prompt lines.
    text = '{"id": "a", "prompt": "Olá"}\n\n{"id": "b"}\n'
    (tmp_path / "prompt_lines.jsonl").write_text(text, encoding="utf-8")
    assert rows_of(
        scoring.read_prompts(spark, str(tmp_path)), "line_no", "status", "prompt"
    ) == [
        (1, "runnable", "Olá"),
        (2, "malformed", None),
        (3, "empty", None),
    ]


def test_reads_archives_from_partitioned_directory(spark, tmp_path):
    release_dir = (
        tmp_path / "lookup_archives" / "archive_kind=codes" / "release_month=2025-10-01"
    )
    release_dir.mkdir(parents=True)
    (release_dir / "codes.ZIP").write_bytes(
        make_zip_archive({"x/TB_CID.TXT": "A00 Cólera"})
    )
    history_df = ingest.code_name_history(spark, str(tmp_path))
    assert rows_of(history_df.selectExpr("description", "string(last_release)")) == [
        ("Cólera", "2025-10-01")
    ]


def test_parquet_extracts_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    old_schema = "coduni string, proc_id string, qt_aprov string, cmp string"
    new_schema = (
        "PA_DT_ATEND string, PA_CODUNI string, PA_PROC_ID string, PA_QT_APROV string"
    )
    for schema in (old_schema, new_schema):
        df = make_df(spark, schema, [("a", "b", "c", "d")])
        df.write.mode("append").parquet(str(tmp_path / "production.parquet"))
    production_df = read_table(spark, str(tmp_path), "production")
    assert rows_of(production_df, "coduni", "dt_atend", "cmp") == [
        ("a", None, "d"),
        ("b", "a", None),
    ]


def test_missing_table_error_lists_searched_paths(spark, tmp_path):
    with pytest.raises(MissingInputError, match=r"beds\.parquet or .*beds\.csv"):
        read_table(spark, str(tmp_path), "beds")
