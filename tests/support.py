"""Helpers for building small inputs, and for comparing results with expected rows or DuckDB."""

from __future__ import annotations

import gzip
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodpulse.jobs.sql import statement
from floodpulse.schemas import RAW_TABLES
from floodpulse.settings import PRIMARY_CARE_MARKERS

# All Unicode White_Space characters: those matching str.isspace(), minus four separator controls.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)

START = datetime(2026, 1, 5, tzinfo=UTC)


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a raw table to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLES[table_name].schema)), path
    )


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write raw tables to a directory and return its path."""
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def corrupt_files(*files: Path) -> None:
    """Overwrite files with invalid bytes so that reads fail, preserving their size and mtime."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(b"?" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame, including each operator's columns."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_cases(
    spark: SparkSession, expression: Column, schema_ddl: str, cases: list[tuple]
) -> None:
    """Assert that an expression returns the expected value for each ``(*inputs, expected)`` case."""
    input_df = make_df(spark, schema_ddl, [case[:-1] for case in cases])
    assert [tuple(row) for row in input_df.select("*", expression).collect()] == cases


def make_admission(**overrides) -> dict:
    """Return a valid raw admission record with optional field overrides."""
    return {
        "n_aih": "1",
        "cnes": "0000001",
        "munic_res": "130260",
        "diag_princ": "J18",
        "dt_inter": "20250310",
        "dt_saida": "20250312",
        "extract_uf": "AM",
        "extract_month": date(2025, 3, 1),
    } | overrides


def procedure(**overrides) -> dict:
    """Return a valid raw outpatient record with optional field overrides."""
    return {
        "coduni": "0000001",
        "ufmun": "130260",
        "dt_atend": "202503",
        "proc_id": PRIMARY_CARE_MARKERS[0],
        "qt_aprov": "1",
        "extract_uf": "AM",
        "extract_month": date(2025, 3, 1),
    } | overrides


def make_single_facility_lookups() -> dict[str, list[dict]]:
    """Return lookup tables containing one synthetic ten-bed facility and a few reference codes."""
    diagnoses = ["J18 Pneumonia", "J45 Asma", "A09 Diarreia", "A010Tifo", "B509Malária"]
    procedures = [
        PRIMARY_CARE_MARKERS[0] + "PRE-NATAL",
        PRIMARY_CARE_MARKERS[1] + "PRESSÃO",
    ]
    return {
        "facility_registry": [{"cnes": "1", "codufmun": "130260", "tp_unid": "05"}],
        "facility_names": [{"cnes": "1", "fantasia": "Unidade Um"}],
        "beds": [{"cnes": "1", "qt_exist": "10", "qt_sus": "10"}],
        "municipalities": [{"co_municip": "130260", "ds_nome": "Capital"}],
        "diagnosis_lines": numbered(diagnoses),
        "procedure_lines": numbered(procedures),
    }


def numbered(lines: list[str]) -> list[dict]:
    """Convert text lines to records with 1-based line numbers."""
    return [
        {"line_no": line_no, "raw_line": line} for line_no, line in enumerate(lines, 1)
    ]


def make_prompt_line(
    line_no: int, prompt_id: str | None, prompt: str = "?", minute: float = 0
) -> dict:
    """Return a synthetic prompt line queued ``minute`` minutes after ``START``."""
    raw_line = json.dumps({"id": prompt_id, "prompt": prompt})
    queued_at = START + timedelta(minutes=minute)
    return {"line_no": line_no, "raw_line": raw_line, "queued_at": queued_at}


def make_stored_reply(
    reply_id: int,
    prompt_id: str | None,
    reply: str | None = "{}",
    minute: float = 0,
    **meta,
) -> dict:
    """Return a synthetic model reply timestamped ``minute`` minutes after ``START``."""
    return {
        "reply_id": reply_id,
        "prompt_id": prompt_id,
        "meta": meta,
        "reply": reply,
        "replied_at": START + timedelta(minutes=minute),
    }


def read_json_lines(directory: str) -> list[dict]:
    """Read records from a directory of JSON Lines part files, in filename order."""
    files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_gzipped_json_lines(directory: str) -> list[dict]:
    """Read records like :func:`read_json_lines`, but from gzip-compressed part files."""
    contents = [
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(directory).glob("part-*"))
    ]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def run_sql(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a directory."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            if Path(directory, f"{name}.parquet").exists():
                connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_named_sql(directory: str, statement_name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return run_sql(directory, statement(statement_name)).to_pylist()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_nulls_first_key)


def assert_matches_sql(result_df: DataFrame, directory: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(directory, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, with a tolerance for doubles."""
    actual, expected = (
        sorted(map(_plain, rows), key=_doubles_last_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _plain(value):
    if isinstance(value, dict):
        return _plain(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _nulls_first_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return True, tuple(map(_nulls_first_key, value))
    return value is not None, value


def _doubles_last_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_first_key(non_float_values), _nulls_first_key(row)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
