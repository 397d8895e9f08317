import csv
from random import Random

import pytest
from pyspark.sql.types import StructType

from floodpulse.errors import MissingColumnError
from floodpulse.sources.delimited import read_csv_folder, read_typed_csv, write_csv
from tests.support import make_df, rows_of


def test_special_characters_round_trip_and_parse_with_stdlib_csv(spark, tmp_path):
    rng = Random(11)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "🌊",
        "x",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [(text, n, rng.uniform(-1e9, 1e9) / 7, text) for n, text in enumerate(texts)]
    df = make_df(spark, "first string, n int, amount double, last string", rows)
    write_csv(df, str(tmp_path))

    assert rows_of(read_typed_csv(spark, str(tmp_path), df.schema)) == sorted(rows)
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert all(
                row["last"] == texts[int(row["n"])] for row in csv.DictReader(file)
            )


def test_empty_table_round_trips(spark, tmp_path):
    df = make_df(spark, "name string, n int", [])
    write_csv(df, str(tmp_path))
    assert rows_of(read_typed_csv(spark, str(tmp_path), df.schema)) == []


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_spreadsheet_export_by_column_name(spark, tmp_path, ending):
    lines = [
        "FLAG,EXTRA,CNES,TOTAL,NAME",
        "1.0,2.5,0000123,3.0,N/A",
        "0,,7,NaN, N/A",
        "",
    ]
    (tmp_path / "export.csv").write_bytes(ending.join(lines).encode())
    schema = StructType.fromDDL("cnes string, name string, total long, flag boolean")
    assert rows_of(read_typed_csv(spark, str(tmp_path), schema)) == [
        ("0000123", None, 3, True, 2.5),
        ("7", " N/A", None, False, None),
    ]
    with pytest.raises(MissingColumnError, match="season"):
        read_typed_csv(spark, str(tmp_path), schema.add("season", "string"))


def test_headers_are_skipped_when_split_size_changes(spark, tmp_path, set_option):
    for file_index in range(6):
        (tmp_path / f"{file_index}.csv").write_text("NAME\n" + "value\n" * 1000)
    set_option("spark.sql.files.maxPartitionBytes", 2048)
    files_df = read_csv_folder(spark, str(tmp_path))
    set_option("spark.sql.files.maxPartitionBytes", "128m")
    assert rows_of(files_df.selectExpr("explode(lines)")) == [("value",)] * 6000
