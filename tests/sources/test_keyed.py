from pathlib import PurePath

from floodpulse.sources.keyed import KeyedTable
from tests.support import make_df, get_physical_plan, rows_of

SCHEMA = "id string, value int"


def test_lookup_scans_one_bucket_and_replace_writes_only_changes(spark, tmp_path):
    rows = [(f"chave é {n}", n) for n in range(100)] + [("", -1)]
    KeyedTable(spark, str(tmp_path), "id", buckets=8).replace(
        make_df(spark, SCHEMA, rows)
    )
    table = KeyedTable(spark, str(tmp_path), "id", buckets=3)
    assert len(table.read().inputFiles()) == 8

    updated_rows = [(rows[0][0], None), *rows[2:]]
    table.replace(make_df(spark, SCHEMA, updated_rows))
    assert spark.read.parquet(str(tmp_path / "0000000001")).count() == 2
    assert rows_of(table.read()) == sorted(updated_rows)
    for key, expected in (
        (rows[0][0], updated_rows[:1]),
        (rows[1][0], []),
        ("", [("", -1)]),
        ("?", []),
    ):
        result_df = table.find(key)
        assert rows_of(result_df) == expected
        assert len({PurePath(file).parent.name for file in result_df.inputFiles()}) == 1
    assert rows_of(table.matching(make_df(spark, SCHEMA, rows[:3]))) == updated_rows[:2]


def test_lookup_prunes_unselected_text_column(spark, tmp_path):
    schema = "id string, level int, long_text string"
    table = KeyedTable(spark, str(tmp_path), "id", buckets=2)
    table.upsert(make_df(spark, schema, [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")]))
    assert "Exchange" not in get_physical_plan(table.read())

    keys_df = make_df(spark, "id string", [("a",), ("b",), ("c",)])
    table.upsert(
        make_df(spark, schema, [("a", 0, "w")]), removed=keys_df.where("id < 'c'")
    )
    for df in (table.read(), table.matching(keys_df)):
        levels_df = df.select("id", "level")
        assert "long_text#" not in get_physical_plan(levels_df)
        assert rows_of(levels_df) == [("a", 0), ("c", 3)]
