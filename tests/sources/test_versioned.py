import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from floodpulse.errors import MissingInputError
from floodpulse.operators.joins import (
    BROADCAST_LIMIT_OPTION,
    fits_broadcast,
    estimate_size_bytes,
)
from floodpulse.sources.versioned import AppendTable, GroupedTable, UpsertTable
from floodpulse.storage import materialize
from tests.support import make_df, get_physical_plan, rows_of


def entries(spark, **values):
    return make_df(spark, "key string, value int", list(values.items()))


def test_commits_upsert_by_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    with pytest.raises(MissingInputError):
        table.read()
    table.commit(entries(spark, a=9, b=2), table.next_version())
    table.commit(entries(spark, a=1, c=3), table.next_version())
    assert rows_of(UpsertTable(spark, str(tmp_path), ["key"]).read_with_changes()) == [
        ("a", 1, "revised"),
        ("b", 2, "untouched"),
        ("c", 3, "inserted"),
    ]


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(entries(spark, a=1), 0)
    failing_df = spark.range(1).select(
        lit("b").alias("key"), raise_error("stop").cast("int")
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        table.commit(failing_df.toDF("key", "value"), 1)
    assert (rows_of(table.read()), table.next_version()) == ([("a", 1)], 1)

    for _ in range(2):
        table.commit(entries(spark, b=2), 1)
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_preserves_rows_and_limits_directories_scanned(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_every=2)
    for version in range(5):
        committed_df = table.commit(
            entries(spark, latest=version, **{f"k{version}": 0}), version
        )
        assert rows_of(committed_df) == [(f"k{version}", 0), ("latest", version)]
    assert rows_of(table.read_with_changes()) == [
        *((f"k{version}", 0, "untouched") for version in range(4)),
        ("k4", 0, "inserted"),
        ("latest", 4, "revised"),
    ]
    assert all("m0000000004" in file for file in table.log().inputFiles())


def test_upsert_reads_and_compacts_only_affected_partition(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], partition="key", merge_every=1)
    table.commit(entries(spark, a=1, b=2), 0)
    # Corrupt the other partition's files to verify that they are never read.
    for file in tmp_path.glob("*/*=b/*.parquet"):
        file.write_bytes(b"unreadable")
    committed_df = table.commit(entries(spark, a=3), 1)
    assert rows_of(table.matching(committed_df.select("key"), 1)) == [("a", 3, 1)]
    assert rows_of(table.with_change(committed_df, 1)) == [("a", 3, "revised")]


def test_removed_keys_are_deleted_unless_upserted_in_same_version(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], partition="key", merge_every=1)
    table.commit(entries(spark), 0)
    assert rows_of(table.read()) == []
    table.commit(entries(spark, a=1, b=2, c=3), 1)
    table.commit(entries(spark, a=4), 2, removed=entries(spark, a=0, b=0))
    assert rows_of(table.read()) == [("a", 4), ("c", 3)]
    assert rows_of(table.read(through=1)) == [("a", 1), ("b", 2), ("c", 3)]


def test_many_keys_in_a_small_file_are_not_broadcast(spark, tmp_path, set_option):
    pairs_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id div 200 AS unit", "id % 200 AS month"
    )
    keys_df = materialize(pairs_df)
    set_option(BROADCAST_LIMIT_OPTION, 2 * estimate_size_bytes(keys_df))
    table = UpsertTable(spark, str(tmp_path), keys_df.columns)
    table.commit(make_df(spark, "unit long, month long", [(1, 2), (1, 200)]), 0)
    matched_df = table.matching(keys_df, 0)
    assert not fits_broadcast(keys_df)
    assert "Broadcast" not in get_physical_plan(matched_df)
    assert rows_of(matched_df) == [(1, 2, 0)]


@pytest.mark.parametrize("merge_every", [2, 32])
def test_grouped_table_replaces_entire_groups_and_reads_without_sorting(
    spark, tmp_path, merge_every
):
    table = GroupedTable(spark, str(tmp_path), ["key"], "key", merge_every)
    table.commit(entries(spark, a=1, b=2, c=3).union(entries(spark, a=2)), 0)
    table.commit(entries(spark, a=4, c=2), 1, removed=entries(spark, a=0, b=0))
    table.commit(entries(spark, b=5), 2)
    assert "Sort" not in get_physical_plan(table.read())
    assert rows_of(table.read()) == [("a", 4), ("b", 5), ("c", 2), ("c", 3)]
    assert rows_of(table.read(through=0)) == [("a", 1), ("a", 2), ("b", 2), ("c", 3)]
    assert rows_of(table.matching(entries(spark, a=2, b=2, c=2), 2)) == [("c", 2, 1)]
