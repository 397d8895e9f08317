import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from floodpulse.operators import ordering
from tests.support import rows_of


@pytest.fixture(autouse=True)
def many_slices(set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_option("spark.sql.shuffle.partitions", 7)


def test_running_total_across_partitions_matches_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 40) END AS kind",
        "hash(id) AS value",
        "id % 5 AS weight",
    )
    order_by = [desc("value")]
    result_df = ordering.with_running_total(df, ["kind"], order_by, "weight", "so_far")
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*",
        F.sum("weight").over(window.orderBy(*order_by)),
        F.sum("weight").over(window),
    )
    assert rows_of(result_df) == rows_of(expected_df)


@pytest.mark.parametrize(
    ("limit", "kept"), [(3, 3), (1200, 1200), (0, 1500), (None, 1500)]
)
def test_take_first_n_applies_limit_and_adds_row_numbers(spark, limit, kept):
    lines_df = spark.range(1500).selectExpr(
        "string(id) AS text", "2 * (1500 - id) AS line"
    )
    result_df = ordering.take_first_n(lines_df, "line", limit, "number")
    assert result_df.columns == ["text", "line", "number"]
    assert rows_of(result_df, "number", "line") == [
        (n, 2 * n) for n in range(1, kept + 1)
    ]
