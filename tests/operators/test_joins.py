from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from floodpulse.operators import joins
from tests.support import make_df, rows_of


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third of the rows duplicate one hot key and a third have null keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 500)
    return spark.range(0, 24_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(col("id").alias("key"), (-col("id")).alias("value"))


def test_small_lookup_is_broadcast(facts, lookup):
    plan = get_final_plan(joins.attach(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lookup_with_overestimated_size_is_measured_and_broadcast(spark, facts):
    totals_df = spark.range(3_000_000).groupBy((col("id") % 10).alias("key")).count()
    assert not joins.fits_broadcast(totals_df)
    assert "hashpartitioning" not in get_final_plan(
        joins.attach(facts, totals_df, ["key"])
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_on_large_lookup_matches_plain_join(facts, lookup, how):
    salted_df = joins.attach(facts, lookup, ["key"], how)
    assert "_salt" in get_final_plan(salted_df)
    assert rows_of(salted_df) == rows_of(facts.join(lookup, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_distributes_duplicate_hot_key_rows(facts, lookup, set_option):
    set_option("spark.sql.adaptive.enabled", False)
    set_option("spark.sql.shuffle.partitions", 24)
    joined_df = joins.attach(facts, lookup, ["key"])
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 24_000 / 6


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_distributes_hot_key_from_single_input_partition(
    spark, lookup, set_option
):
    set_option("spark.sql.adaptive.enabled", False)
    set_option("spark.sql.shuffle.partitions", 24)
    facts_df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "7L AS key", "id", "map(id, id) AS m"
    )
    partition_sizes_df = (
        joins.attach(facts_df, lookup, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 9000 / 6


def test_forward_asof_join_matches_brute_force(spark):
    rng = Random(5)

    def make_random_rows(count: int) -> list[tuple]:
        keys = rng.choices(["hot", "hot", "a", "b", None], k=count)
        times = [rng.randrange(-20, 70) for _ in keys]
        return list(zip(range(count), keys, times))

    requests = [*make_random_rows(300), (300, "alone", 0)]
    events = make_random_rows(120)
    joined_df = joins.join_asof_forward(
        make_df(spark, "request long, key string, at long", requests),
        make_df(spark, "event long, key string, at long", events),
        key="key",
        time="at",
        event_id="event",
        slice_width=3,
    )

    def find_next_event(key, time):
        candidates = [
            (event_time, event)
            for event, event_key, event_time in events
            if key and event_key == key and event_time >= time
        ]
        return min(candidates)[1] if candidates else None

    expected = [
        (request, find_next_event(key, time)) for request, key, time in requests
    ]
    assert rows_of(joined_df, "request", "next_event.event") == expected
