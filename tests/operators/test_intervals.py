from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floodpulse.operators.intervals import join_point_in_time, build_validity_intervals
from tests.support import make_df, rows_of

DAYS = [date(2025, month, 1) for month in (1, 2, 4, 5, 6)]


def test_point_in_time_join_reconstructs_every_snapshot(spark):
    absent_marker = "-"
    series = {
        "steady": [None] * 5,
        "back": "aabaa",
        "gap": "a-a--",
        "late": [*"---a", None],
    }
    rows = [
        (key, day, value)
        for key, values in series.items()
        for day, value in zip(DAYS, values)
        if value != absent_marker
    ]
    non_snapshot_row = ("steady", date(2025, 3, 1), "of no snapshot")
    snapshots_df = make_df(
        spark, "key string, day date, value string", [*rows, non_snapshot_row]
    )
    versions_df = build_validity_intervals(snapshots_df, "key", "day", DAYS[::-1])
    assert dict(rows_of(versions_df.groupBy("key").agg(F.max("version_no")))) == {
        "steady": 1,
        "back": 3,
        "gap": 2,
        "late": 2,
    }
    query_df = make_df(
        spark, "key string, day date", [(key, day) for key in series for day in DAYS]
    )
    matched_df = join_point_in_time(query_df, versions_df, "key", col("day")).dropna(
        subset="valid_from"
    )
    assert rows_of(matched_df, "key", "day", "value") == sorted(rows)
