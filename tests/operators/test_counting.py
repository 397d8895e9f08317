from floodpulse.operators import counting
from tests.support import make_df, rows_of


def test_dedupe_keeps_the_first_or_last_row_even_with_a_null_value(spark):
    lines_df = make_df(
        spark,
        "name string, code string, line int",
        [("b", "x", 2), (None, "x", 3), ("a", "x", 1)],
    )
    assert rows_of(counting.dedupe_by_key(lines_df, ["code"], ["line"])) == [
        ("a", "x", 1)
    ]
    assert rows_of(counting.dedupe_by_key(lines_df, ["code"], ["line"], "last")) == [
        (None, "x", 3)
    ]


def test_top_values_break_ties_by_code_point_and_skip_nulls(spark):
    values = ["é", "z", "Z", "b", "b", None, None, None]
    df = make_df(spark, "one string, two string", [(value, value) for value in values])
    top_df = counting.top_values(df, {"one": 3, "two": 1})
    assert rows_of(top_df, "column_name", "place", "label", "count") == [
        ("one", 1, "b", 2),
        ("one", 2, "Z", 1),
        ("one", 3, "z", 1),
        ("two", 1, "b", 2),
    ]


def test_summary_has_a_total_row_even_for_an_empty_table(spark):
    schema = "kind string, days int"
    stays_df = make_df(spark, schema, [("a", 1), ("a", 2), ("b", 6)])
    summary_df = counting.summarize_table(stays_df, "kind", "days", "ALL")
    assert rows_of(summary_df) == [("ALL", 3, 3.0), ("a", 2, 1.5), ("b", 1, 6.0)]
    empty_summary_df = counting.summarize_table(
        make_df(spark, schema, []), "kind", "days", "ALL"
    )
    assert rows_of(empty_summary_df) == [("ALL", 0, None)]


def test_null_profile_counts_placeholders_but_not_zeros(spark):
    schema = "name string, amount int"
    df = make_df(spark, schema, [("N/A", 0), ("", None), (None, 1), ("x", 0)])
    assert rows_of(counting.null_profile(df)) == [
        ("amount", 1, 4, 0.25),
        ("name", 3, 4, 0.75),
    ]
    empty_profile_df = counting.null_profile(make_df(spark, schema, []))
    assert rows_of(empty_profile_df) == [("amount", 0, 0, None), ("name", 0, 0, None)]
