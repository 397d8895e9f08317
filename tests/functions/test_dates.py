from datetime import date

from pyspark.sql.functions import array, col

from floodpulse.functions import dates
from tests.support import assert_cases


def test_parse_date_accepts_only_valid_yyyymmdd(spark):
    valid = [date(2025, 2, 28), date(2024, 2, 29), date(1678, 1, 1), date(2261, 12, 31)]
    invalid = [
        "20250229",
        "20251301",
        "16771231",
        "22620101",
        "2025-02-28",
        "20250228 ",
        "",
        None,
    ]
    cases = [(f"{day:%Y%m%d}", day) for day in valid] + [(raw, None) for raw in invalid]
    assert_cases(spark, dates.parse_date("raw"), "raw string", cases)


def test_month_of_period_parses_yyyymm_prefix(spark):
    valid_cases = [
        ("202503", "2025-03"),
        ("\xa020250399", "2025-03"),
        ("226112x", "2261-12"),
    ]
    invalid = ["202513", "202500", "2025xx", "20253", "167712", "226201", "", None]
    cases = valid_cases + [(raw, None) for raw in invalid]
    assert_cases(spark, dates.month_of_period("raw"), "raw string", cases)


def test_month_index_handles_year_rollover(spark):
    next_month = dates.month_from_index(dates.month_index("month") + 1)
    assert_cases(
        spark,
        next_month,
        "month string",
        [("2024-12", "2025-01"), ("2025-09", "2025-10")],
    )


def test_month_band_spans_fifteen_days_before_and_after_month_start(spark):
    band = array(*dates.month_band_columns("month").values())
    expected = [date(2025, 3, 1), date(2025, 2, 14), date(2025, 3, 16)]
    assert_cases(spark, band, "month string", [("2025-03", expected)])


def test_month_label_requires_strict_year_month_format(spark):
    invalid = ["2025-13", "2025-00", "2025-2", "2025-02\n", "N/A", None]
    cases = [("2025-02", "Fev / 2025"), ("0001-12", "Dez / 0001")] + [
        (raw, None) for raw in invalid
    ]
    assert_cases(spark, dates.month_label("month"), "month string", cases)


def test_count_months_matches_brute_force(spark):
    calendar_months = (1, 7, 8, 12)
    cases = [
        (
            first,
            last,
            sum(index % 12 + 1 in calendar_months for index in range(first, last + 1)),
        )
        for first in range(24_300, 24_313)
        for last in range(first, first + 30)
    ]
    count = dates.count_months(col("first"), col("last"), calendar_months)
    assert_cases(spark, count, "first int, last int", cases)


def test_week_starts_on_monday(spark):
    monday = date(2024, 12, 30)
    cases = [(monday, monday), (date(2025, 1, 5), monday)]
    assert_cases(spark, dates.week_start("day"), "day date", cases)
