"""Jobs return empty tables instead of failing on empty input."""

import pytest

from floodpulse.cli import get_available_jobs
from floodpulse.schemas import RAW_TABLES
from tests.support import write_tables

JOBS = get_available_jobs()


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(RAW_TABLES, []))


@pytest.mark.parametrize(
    "name",
    [
        "alert_details",
        "all_states_monitoring",
        "anomaly_triggered_prompts",
        "build_admissions",
        "dimension_change_refresh",
        "extract_code_tables",
        "few_shot_prompts",
        "iterated_low_outliers",
        "monitoring_as_known",
        "monitoring_upsert",
        "nearest_referral_facility",
        "next_month_outlook",
        "recommendation_themes",
        "results_store_reload",
    ],
)
def test_empty_input_returns_empty_output(
    spark, empty_folder, check_concurrently, name
):
    def check(name: str) -> None:
        assert JOBS[name](spark, empty_folder).isEmpty()

    check_concurrently(check)


def test_seasonal_report_writes_empty_tables(spark, empty_folder):
    report_index = JOBS["seasonal_report"](spark, empty_folder).collect()
    assert sorted(row.row_count for row in report_index) == [0, 0, 0, 0, 0, 0, 1, 25]
