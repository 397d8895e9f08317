"""Every job with a reference SQL query matches that query's schema and rows."""

from functools import partial
from importlib import resources

import pytest

from floodpulse.cli import get_available_jobs
from floodpulse.jobs import sql
from floodpulse.jobs.refresh import STAGES
from tests.support import assert_matches_sql, data_dir

JOBS = get_available_jobs()
JOBS_WITH_SQL = [
    name for name in JOBS if resources.files(sql).joinpath(f"{name}.sql").is_file()
]

# A stage overwrites a stored table that other jobs read, so it cannot run concurrently with them.
BUILD_JOBS = [stage.name for stage in STAGES if stage.name in JOBS_WITH_SQL]
# These merge into the ``monitoring_upsert`` store, which does not support concurrent writers.
PROVENANCE_JOBS = ["monitoring_lineage", "monitoring_revisions"]
DOWNSTREAM_JOBS = [
    name for name in JOBS_WITH_SQL if name not in BUILD_JOBS + PROVENANCE_JOBS
]


def check_from_stored(tables, name: str) -> None:
    assert_matches_sql(tables.run(JOBS[name]), tables.folder, sql.statement(name))


def check_from_raw(spark, folder: str, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, folder), folder, sql.statement(name))


@pytest.mark.parametrize("name", BUILD_JOBS)
def test_build_job_matches_sql(tables, name):
    check_from_stored(tables, name)


@pytest.mark.parametrize("name", DOWNSTREAM_JOBS)
def test_matches_sql_on_sample_tables(sample, check_concurrently, name):
    check_concurrently(partial(check_from_stored, sample))


@pytest.mark.parametrize("name", DOWNSTREAM_JOBS)
def test_matches_sql_on_edge_case_tables(awkward, check_concurrently, name):
    check_concurrently(partial(check_from_stored, awkward))


@pytest.mark.parametrize(
    "name",
    [
        "build_monitoring",
        "territory_rollup",
        "marker_seasonality",
        "marker_collapses",
        "bed_day_occupancy",
    ],
)
def test_matches_sql_without_stored_tables(
    spark, awkward_folder, check_concurrently, name
):
    check_concurrently(partial(check_from_raw, spark, awkward_folder))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "build_admissions",
        "build_monitoring",
        "volume_reconciliation",
        "escalation_audit",
    ],
)
def test_matches_sql_without_broadcast_joins(
    spark, awkward_folder, check_concurrently, name
):
    check_concurrently(partial(check_from_raw, spark, awkward_folder))


@pytest.mark.parametrize(
    "name",
    ["build_admissions", "bed_day_occupancy", "watchlist_cases", "reply_shape_check"],
)
def test_matches_sql_in_another_time_zone_without_ansi_mode(
    spark, awkward_folder, set_option, check_concurrently, name
):
    set_option("spark.sql.session.timeZone", "America/Asuncion")
    set_option("spark.sql.ansi.enabled", False)
    check_concurrently(partial(check_from_raw, spark, awkward_folder))


@pytest.mark.parametrize("scale", ["sf0.01", None])
@pytest.mark.parametrize("name", PROVENANCE_JOBS)
def test_matches_sql_with_isolated_store(
    spark, awkward_folder, check_concurrently, name, scale
):
    def check(name: str, scale: str | None) -> None:
        check_from_raw(spark, data_dir(scale) if scale else awkward_folder, name)

    check_concurrently(check)
