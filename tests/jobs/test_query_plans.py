"""Test the query plan properties that affect job scalability."""

import re

import pytest

from floodpulse.jobs import alerts, briefing, quality, seasonal, surveillance, territory
from floodpulse.jobs.monitoring import all_states_monitoring
from floodpulse.plans import facts, rollups
from floodpulse.plans.monitoring import monitoring_by_state
from floodpulse.plans.quality import filter_repairable_rows, classify_row_outcomes
from floodpulse.sources.json_records import read_results
from floodpulse.workspace import Workspace
from tests.support import data_dir, make_df, rows_of

# The JVM skips JIT compilation above this bytecode size, so methods run at a third of the speed.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def work(spark) -> Workspace:
    return Workspace(spark, data_dir("sf0.001"))


def explain_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def test_cleaning_shuffles_only_lookup_tables(work):
    assert count_shuffles(facts.build_admission_fact(work.raw("admissions"), None)) == 0
    assert (
        count_shuffles(
            facts.build_admission_fact(work.raw("admissions"), work.diagnoses())
        )
        == 1
    )
    assert (
        count_shuffles(facts.production_fact(work.raw("production"), work.procedures()))
        == 1
    )


def test_production_uses_column_pruning_and_partial_aggregation_with_one_shuffle(work):
    monthly_df = work.production_months()
    assert count_shuffles(monthly_df) == 1
    assert "partial_sum" in explain_plan(monthly_df)
    read_schema = (
        "coduni:string,dt_atend:string,cmp:string,proc_id:string,qt_aprov:string"
    )
    assert f"ReadSchema: struct<{read_schema}>" in explain_plan(monthly_df)


def test_fact_codegen_stays_below_jit_method_limit(work, set_option):
    set_option("spark.sql.adaptive.enabled", False)
    dfs = (
        facts.production_fact(work.raw("production"), work.procedures()),
        rollups.aggregate_monthly_markers(work.production()),
        work.monitoring(),
    )
    for df in dfs:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_monitoring_scans_each_input_once(work):
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", explain_plan(work.monitoring())
    )
    assert {"admissions", "production"} <= set(scanned_tables)
    assert len(scanned_tables) == len(set(scanned_tables))


def test_rows_are_quarantined_without_shuffle(work):
    status_df = make_df(
        work.spark, "cnes string, standing string", [("0000001", "identified")]
    )
    outcomes_df = classify_row_outcomes(
        work.raw("admissions"), work.raw("production"), status_df, work.settings
    )
    assert count_shuffles(filter_repairable_rows(outcomes_df)) == 0


def test_read_results_triggers_no_spark_job(spark, tmp_path):
    (tmp_path / "part-0.json").write_text("{}\n")
    spark.sparkContext.setJobGroup("opening", "")
    try:
        read_results(spark, str(tmp_path), array_files="array")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("opening") == []


def test_state_filter_is_applied_before_aggregation(work, monkeypatch):
    captured_dfs = []

    def capture_inputs(admission_months, production_months, *args):
        captured_dfs.extend([admission_months, production_months])
        return monitoring_by_state(admission_months, production_months, *args)

    monkeypatch.setattr(
        "floodpulse.plans.monitoring.monitoring_by_state", capture_inputs
    )
    all_states_monitoring(work.spark, work.data_dir, states=["13"])
    admissions_df, production_df = captured_dfs
    assert admissions_df.where("coduf <> '13'").isEmpty()
    assert production_df.join(work.registered_facilities(), "cnes", "anti").isEmpty()


def test_filters_are_pushed_down_to_stored_monitoring_table(sample):
    assert "EqualTo(is_ubs_fluvial,true)" in explain_plan(
        sample.run(seasonal.river_seasonal_drop)
    )


@pytest.mark.parametrize(
    "job",
    [
        alerts.escalation_audit,
        briefing.peaks_and_drops,
        quality.unidentified_facilities,
        seasonal.low_water_leaders,
        surveillance.bed_day_occupancy,
        surveillance.production_zscores,
        territory.patient_flows,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(work, job):
    plan = explain_plan(job(work.spark, work.data_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
