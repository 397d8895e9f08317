from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, count, current_timestamp

from floodpulse import storage
from floodpulse.errors import InputError
from floodpulse.reporting import ObservedMetrics


def make_stub_session(master: str, **conf) -> SimpleNamespace:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session(master))


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    materialized_df = storage.materialize(
        spark.range(5).select(current_timestamp().alias("at"))
    )
    assert materialized_df.collect() == materialized_df.select("at").collect()
    assert all(
        storage.shared_folder(spark).split(":")[-1] in file
        for file in materialized_df.inputFiles()
    )


def test_metrics_are_zero_when_plan_is_empty_at_runtime(spark):
    metrics = ObservedMetrics()
    empty_df = metrics.watch(spark.range(9).where("id % 10 = 9"), rows=count("*"))
    storage.materialize(empty_df.groupBy(col("id") % 2).count())
    assert metrics.values() == {"rows": 0}


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_files = storage.materialize(outer_df).inputFiles()
    assert not any(storage.exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_materialize_iteration_retains_only_latest_table(spark):
    df = storage.materialize(spark.range(3))
    scratch_glob = df.inputFiles()[0].rsplit("/", 2)[0] + "/*"
    initial_table_count = len(storage.glob(spark, scratch_glob))
    for _ in range(3):
        df = storage.materialize_iteration(
            df, lambda prev_df: storage.materialize(prev_df).union(prev_df)
        )
    assert (df.count(), len(storage.glob(spark, scratch_glob))) == (
        24,
        initial_table_count,
    )
