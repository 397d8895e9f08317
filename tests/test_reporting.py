import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from floodpulse.reporting import ObservedMetrics
from floodpulse.storage import materialize


def test_metrics_are_collected_during_write(spark):
    metrics = ObservedMetrics()
    materialize(metrics.watch(spark.range(5), rows=count("*"), highest=F.max("id")))
    assert metrics.values() == {"rows": 5, "highest": 4}


def test_metrics_are_zero_when_empty_subplan_is_pruned(spark):
    metrics = ObservedMetrics()
    materialize(metrics.watch(spark.range(0), rows=count("*")).where(lit(False)))
    assert metrics.values() == {"rows": 0}


def test_metric_read_failure_raises_instead_of_returning_zero(spark, monkeypatch):
    metrics = ObservedMetrics()
    materialize(metrics.watch(spark.range(5), rows=count("*")))
    failing_property = property(
        lambda _: spark._jvm.java.util.Objects.requireNonNull(None)
    )
    monkeypatch.setattr(Observation, "get", failing_property)
    with pytest.raises(Py4JJavaError):
        metrics.values()
