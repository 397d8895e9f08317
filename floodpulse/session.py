"""SparkSession helpers and tuned defaults. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their cleaning steps. These options let them share the codegen cache too.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Local-mode tuning for files of a few megabytes, which Spark would otherwise read on a single core.
_LOCAL_OPTIONS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    local_cores: int | None = None, options: dict | None = None
) -> SparkSession:
    """Return a session on ``local_cores`` local cores, or on the master set by spark-submit."""
    conf = dict(_OPTIONS)
    if local_cores:
        conf |= _LOCAL_OPTIONS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= options or {}
    return SparkSession.builder.appName("floodpulse").config(map=conf).getOrCreate()


@contextmanager
def using_options(
    spark: SparkSession, options: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session options, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool, for jobs too small to saturate the cluster."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
