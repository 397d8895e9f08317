"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession

from floodpulse import Settings
from floodpulse.jobs.refresh import full_refresh
from floodpulse.operators.joins import BROADCAST_LIMIT_OPTION
from floodpulse.session import get_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import data_dir, write_tables

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The suite runs many short jobs, so it is fastest with only the JVM's C1 JIT compiler.
    session = get_session(
        4, {"spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config options for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def finished_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def check_concurrently(request, finished_cases) -> Callable[[Callable], None]:
    """Run all selected cases of a parametrized test concurrently, reporting each separately.

    Small Spark jobs spend most of their time waiting, so independent cases parallelize well.
    """

    def run_check(check: Callable) -> None:
        if request.node.nodeid not in finished_cases:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case.nodeid] = pool.submit(
                            check, **case.callspec.params
                        )
        finished_cases[request.node.nodeid].result()

    return run_check


@pytest.fixture
def no_broadcasts(set_option) -> None:
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    set_option(BROADCAST_LIMIT_OPTION, 0)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def raw_folder(tmp_path) -> Callable[..., str]:
    """Return a function that writes raw tables from lists of dicts and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "raw", tables)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return default settings with a temporary output directory that the test can inspect."""
    return Settings(output_dir=str(tmp_path / "out"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@dataclass(frozen=True)
class MaterializedDataset:
    """A raw dataset with its cleaned and final tables materialized, so jobs start quickly."""

    spark: SparkSession
    folder: str
    settings: Settings

    def run(self, job: Callable, **options) -> DataFrame:
        return job(self.spark, self.folder, self.settings, **options)


def _materialize_dataset(
    spark: SparkSession, raw_dir: str, tmp_path_factory
) -> MaterializedDataset:
    job_settings = Settings(
        output_dir=str(tmp_path_factory.mktemp("stored")), use_stored=True
    )
    full_refresh(spark, raw_dir, job_settings)
    return MaterializedDataset(spark, raw_dir, job_settings)


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory) -> MaterializedDataset:
    return _materialize_dataset(spark, data_dir("sf0.01"), tmp_path_factory)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder, tmp_path_factory) -> MaterializedDataset:
    return _materialize_dataset(spark, awkward_folder, tmp_path_factory)


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> MaterializedDataset:
    """Parametrize a test over the sample dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)
