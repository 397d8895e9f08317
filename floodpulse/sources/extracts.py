"""Landing zone for raw monthly extracts, partitioned by group, state, year and month.

Each group has a stored schema that is evolved before every write. This rejects extracts with
incompatible types before they are written, and lets readers plan scans without opening any data
files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, format_string, lit, regexp_extract

from floodpulse import storage
from floodpulse.errors import InputError, MissingInputError
from floodpulse.functions.dates import month_start
from floodpulse.functions.text import pad_id, state_code, strip
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import empty_table, union_extracts
from floodpulse.schemas import RAW_TABLES
from floodpulse.settings import ExtractSelection
from floodpulse.sources.manifest import RawFiles
from floodpulse.sources.schema_record import parquet_reader, evolve_stored_schema
from floodpulse.sources.tables import conform_raw_table

# The group under which each fact table's extracts are published.
GROUP_BY_TABLE = {"admissions": "RD", "production": "BI"}

# The groups that make up a monthly snapshot of the facility registry.
SNAPSHOT_GROUP_BY_TABLE = {"facility_registry": "ST", "beds": "LT"}

_PARTITION_COLUMNS = ("landed_state", "landed_year", "landed_month")
_SNAPSHOT_SUCCESS_PATTERN = re.compile(
    r"landed_year=(\d+)/landed_month=(\d+)/_SUCCESS\Z"
)


@dataclass(frozen=True)
class Snapshots:
    """Raw registry and bed rows for multiple months, with a ``YYYY-MM`` ``snapshot`` column.

    Landed months are tracked separately because an extract may be empty.
    """

    registry: DataFrame
    beds: DataFrame
    registry_months: set[str]
    bed_months: set[str]

    @property
    def complete_months(self) -> list[str]:
        """The months with both registry and bed extracts, oldest first."""
        return sorted(self.registry_months & self.bed_months)


def _validate_groups(groups: Iterable[str], group_by_table: Mapping[str, str]) -> None:
    if unknown := sorted(set(groups) - set(group_by_table.values())):
        choices = " or ".join(group_by_table.values())
        raise InputError(
            f"unknown extract groups: {', '.join(unknown)}; choose {choices}"
        )


def _write_extract_partition(
    df: DataFrame, group_path: str, state: Column, month: Column
) -> None:
    """Evolve the schema and write partitions, rebalancing to avoid small or oversized files."""
    evolve_stored_schema(
        df.sparkSession, group_path, df.drop(*_PARTITION_COLUMNS).schema
    )
    partition_exprs = dict(
        zip(_PARTITION_COLUMNS, (state, F.year(month), F.month(month)))
    )
    rebalanced_df = df.withColumns(partition_exprs).hint("rebalance", *partition_exprs)
    storage.write_table(
        rebalanced_df, group_path, _PARTITION_COLUMNS, keep_other_partitions=True
    )


def land_extracts(df: DataFrame, root: str, name: str) -> None:
    """Write each extract to its own partition, overwriting only that partition."""
    _write_extract_partition(
        df, f"{root}/{GROUP_BY_TABLE[name]}", col("extract_uf"), col("extract_month")
    )


def land_snapshot(
    registry_df: DataFrame,
    beds_df: DataFrame,
    root: str,
    snapshot: str,
    home_state: str,
    groups: Iterable[str] = ("ST", "LT"),
) -> None:
    """Write the selected groups of a monthly registry snapshot, partitioned by two-digit state.

    Each bed row is written to every state in which its facility is registered. All states in the
    registry, plus ``home_state``, are marked as landed, even if a group has no rows for them.
    """
    _validate_groups(groups, SNAPSHOT_GROUP_BY_TABLE)
    _parse_year_month(snapshot)
    spark = registry_df.sparkSession
    state = col("landed_state")
    state_registry_df = registry_df.withColumn(
        "landed_state", state_code(strip("codufmun"))
    )
    lookup_df = state_registry_df.select(
        pad_id("cnes").alias("padded"), state
    ).distinct()
    state_beds_df = attach(
        beds_df.withColumn("padded", pad_id("cnes")), lookup_df, ["padded"], "inner"
    )

    def collect_states(df: DataFrame) -> set[str]:
        return set(
            df.where(state.rlike(r"\A[0-9]{2}\z")).agg(collect_set(state)).first()[0]
        )

    states = collect_states(state_registry_df) | {home_state}
    for name, df in (
        ("facility_registry", state_registry_df),
        ("beds", state_beds_df.drop("padded")),
    ):
        if (group := SNAPSHOT_GROUP_BY_TABLE[name]) in groups:
            _write_extract_partition(
                df, f"{root}/{group}", state, month_start(lit(snapshot))
            )
            states_with_rows = collect_states(df)
            for code in states:
                partition_path = snapshot_folder(root, name, code, snapshot)
                if code in states_with_rows:
                    storage.write_text_file(spark, f"{partition_path}/_SUCCESS", "")
                else:
                    storage.write_table(df.drop(state).limit(0), partition_path)


def snapshot_folder(root: str, name: str, state: str, snapshot: str) -> str:
    """Return a registry table's partition path for a state and ``YYYY-MM`` snapshot."""
    year, month = _parse_year_month(snapshot)
    group_path = f"{root}/{SNAPSHOT_GROUP_BY_TABLE[name]}"
    return f"{group_path}/landed_state={state}/landed_year={year}/landed_month={month}"


def list_complete_snapshots(spark: SparkSession, root: str, state: str) -> list[str]:
    """List the months for which both of a state's registry groups have landed, oldest first."""
    landed_months = (
        _list_landed_months(spark, root, name, state)
        for name in SNAPSHOT_GROUP_BY_TABLE
    )
    return sorted(set.intersection(*landed_months))


def read_snapshot(
    spark: SparkSession, root: str, name: str, state: str, *months: str
) -> DataFrame:
    """Read a landed registry table for a state and one or more months."""
    paths = (snapshot_folder(root, name, state, month) for month in months)
    return parquet_reader(spark, f"{root}/{SNAPSHOT_GROUP_BY_TABLE[name]}").parquet(
        *paths
    )


def read_snapshots(spark: SparkSession, root: str, state: str) -> Snapshots:
    """Read all complete snapshots for a state, using one scan per table."""
    landed_months = [
        _list_landed_months(spark, root, name, state)
        for name in SNAPSHOT_GROUP_BY_TABLE
    ]
    if not (complete_months := set.intersection(*landed_months)):
        raise MissingInputError(
            f"no complete registry snapshot of state {state} is at {root}"
        )
    year, month = (
        regexp_extract("_metadata.file_path", rf"/{partition_col}=(\d+)/", 1).cast(
            "int"
        )
        for partition_col in _PARTITION_COLUMNS[1:]
    )
    tables = (
        conform_raw_table(
            read_snapshot(spark, root, name, state, *complete_months).withColumn(
                "snapshot", format_string("%04d-%02d", year, month)
            ),
            name,
        )
        for name in SNAPSHOT_GROUP_BY_TABLE
    )
    return Snapshots(*tables, *landed_months)


def _list_landed_months(
    spark: SparkSession, root: str, name: str, state: str
) -> set[str]:
    state_path = f"{root}/{SNAPSHOT_GROUP_BY_TABLE[name]}/landed_state={state}"
    markers = storage.glob(spark, f"{state_path}/*/*/_SUCCESS")
    matches = filter(None, map(_SNAPSHOT_SUCCESS_PATTERN.search, markers))
    return {
        f"{int(year):04d}-{int(month):02d}"
        for year, month in map(re.Match.groups, matches)
    }


def _parse_year_month(snapshot: str) -> tuple[int, int]:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", snapshot):
        raise InputError(
            f"a snapshot is named by its month, as YYYY-MM, not {snapshot!r}"
        )
    return int(snapshot[:4]), int(snapshot[5:])


def find_landed_files(
    spark: SparkSession, root: str, name: str, selection: ExtractSelection
) -> RawFiles:
    """Find a fact table's extracts, listing only the selected state, year and month partitions."""

    def to_glob(values: Iterable) -> str:
        return "{" + ",".join(map(str, values)) + "}"

    group_path = f"{root}/{GROUP_BY_TABLE[name]}"
    if not storage.exists(spark, group_path):
        raise MissingInputError(f"no {name} extracts have landed at {group_path}")
    partition_paths = storage.glob(
        spark,
        f"{group_path}/landed_state={to_glob(selection.states)}"
        f"/landed_year={to_glob(selection.years)}/landed_month={to_glob(selection.months)}",
    )
    return RawFiles(
        spark,
        name,
        partition_paths,
        lambda paths: parquet_reader(spark, group_path).parquet(*paths),
    )


def read_landed(
    spark: SparkSession, root: str, name: str, selection: ExtractSelection
) -> DataFrame:
    """Union a fact table's selected extracts by column name, filling missing columns with null."""
    files = find_landed_files(spark, root, name, selection)
    if not files.paths:
        return empty_table(spark, RAW_TABLES[name].schema)
    return conform_raw_table(files.reader(files.paths), name)


def read_extracts(
    spark: SparkSession, root: str, selection: ExtractSelection
) -> DataFrame:
    """Union the selected extracts across the selected groups, adding ``extract_group``."""
    _validate_groups(selection.groups, GROUP_BY_TABLE)
    return union_extracts(
        [
            read_landed(spark, root, name, selection).withColumn(
                "extract_group", lit(group)
            )
            for name, group in GROUP_BY_TABLE.items()
            if group in selection.groups
        ]
    )


def load_or_materialize(
    spark: SparkSession, root: str, sources: Mapping[str, Callable[[], DataFrame]]
) -> tuple[dict[str, DataFrame], bool]:
    """Return materialized copies of related tables and whether existing copies were reused.

    If any copy is incomplete, all tables are reloaded from their sources so that they come from
    the same snapshot. Otherwise, no source is read.
    """
    paths = {name: f"{root}/{name}" for name in sources}
    is_complete = {
        name: storage.is_complete(spark, path) for name, path in paths.items()
    }
    if all(is_complete.values()):
        return {name: spark.read.parquet(path) for name, path in paths.items()}, True
    # Write incomplete copies last so that an interrupted run still leaves the set incomplete.
    write_order = sorted(sources, key=is_complete.get, reverse=True)
    return {
        name: storage.save_table(sources[name](), paths[name]) for name in write_order
    }, False
