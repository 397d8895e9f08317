"""Configuration shared by all jobs: directories, territory rules and thresholds."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace

from floodpulse.errors import InputError

# National procedure table codes used as markers of primary care.
PRIMARY_CARE_MARKERS = (
    "0301010110",  # prenatal visit
    "0301100039",  # blood pressure check
    "0214010015",  # capillary glucose test
    "0214010058",  # HIV rapid test
    "0214010074",  # syphilis rapid test
    "0301010064",  # physician visit
    "0301010030",  # visit to another professional
    "0101030010",  # home visit
    "0301060037",  # urgent care
    "0202020452",  # malaria test
)

# Blood pressure and glucose checks, which patients with hypertension or diabetes need year-round.
CHRONIC_CARE_MARKERS = ("0301100039", "0214010015")

# ICD-10 prefixes for which a single case triggers an alert, most urgent first.
WATCHLIST = (
    ("A00", "Cólera"),
    ("B50", "Malária por Plasmodium falciparum"),
    ("B51", "Malária por Plasmodium vivax"),
    ("A27", "Leptospirose"),
    ("A01", "Febre Tifoide"),
)

# ICD-10 prefixes and prefix ranges for admissions that timely primary care could have prevented.
PREVENTABLE_CONDITIONS = (
    "A00-A09",
    "A15-A19",
    "A33-A37",
    "A46",
    "A50-A53",
    "A95",
    "B05-B06",
    "B16",
    "B26",
    "B50-B54",
    "B77",
    "D50",
    "E10-E14",
    "E40-E46",
    "E50-E64",
    "E86",
    "G000",
    "G40-G41",
    "G45-G46",
    "H66",
    "I00-I02",
    "I10-I11",
    "I20",
    "I50",
    "I63-I67",
    "I69",
    "J00-J03",
    "J06",
    "J13-J14",
    "J153-J154",
    "J158-J159",
    "J181",
    "J20-J21",
    "J31",
    "J40-J47",
    "J81",
    "K25-K28",
    "K920-K922",
    "L01-L04",
    "L08",
    "N10-N12",
    "N30",
    "N34",
    "N390",
    "N70-N73",
    "N75-N76",
    "O23",
    "P350",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the pressure, peak, drop and outlier rules. All comparisons are strict."""

    critical_rate: float = 1.5
    high_rate: float = 0.8
    history_rows: int = 2
    peak_factor: float = 1.5
    production_peak_floor: float = 50.0
    admission_peak_floor: float = 5.0
    drop_ratio: float = 0.5
    drop_floor: float = 50.0
    low_zscore: float = -1.5


@dataclass(frozen=True)
class Generation:
    """Language model and sampling settings, used for both prompt records and inference.

    Attributes:
        batch_size: Number of prompts per model call.
        prompts_per_task: Number of prompts per Spark task, which bounds the work lost if it fails.
        concurrent_models: Number of concurrent inference tasks, each with a loaded model. Defaults
            to one per core.
        lanes: Number of task groups that each process and commit their own slice of prompts, so
            that a straggler only blocks its own group.
        reply_cost: Cost of generating a reply, in prompt characters. Tasks are balanced by cost.
        max_failed_share: Maximum failure rate among a slice's new prompts. The run aborts if it is
            exceeded, more than one prompt failed and slices remain, as the model is then at fault.
        task_cpus: Cores reserved per inference task. Other stages use the session's setting.
        task_gpus: GPUs reserved per inference task.
        executor_gpus: GPUs per executor that dynamic allocation starts just for inference.
        gpu_discovery_script: GPU discovery script for those executors.
    """

    model: str = "medical-chat-model"
    max_new_tokens: int = 1024
    temperature: float = 0.2
    top_p: float = 0.95
    do_sample: bool = True
    batch_size: int = 16
    prompts_per_task: int = 5000
    concurrent_models: int | None = None
    lanes: int = 4
    reply_cost: int = 1000
    max_failed_share: float = 0.5
    task_cpus: int | None = None
    task_gpus: float | None = None
    executor_gpus: int | None = None
    gpu_discovery_script: str = ""


@dataclass(frozen=True)
class ExtractSelection:
    """Which landed extracts to load. RD is hospital admissions and BI is outpatient production."""

    groups: tuple[str, ...] = ("RD", "BI")
    states: tuple[str, ...] = ("AM",)
    years: tuple[int, ...] = (2025,)
    months: tuple[int, ...] = tuple(range(1, 13))


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings.

    Attributes:
        input_dir: Directory of raw tables that the CLI passes to a job.
        output_dir: Directory that jobs write to. Defaults to a temporary directory that exists
            for the lifetime of the Spark application.
        use_stored: Read dimensions, facts and the monitoring table from ``output_dir``
            instead of recomputing them from the raw tables.
        use_landed: Read admissions and production from the extracts landed in ``output_dir``,
            filtered by ``extracts``. Also use the landed registry, if there is one.
        registry_snapshot: Month (``YYYY-MM``) of the landed registry snapshot to use. Defaults to
            the latest complete snapshot.
        dated_facilities: Build each month of the monitoring table from the facility and bed
            snapshot valid at the time, so that a new snapshot never changes historical rows.
        incremental_facts: Clean only the extract months whose files have changed, leaving the
            other months of the stored facts untouched. Reports then cover the changed months.
        verify_files: Open every input file during a merge to detect content changes that leave
            size and modification time unchanged, such as after a restore from backup.
        remember_schemas: Cache the schema of each Parquet input in ``output_dir``, so that later
            jobs only read the footers of new files.
        overlay_dir: Directory of raw tables that override those in the input directory.
        inbox_dir: Directory that streaming jobs watch. Defaults to ``inbox`` next to the raw tables.
        files_per_batch: Maximum number of new files per micro-batch. Unlimited by default.
        stream_partitions: Number of state partitions for a new stream, fixed when it first starts.
            Defaults to the session's shuffle partitions.
        state_prefix: Municipality code prefix of the monitored state.
        capital_code: Municipality whose row is logged when the dimension is built.
        watchlist_column: Admission column that the watchlist is matched against.
        examples_per_prompt: Number of earlier cases included in a few-shot prompt.
        max_plain_prompts: Prompt count above which a directory's files are gzipped. ``None``
            disables compression.
        alert_buckets: Number of hash buckets (directories) in a new alert details store.
        holdout_from: First month of the holdout set, which predictive models never train on.
    """

    input_dir: str | None = None
    output_dir: str | None = None
    use_stored: bool = False
    use_landed: bool = False
    registry_snapshot: str | None = None
    dated_facilities: bool = False
    incremental_facts: bool = False
    verify_files: bool = False
    remember_schemas: bool = False
    overlay_dir: str | None = None
    inbox_dir: str | None = None
    files_per_batch: int | None = None
    stream_partitions: int | None = None
    state_prefix: str = "13"
    capital_code: str = "130260"
    low_water_months: tuple[int, ...] = (7, 8, 9, 10, 11)
    river_unit_types: tuple[str, ...] = ("73",)
    markers: tuple[str, ...] = PRIMARY_CARE_MARKERS
    chronic_markers: tuple[str, ...] = CHRONIC_CARE_MARKERS
    waterborne_prefix: str = "A0"
    watchlist: tuple[tuple[str, str], ...] = WATCHLIST
    watchlist_column: str = "diag_princ"
    preventable_conditions: tuple[str, ...] = PREVENTABLE_CONDITIONS
    examples_per_prompt: int = 3
    max_plain_prompts: int | None = 100_000
    alert_buckets: int = 32
    holdout_from: str = "2025-07"
    thresholds: Thresholds = Thresholds()
    generation: Generation = Generation()
    extracts: ExtractSelection = ExtractSelection()

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file. Omitted keys keep their defaults."""
        with open(path, "rb") as file:
            return _apply_overrides(cls(), tomllib.load(file))


DEFAULTS = Settings()


def _apply_overrides(section, overrides: dict):
    unknown = overrides.keys() - {field.name for field in fields(section)}
    if unknown:
        raise InputError(f"unknown settings: {', '.join(sorted(unknown))}")
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current) and isinstance(value, dict):
            changes[name] = _apply_overrides(current, value)
        elif _matches_default_type(value, current):
            changes[name] = _lists_to_tuples(value)
        else:
            raise InputError(
                f"setting {name} cannot be {value!r}; its default is {current!r}"
            )
    return replace(section, **changes)


def _matches_default_type(value, default) -> bool:
    """Check whether a value has its default's type. A code given as a number would never match."""
    if isinstance(default, tuple):
        return isinstance(value, list) and all(
            _matches_default_type(item, default[0]) for item in value
        )
    if isinstance(default, float):
        return isinstance(value, (int, float))
    return default is None or isinstance(value, type(default))


def _lists_to_tuples(value):
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )
