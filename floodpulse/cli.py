"""Command-line interface: ``python -m floodpulse JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from floodpulse import jobs, storage
from floodpulse.errors import InputError
from floodpulse.reporting import log
from floodpulse.session import get_session
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.delimited import write_csv
from floodpulse.sources.json_records import write_jsonl

_WRITERS = {"parquet": storage.write_table, "csv": write_csv, "json": write_jsonl}

# argparse options for the job-specific parameters that follow ``settings``.
_JOB_OPTIONS = {
    "stages": {"nargs": "+", "help": "run only these stages"},
    "states": {"nargs": "+", "help": "replace only these states, by two-digit code"},
    "limit": {"type": int, "help": "stop after this many prompts; 0 means all"},
    "load_model": {
        "type": pkgutil.resolve_name,
        "help": "a model loader, as module:function",
    },
    "prompt_id": {"help": "the id of the prompt"},
    "snapshot": {"help": "the month of the registry, as YYYY-MM"},
    "known_in": {"help": "the last extract month that counts, as YYYY-MM"},
    "groups": {"nargs": "+", "help": "land only these groups: ST, LT"},
    "ignore_corrections": {
        "action": "store_true",
        "help": "merge no corrected delivery",
    },
}


def get_available_jobs() -> dict[str, Callable]:
    """Return the public functions of the modules in :mod:`floodpulse.jobs`, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(jobs.__path__) if not info.ispkg
    )
    modules = (import_module(f"{jobs.__name__}.{name}") for name in module_names)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--config", help="TOML file of settings")
    common.add_argument("--input", dest="input_dir", help="folder of raw tables")
    common.add_argument(
        "--output", dest="output_dir", help="folder that jobs store tables in"
    )
    common.add_argument(
        "--use-stored",
        action="store_true",
        help="start from the tables of an earlier refresh",
    )
    common.add_argument(
        "--save-as", help="write the result to a new folder instead of showing it"
    )
    common.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="for --save-as"
    )
    common.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )

    parser = argparse.ArgumentParser(
        prog="floodpulse", description="Run a surveillance job."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_available_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[common], help=summary, description=description
        )
        command.set_defaults(job=job)
        # Keyword-only parameters take DataFrames, which only Python callers can pass.
        job_params = list(inspect.signature(job).parameters.values())[3:]
        for param in (
            param for param in job_params if param.kind != param.KEYWORD_ONLY
        ):
            command.add_argument(
                "--" + param.name.replace("_", "-"),
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **_JOB_OPTIONS[param.name],
            )
    return parser


def _settings(args: dict) -> Settings:
    base_settings = Settings.from_toml(args["config"]) if args["config"] else DEFAULTS
    override_names = filter(args.get, ("input_dir", "output_dir", "use_stored"))
    settings = replace(base_settings, **{name: args[name] for name in override_names})
    if not settings.input_dir:
        raise InputError(
            "name the raw tables with --input, or with input_dir in --config"
        )
    if not settings.output_dir:
        log.warning(
            "no output folder is set; whatever the job stores is discarded when it ends"
        )
    return settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code, which is 2 if an input or setting is invalid."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = _settings(args)
        job_options = {name: args[name] for name in _JOB_OPTIONS if name in args}
        spark = get_session(args["cores"])
        if args["save_as"] and storage.exists(spark, args["save_as"]):
            raise InputError(f"{args['save_as']} exists; --save-as needs a new folder")
        result = args["job"](spark, settings.input_dir, settings, **job_options)
    except InputError as error:
        log.error("%s", error)
        return 2
    if args["save_as"]:
        _WRITERS[args["format"]](result, args["save_as"])
    else:
        result.show()
    return 0
