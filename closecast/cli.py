"""Command-line entry point. Each job's options are derived from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecast.constants import FEATURES
from closecast.jobs import JOBS
from closecast.model.lstm import LayerWidths
from closecast.model.settings import TrainingSettings, Windowing
from closecast.streaming.runner import Follow


def _parse_widths(text: str) -> LayerWidths:
    return LayerWidths(*map(int, text.split("/")))


def _parse_symbol_horizon(text: str) -> tuple[str, int]:
    symbol, _, days_ahead = text.rpartition(":")
    return symbol, int(days_ahead)


_CLI_OPTIONS = {
    "out_dir": {
        "help": "where the job keeps its files; default: a new folder under spark.checkpoint.dir"
    },
    "start": {"type": date.fromisoformat, "help": "first day of the history"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day that the job takes as today",
    },
    "symbols": {"nargs": "+", "help": "the symbols to work on; default: all"},
    "days": {"type": int, "help": "calendar days of bars to read"},
    "train_share": {"type": float, "help": "the part of each history that trains"},
    "val_share": {"type": float, "help": "the part of each history that validates"},
    "days_ahead": {"type": int, "help": "steps to forecast"},
    "horizons": {"type": int, "nargs": "+", "help": "steps to report"},
    "pairs": {
        "type": _parse_symbol_horizon,
        "nargs": "+",
        "help": "symbols with horizons, such as ABC:5; default: those requested",
    },
    "target": {"choices": FEATURES, "help": "the feature to predict"},
    "targets": {"choices": FEATURES, "nargs": "+", "help": "the features to predict"},
    "nominal_pct": {
        "type": float,
        "help": "the percentage of errors that an interval is to hold",
    },
    "span": {"type": int, "help": "the most earlier errors behind an interval"},
    "drop_withdrawn": {
        "action": "store_true",
        "help": "delete bars that a corrected vendor file no longer has",
    },
    "min_jump": {
        "type": float,
        "help": "the factor between two closes from which they count as a split",
    },
    "count": {"type": int, "help": "rows per symbol"},
    "widths": {
        "type": _parse_widths,
        "nargs": "+",
        "help": "layer widths to compare, such as 128/64",
    },
    "max_outside_pct": {
        "type": float,
        "help": "recent closes outside the scaler's range that call for retraining",
    },
    "files_dir": {
        "help": "a folder of vendor CSV files to read instead of the table vendor_files"
    },
    "log_path": {
        "help": "the monitors' CSV files, or a .parquet table of their lines, instead of the table probe_log"
    },
    "sample_log": {
        "help": "a log written by log_probe_samples or stream_probe_log, to include as well"
    },
}

# Dataclass parameters that expand into one CLI option per field.
_OPTION_GROUPS = {"settings": TrainingSettings, "windowing": Windowing}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--save-as",
        help="write the result as Parquet to this new path instead of showing it",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _CLI_OPTIONS:
            parser.add_argument(
                _to_cli_flag(name), default=parameter.default, **_CLI_OPTIONS[name]
            )
        elif name in _OPTION_GROUPS:
            for field in fields(_OPTION_GROUPS[name]):
                arg_type = float if field.type is float else int
                default = getattr(parameter.default, field.name)
                parser.add_argument(
                    _to_cli_flag(field.name),
                    type=arg_type,
                    default=default,
                    help="default: %(default)s",
                )
        elif name == "follow":
            parser.add_argument(
                "--follow", action="store_true", help="keep watching for new files"
            )
            parser.add_argument(
                "--interval",
                type=float,
                default=Follow.interval,
                help="seconds between looks",
            )
            parser.add_argument(
                "--duration",
                type=float,
                help="seconds to keep watching; implies --follow",
            )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="closecast", description="Forecast closing prices on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser.parse_args(argv)


def get_job_options(args: argparse.Namespace) -> dict:
    """Build the keyword arguments for the selected job."""
    arg_values = vars(args)
    parameters = inspect.signature(JOBS[args.job]).parameters
    options = {name: arg_values[name] for name in _CLI_OPTIONS if name in parameters}
    for name in _OPTION_GROUPS.keys() & parameters:
        options[name] = _OPTION_GROUPS[name](
            **{
                field.name: arg_values[field.name]
                for field in fields(_OPTION_GROUPS[name])
            }
        )
    if arg_values.get("follow") or arg_values.get("duration"):
        options["follow"] = Follow(args.interval, args.duration)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = SparkSession.builder.appName(f"closecast {args.job}").getOrCreate()
    result_df = JOBS[args.job](spark, args.data_dir, **get_job_options(args))
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show()
