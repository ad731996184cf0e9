"""Run any job or report from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from dockwatch import audits, jobs, models, plans, reports, sources, streaming
from dockwatch.folders import Folder
from dockwatch.session import build_session
from dockwatch.settings import DEFAULTS, Routing, Settings
from dockwatch.sources.catalog import Sources
from dockwatch.sources.schemas import ALL_SCHEMAS
from dockwatch.sources.validation import validate_schemas


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are `spark` and `source`, keyed by name."""
    commands = {}
    for package in (jobs, streaming, sources, plans, audits, reports, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                reads_sources = _get_parameter_names(function)[:2] == [
                    "spark",
                    "source",
                ]
                if reads_sources and not name.startswith("_"):
                    commands[name] = function
    return commands


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function)
        add_source_arg = command.add_mutually_exclusive_group(
            required=True
        ).add_argument
        add_source_arg("--source", help="folder of the source tables")
        add_source_arg(
            "--tables",
            nargs="+",
            type=named_table,
            metavar="SOURCE=NAME",
            help="catalog tables",
        )
        command.add_argument(
            "--output", help="new folder for the result; else show its first rows"
        )
        if "state_dir" in _get_parameter_names(function):
            command.add_argument(
                "--state", dest="state_dir", required=True, help="the job's state"
            )
        if "live_state" in _get_parameter_names(function):
            command.add_argument(
                "--state", dest="live_state", help="read this state's ledger"
            )
        if "settings" in _get_parameter_names(function):
            _add_settings_arguments(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    option_values = vars(options)
    kwargs = {
        name: option_values[name]
        for name in ("state_dir", "live_state")
        if name in option_values
    }
    if "clock" in options:
        try:
            kwargs["settings"] = build_settings(options)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockwatch").setLevel(logging.INFO)
    spark = build_session()
    if options.source and not Folder(spark, options.source).exists():
        parser.error(f"the source folder {options.source} does not exist")
    if options.output and Folder(spark, options.output).exists():
        parser.error(f"the output folder {options.output} exists already")
    source = options.source or dict(options.tables)
    validate_schemas(Sources(spark, source), required=())
    result = options.function(spark, source, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        clock=options.clock or datetime.now().replace(microsecond=0),
        lookback=options.lookback_hours,
        threshold=options.threshold,
        recent_window=options.recent_minutes,
        dedupe_lookups=options.dedupe_lookups,
        page_rows=options.page_rows,
        routing=Routing(options.sender, tuple(options.recipients), options.subject),
        poll_interval=options.poll_seconds,
        files_per_arrival=options.files_per_arrival,
    )


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def named_table(text: str) -> tuple[str, str]:
    source, table_name = text.split("=", 1)
    if source not in ALL_SCHEMAS:
        raise ValueError(text)
    return source, table_name


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    add_arg = command.add_argument_group("alert rule").add_argument
    add_arg(
        "--clock", type=datetime.fromisoformat, help="the run's time; now by default"
    )
    add_arg(
        "--lookback-hours",
        type=_make_duration_parser("hours"),
        default=DEFAULTS.lookback,
    )
    add_arg(
        "--recent-minutes",
        type=_make_duration_parser("minutes"),
        default=DEFAULTS.recent_window,
    )
    add_arg("--threshold", type=amount, default=DEFAULTS.threshold)
    add_arg(
        "--dedupe-lookups",
        action="store_true",
        help="let repeated lookup rows match once",
    )
    add_arg = command.add_argument_group("digests").add_argument
    add_arg("--page-rows", type=int, default=DEFAULTS.page_rows)
    add_arg("--sender", default=DEFAULTS.routing.sender)
    add_arg("--recipients", nargs="+", default=DEFAULTS.routing.recipients)
    add_arg("--subject", default=DEFAULTS.routing.subject)
    add_arg = command.add_argument_group("streams").add_argument
    add_arg(
        "--poll-seconds",
        type=_make_duration_parser("seconds"),
        help="keep running instead of draining once",
    )
    add_arg("--files-per-arrival", type=int)


def _make_duration_parser(unit: str) -> Callable[[str], timedelta]:
    def duration(text: str) -> timedelta:
        return timedelta(**{unit: float(text)})

    return duration


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
