"""Command-line interface: `python -m marquee JOB --source FOLDER [--output FOLDER]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marquee import plans, streaming
from marquee.session import build_session
from marquee.streaming.runner import Intake, Outlet

OPTIONS = {
    "output": "folder of the tables that the job keeps",
    "published": "folder of the tables to answer from",
    "strict": "fail if any line is invalid",
    "resume": "go on with a stopped run that had loaded its delivery, whatever the source holds now",
    "trained": "use the similarity lists that training published, not movie_neighbours",
    "length": "movies on a page",
    "retrain_seconds": "time between two trainings",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public `(spark, source, ...)` functions in the batch and streaming packages."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="marquee", description="Run a data job of the recommendation site."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="new Parquet folder for the result, instead of showing it",
        )
        for option in filter(OPTIONS.__contains__, parameters):
            default = parameters[option].default
            flag = f"--{option.replace('_', '-')}"
            if isinstance(default, bool):
                command.add_argument(flag, action="store_true", help=OPTIONS[option])
            elif isinstance(default, int):
                command.add_argument(
                    flag,
                    type=int,
                    default=default,
                    help=f"{OPTIONS[option]} (%(default)s)",
                )
            else:
                command.add_argument(flag, required=True, help=OPTIONS[option])
        if "outlet" in parameters:
            command.add_argument(
                "--outlet",
                nargs="+",
                metavar=("FORMAT", "KEY=VALUE"),
                help="sink for the payloads",
            )
        if "intake" in parameters:
            command.add_argument(
                "--once",
                action="store_true",
                help="stop after the input that has arrived",
            )
            command.add_argument(
                "--interval",
                default=Intake.interval,
                help="time between batches (%(default)s)",
            )
            command.add_argument(
                "--max-files", type=int, help="most input files in one batch"
            )
            command.add_argument(
                "--feed", help="table to follow instead: server_log or rating_payloads"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "once" in options:
        options["intake"] = Intake(
            not options.pop("once"),
            *map(options.pop, ("interval", "max_files", "feed")),
        )
    if sink_args := options.get("outlet"):
        options["outlet"] = Outlet(
            sink_args[0], dict(setting.split("=", 1) for setting in sink_args[1:])
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
