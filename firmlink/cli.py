"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import inspect
import logging
import os
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from firmlink.catalog import Job, jobs
from firmlink.session import build_session
from firmlink.sinks.database import Database
from firmlink.sources.landing import Landing

# argparse settings by parameter type. Unlisted types are parsed as strings.
_ARGUMENT_OPTIONS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}

_HELP = {
    "destination": "folder of the stored tables; without it they last only for this run",
    "run_time": "time stamped on the models and after which no registration starts (default: now)",
    "landing": "folder of downloaded files, read instead of the landed files in DATA_DIR",
    "since": "a day in the first month to summarize anew (default: all months)",
    "database": "JDBC address; FIRMLINK_DB_USER and FIRMLINK_DB_PASSWORD hold the credentials",
}


def build_parser(offered: Mapping[str, Job] | None = None) -> ArgumentParser:
    parser = ArgumentParser("firmlink", description="Run a job on a folder of tables.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="folder of the source tables, or a destination",
    )
    subparser.add_argument(
        "--output",
        help="new folder for the result; without it, its first rows are shown",
    )
    subparser.add_argument(
        "--format", default="parquet", help="format of the output (default: parquet)"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=datetime.now() if name == "run_time" else SUPPRESS,
            help=_HELP.get(name, f"default: {parameter.default}"),
            **_ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
        )


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``offered``, which defaults to the company data jobs."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, output_path, output_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmlink").setLevel(logging.INFO)

    spark = build_session()
    if "landing" in options:
        options["landing"] = Landing.from_folder(spark, options["landing"])
    if "database" in options:
        credentials = os.environ.get("FIRMLINK_DB_USER"), os.environ.get(
            "FIRMLINK_DB_PASSWORD"
        )
        options["database"] = Database(options["database"], *credentials)

    result = offered[job_name](spark, **options)
    if output_path:
        result.write.save(output_path, output_format, header=True)
    else:
        result.show(truncate=60)
