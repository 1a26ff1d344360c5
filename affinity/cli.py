"""The command line: ``affinity JOB DATA_DIR [RUN_DATE] [options]``.

A job's options are its keyword arguments, so the command line cannot drift from the library.
"""

import argparse
import inspect
import io
import logging
import sys
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from typing import get_args, get_origin

from affinity.jobs import TOPICS, Job, index_by_name
from affinity.reporting import format_table, log
from affinity.session import build_session
from affinity.sources.layouts import MalformedInput
from affinity.sources.storage import ConflictingOutput, IncompleteOutput
from affinity.sources.tables import AmbiguousInput

_HELP = {
    "data_dir": "folder of the input tables and delivered files",
    "run_date": "date in the names of the outputs, such as 20170401",
    "model_dir": "saved model to use instead of the data folder's factor tables",
    "out_dir": "where outputs go; name the same folder again to resume a run",
    "strict": "fail on a malformed line instead of setting it aside",
}


def main(
    arguments: Sequence[str] | None = None, topics: Mapping[str, list[Job]] = TOPICS
) -> int:
    """Run one job of the ``topics`` and return the exit status.

    The first rows of its result go to standard output, and its reports to standard error.
    """
    options = vars(build_parser(topics).parse_args(arguments))
    name, rows, save_to, quiet = (
        options.pop(key) for key in ("job", "rows", "save_to", "quiet")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.WARNING if quiet else logging.INFO)
    spark = build_session(f"affinity {name}", settings=dict(options.pop("conf")))
    try:
        with redirect_stdout(io.StringIO() if quiet else sys.stderr):
            result = index_by_name(topics)[name](spark, **options)
    except (
        MalformedInput,
        AmbiguousInput,
        IncompleteOutput,
        ConflictingOutput,
        FileNotFoundError,
    ) as problem:
        log.error("%s failed: %s", name, problem)
        return 1
    if save_to:
        result.write.parquet(save_to)
        result = spark.read.schema(result.schema).parquet(save_to)
    print(format_table(result, rows))
    return 0


def build_parser(topics: Mapping[str, list[Job]] = TOPICS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="affinity",
        description="Run a job on Spark over the tables of a data folder.",
        epilog=_format_job_list(topics),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of those below"
    )
    for name, job in index_by_name(topics).items():
        command = commands.add_parser(name, description=inspect.getdoc(job))
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(command, parameter)
        command.add_argument(
            "--rows", type=int, default=20, help="result rows to print (default: 20)"
        )
        command.add_argument(
            "--save-to", help="new folder to write the whole result to, as Parquet"
        )
        command.add_argument(
            "--quiet", action="store_true", help="hide the job's own reports"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    about = _HELP.get(parameter.name, "default: %(default)s")
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        command.add_argument(parameter.name, metavar=parameter.name.upper(), help=about)
    elif parameter.annotation is bool:
        command.add_argument(flag, action="store_true", help=about)
    else:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        count = "+" if get_origin(parameter.annotation) is Sequence else None
        command.add_argument(
            flag, type=value_type, nargs=count, default=parameter.default, help=about
        )


def _format_job_list(topics: Mapping[str, list[Job]]) -> str:
    def entry(job: Job) -> str:
        return f"  {job.__name__:31}{inspect.getdoc(job).splitlines()[0]}"

    return "\n\n".join(
        "\n".join([f"{topic}:", *map(entry, jobs)]) for topic, jobs in topics.items()
    )
