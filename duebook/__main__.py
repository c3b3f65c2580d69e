"""Run one job from the command line: ``python -m duebook aging_report /data/books``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from decimal import Decimal

from duebook.catalog import JOBS
from duebook.session import build_session
from duebook.sources.csv_files import write_csv
from duebook.streaming.runner import Pace


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Receivables analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("source", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; default: show it"
        )
        command.add_argument(
            "--format", default="parquet", help="of the output; default: parquet"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        options = {"help": f"default: {default}"}
        if isinstance(default, Pace):
            flag = "--every"
            options = {
                "type": lambda text: Pace(every=text),
                "help": "keep running: '1 minute'",
            }
        elif isinstance(default, bool):
            options["action"] = argparse.BooleanOptionalAction
        elif isinstance(default, tuple):
            options["nargs"] = "+"
        elif isinstance(default, int | float | Decimal):
            options["type"] = type(default)
        command.add_argument(flag, dest=name, default=default, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and write or display its result."""
    options = vars(build_parser().parse_args(argv))
    name, output, file_format = (
        options.pop(key) for key in ("job", "output", "format")
    )
    result = JOBS[name](build_session(f"duebook {name}"), **options)
    if output is None:
        result.show(truncate=False)
    elif file_format == "csv":
        write_csv(result, output)
    else:
        result.write.save(output, file_format)


if __name__ == "__main__":
    main()
