"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from menagerie.jobs import JOBS
from menagerie.session import open_session
from menagerie.sources.workspace import cleanup_scratch

log = logging.getLogger(__name__)

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the arguments and run the command. Job failures are logged and re-raised."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in jobs.items()
            )
        )
        return
    if args.work_dir and "work_dir" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} stores nothing, so it takes no --work-dir")
    if args.archive and "archive" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} serves no drop folder, so it takes no --archive")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("menagerie").setLevel(logging.INFO)
    _run(args, jobs)


def _run(args: argparse.Namespace, jobs: Jobs) -> None:
    spark = open_session(args.master)
    options = {
        name: value
        for name in ("work_dir", "archive")
        if (value := getattr(args, name))
    }
    try:
        result = jobs[args.job](spark, args.data_dir, **options)
        if args.output:
            result.write.mode("append").parquet(args.output)
        else:
            result.show(args.rows, truncate=60)
    except Exception:
        log.error("%s failed", args.job)
        raise
    finally:
        cleanup_scratch(spark)
    log.info("%s succeeded", args.job)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="menagerie")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and say what they do")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--work-dir",
        help="where the job keeps its tables and progress; by default a new folder",
    )
    run_parser.add_argument(
        "--archive",
        action="store_true",
        help="move a drop folder's files away once they are loaded",
    )
    run_parser.add_argument(
        "--output", help="add the result to this Parquet folder instead of showing it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    return parser
