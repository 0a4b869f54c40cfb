"""Command-line interface: `python -m farelens <job> <input> [<output>]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelens.catalog import FILE_JOBS, STREAM_JOBS, TABLE_JOBS
from farelens.session import build_session
from farelens.sources.results import write_tables
from farelens.streaming.runner import TriggerConfig

_GROUPS = {
    "jobs on a folder of tables": TABLE_JOBS,
    "jobs on a folder of text or CSV files": FILE_JOBS,
    "streams that watch a folder": STREAM_JOBS,
}
_ALL_JOBS = TABLE_JOBS | FILE_JOBS | STREAM_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its results if an output folder is given, and show the first rows."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("farelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"farelens {options.job}")
    _run_job(spark, options).show(options.show, truncate=120)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = _ALL_JOBS[options.job]
    if options.job in STREAM_JOBS:
        job_kwargs = (
            {"tables_dir": options.tables} if _has_parameter(job, "tables_dir") else {}
        )
        trigger = TriggerConfig(options.files_per_batch, options.poll_every)
        return job(spark, options.input, options.output, trigger, **job_kwargs).finish()
    if _has_parameter(job, "output_dir"):
        return job(spark, options.input, output_dir=options.output)
    result_df = job(spark, options.input)
    if options.output is None:
        return result_df
    return write_tables(spark, options.output, {options.job: result_df})[options.job]


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="farelens",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs listed below")
    parser.add_argument("input", help="the folder to read, as a path or URI")
    parser.add_argument(
        "output", nargs="?", help="the folder to store result tables in"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    stream_group = parser.add_argument_group("stream options")
    stream_group.add_argument(
        "--files-per-batch", type=int, metavar="N", help="most files in a batch"
    )
    stream_group.add_argument(
        "--poll-every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream_group.add_argument(
        "--tables", metavar="FOLDER", help="where to find the lookup tables"
    )
    options = parser.parse_args(argv)
    if options.job not in _ALL_JOBS:
        parser.error(f"unknown job {options.job}; --help lists them")
    if options.job in STREAM_JOBS and options.output is None:
        parser.error("a stream needs an output folder to record its progress in")
    if _has_parameter(_ALL_JOBS[options.job], "tables_dir") and options.tables is None:
        parser.error(f"{options.job} needs --tables")
    return options


def _format_job_list() -> str:
    sections = []
    for title, jobs in _GROUPS.items():
        lines = [
            f"  {name:27}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs.items()
        ]
        sections.append("\n".join([f"{title}:", *sorted(lines)]))
    return "\n\n".join(sections)


def _has_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
