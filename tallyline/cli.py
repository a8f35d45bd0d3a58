"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Sequence
from datetime import datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tallyline import jobs
from tallyline.functions.geo import Grid
from tallyline.session import build_session
from tallyline.sinks.text import print_rows
from tallyline.streaming.run import Mode, StreamRun


def _grid(text: str) -> Grid:
    return Grid(*map(float, text.split(",")))


_OPTION_KWARGS_BY_TYPE = {
    str: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    Grid: {"type": _grid, "metavar": "WEST,EAST,SOUTH,NORTH,LON_STEP,LAT_STEP"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    Sequence[int]: {"nargs": "+", "type": int, "metavar": "N"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    job = jobs.JOBS[args.job]
    if _get_parameter_types(job):
        run_job(build_session(f"tallyline {args.job}"), args)
    else:
        job.function()


def build_parser() -> argparse.ArgumentParser:
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        importlib.import_module(module.name)
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Run a batch or streaming job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.JOBS.items():
        description = inspect.getdoc(job.function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs.JOBS[args.job]
    param_types = _get_parameter_types(job)
    run = None
    if StreamRun in param_types.values():
        one_batch = args.batch_limit is None
        run = StreamRun(
            spark,
            args.output,
            Mode(args.mode),
            one_batch=one_batch,
            trigger_s=args.trigger_s,
        )

    injected = {SparkSession: spark, StreamRun: run}
    job_kwargs = {
        name: injected.get(param_type) or getattr(args, name)
        for name, param_type in param_types.items()
    }
    for name, source in job.inputs.items():
        address = job_kwargs[name]
        job_kwargs[name] = (
            source.stream(spark, address, args.batch_limit)
            if run
            else source.read(spark, address)
        )

    result = job.function(**job_kwargs)
    if run and run.mode is Mode.LIVE:
        if args.print and hasattr(result, "stream"):
            run.each_batch(
                "print",
                result.stream(),
                lambda batch_df, _: print_rows(batch_df, getattr(sys, args.print)),
            )
        run.wait()
    elif result is not None:
        _output_results(
            result if isinstance(result, DataFrame) else result.read(), args
        )


def _get_parameter_types(job: jobs.Job) -> dict[str, type]:
    hints = typing.get_type_hints(job.function)
    return {name: hints[name] for name in inspect.signature(job.function).parameters}


def _add_options(parser: argparse.ArgumentParser, job: jobs.Job) -> None:
    parameters = inspect.signature(job.function).parameters
    for name, param_type in _get_parameter_types(job).items():
        option = f"--{name.replace('_', '-')}"
        default = parameters[name].default
        if name in job.inputs:
            parser.add_argument(option, required=True, metavar="PATH")
        elif param_type is StreamRun:
            _add_stream_options(parser)
        elif param_type is not SparkSession:
            if isinstance(param_type, UnionType):
                (param_type,) = set(typing.get_args(param_type)) - {NoneType}
            if default is inspect.Parameter.empty:
                parser.add_argument(
                    option, required=True, **_OPTION_KWARGS_BY_TYPE[param_type]
                )
            else:
                parser.add_argument(
                    option,
                    default=default,
                    help="default: %(default)s",
                    **_OPTION_KWARGS_BY_TYPE[param_type],
                )
    result_group = parser.add_argument_group(
        "result", "Without one of these, the first rows are shown."
    )
    result_group.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    result_group.add_argument(
        "--print",
        choices=["stdout", "stderr"],
        help="print all rows; live, as they are appended",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="tables and checkpoints; reuse it to resume",
    )
    group.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.BACKLOG.value
    )
    group.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most files or Kafka messages per micro-batch",
    )
    group.add_argument(
        "--trigger-s",
        type=int,
        default=5,
        metavar="N",
        help="seconds between live micro-batches",
    )


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    if args.print:
        print_rows(df, getattr(sys, args.print))
    if not (args.save or args.print):
        df.show(truncate=False)
