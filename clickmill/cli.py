"""Command-line interface: ``python -m clickmill JOB --option VALUE ...``.

Each job in ``jobs`` is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from clickmill import jobs
from clickmill.runtime import build_session
from clickmill.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_cli_argument(
    parser: argparse.ArgumentParser, setting: inspect.Parameter
) -> None:
    flag = "--" + setting.name.replace("_", "-")
    arg_type = setting.annotation if setting.annotation in (int, float) else str
    if setting.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif setting.default is setting.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        nargs = "+" if isinstance(setting.default, tuple) else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=setting.default,
            help="default: %(default)s",
        )


def _index_jobs_by_command(offered: Sequence[Callable]) -> dict[str, Callable]:
    return {job.__name__.replace("_", "-"): job for job in offered}


def build_parser(offered: Sequence[Callable], program: str) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Start a job by name.")
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in _index_jobs_by_command(offered).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for setting in _get_job_parameters(job):
            _add_cli_argument(subparser, setting)
        if inspect.signature(job).return_annotation is StreamJob:
            subparser.add_argument(
                "--checkpoint",
                required=True,
                help="the folder that holds the job's progress",
            )
            subparser.add_argument(
                "--interval",
                default=DEFAULT_TRIGGER_INTERVAL,
                help="default: %(default)s",
            )
            subparser.add_argument(
                "--once",
                action="store_true",
                help="process what has arrived, then stop",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Sequence[Callable] = jobs.ALL_JOBS,
    program: str = "clickmill",
) -> None:
    """Parse the command-line arguments and run the selected job from ``offered``."""
    args = build_parser(offered, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"{program} {args.command}")
    job = _index_jobs_by_command(offered)[args.command]
    result = job(
        spark,
        **{
            setting.name: getattr(args, setting.name)
            for setting in _get_job_parameters(job)
        },
    )
    if not isinstance(result, StreamJob):
        return
    if args.once:
        result.drain(args.checkpoint)
    else:
        result.start(args.checkpoint, args.interval).awaitTermination()
