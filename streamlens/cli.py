"""Command-line interface: list jobs, run a job on stored tables, or run a live workload."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

import yaml

from streamlens.catalog import get_all_jobs
from streamlens.session import build_session
from streamlens.streaming.runs import stop_after_idle
from streamlens.streaming.settings import LiveSettings


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("streamlens").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("streamlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a job over a folder of tables")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, print some rows"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="an option of the job, such as folder=/runs/first or strict=true",
    )
    run_parser.set_defaults(command=_run_job)

    live_parser = subparsers.add_parser(
        "live", help="run the workload of a settings file on the wall clock"
    )
    live_parser.add_argument("settings", type=_load_settings, help="a YAML file")
    live_parser.add_argument(
        "--idle-ms", type=int, help="stop once the input has been silent this long"
    )
    live_parser.set_defaults(command=_run_live)
    return parser


def _parse_assignment(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, yaml.safe_load(value)


def _load_settings(path: str) -> LiveSettings:
    try:
        return LiveSettings.of(yaml.safe_load(Path(path).read_text()) or {})
    except (OSError, ValueError, yaml.YAMLError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    result_df = get_all_jobs()[args.job](
        build_session(), args.data_dir, **dict(args.set)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_live(args: argparse.Namespace) -> None:
    stop_condition = stop_after_idle(args.idle_ms) if args.idle_ms else None
    args.settings.execute(build_session(), stop_condition)
