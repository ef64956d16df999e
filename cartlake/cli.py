"""Command-line interface: ``python -m cartlake JOB DATE --lake URI``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from cartlake.dates import as_date
from cartlake.plans.jobs import describe_jobs, run_job
from cartlake.plans.lake import Lake
from cartlake.session import get_session

_LAYERS = ("inbox", "landing", "raw", "curated")
# Job-specific date options, derived from the load date when omitted.
_JOB_DATE_OPTIONS = {
    "train_before": "first day that the freight and delay models do not learn from",
    "first_monday": "first day that the demand forecast learns from",
    "first_day": "first day of the order backlog",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, validating its name and dates before starting Spark."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    layer_roots = [args[layer] for layer in _LAYERS]
    if not (args["lake"] or all(layer_roots)):
        parser.error("give --lake, or all of --inbox, --landing, --raw and --curated")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    run_job(
        Lake.under(
            get_session(args["job"]), args["lake"], *layer_roots, dict(args["manifest"])
        ),
        args["job"],
        args["date"],
        source=args["source"],
        file_format=args["format"],
        database=args["database"],
        resume=not args["start_over"],
        **{name: args[name] for name in _JOB_DATE_OPTIONS if args[name]},
    )


def _build_parser() -> argparse.ArgumentParser:
    jobs = describe_jobs()
    parser = argparse.ArgumentParser(
        prog="cartlake",
        description="Run one job of a marketplace data lake.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:33}{summary}" for name, summary in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", type=_parse_job_name, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "date", type=_parse_date, metavar="DATE", help="the date to process: YYYY-MM-DD"
    )
    parser.add_argument("--lake", help="folder that holds the lake's layers")
    for layer in _LAYERS:
        parser.add_argument(
            f"--{layer}", help=f"the {layer} folder (default: LAKE/{layer})"
        )
    parser.add_argument(
        "--manifest",
        type=_parse_export,
        nargs="+",
        default=[],
        metavar="TABLE=FILE",
        help="names of the exports in a date's inbox folder (default: TABLE.csv)",
    )
    parser.add_argument(
        "--source", help="archive or raw layer to report on (default: RAW)"
    )
    parser.add_argument(
        "--format", default="parquet", help="format of published reports"
    )
    parser.add_argument(
        "--database", help="catalog database in which to register reports"
    )
    parser.add_argument(
        "--start-over", action="store_true", help="do not resume a stopped refresh"
    )
    for name, help_text in _JOB_DATE_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_parse_date,
            metavar="DATE",
            help=help_text,
        )
    return parser


def _parse_job_name(name: str) -> str:
    if name not in describe_jobs():
        raise argparse.ArgumentTypeError(f"unknown job {name!r}; --help lists them")
    return name


def _parse_date(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_export(entry: str) -> tuple[str, str]:
    table, _, file_name = entry.partition("=")
    if not table or not file_name:
        raise argparse.ArgumentTypeError(
            f"invalid entry {entry!r}: expected TABLE=FILE"
        )
    return table, file_name
