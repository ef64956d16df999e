"""Run one corpus operator over a whole corpus, and store its record of each document."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import get_session

JOBS = (
    queries.packed_token_files,
    queries.balanced_shards,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.predicted_languages,
    queries.bpe_round_trip,
    queries.personal_data,
    queries.warc_round_trip,
    queries.simhash_components,
    queries.token_counts,
)
_OPTIONS = {
    "folder": (str, "new folder in which to keep the files that the job writes"),
    "end_id": (int, "token id that ends each document"),
    "n_shards": (int, "number of shards"),
    "limit": (int, "most tokens that a document may have without being flagged"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("target")
    job(get_session(job.__name__), **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m cartlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="folder of the corpus's Parquet tables")
        subparser.add_argument("target", help="new folder for the records, as Parquet")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, help_text = _OPTIONS[parameter.name]
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
    return parser
