"""Run a corpus job on the full tables in a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gainboard.llm import queries
from gainboard.session import get_spark
from gainboard.sources.outputs import write_report

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.template_lines,
    queries.repeated_passages,
    queries.document_duplicates,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m gainboard.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="the folder that holds the tables as <name>.parquet",
        )
        job_parser.add_argument(
            "--output",
            required=True,
            help="where the result goes; an earlier one is set aside",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_report(args.job(get_spark(), args.data), args.output)


if __name__ == "__main__":
    main()
