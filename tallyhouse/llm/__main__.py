"""Run one corpus job: `python -m tallyhouse.llm <job> <input folder> <output folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse import build_session
from tallyhouse.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm",
        description="Jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument("input", help="the folder of Parquet tables")
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
