"""Run one text job over a stored corpus."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reeltally.registry import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs(["llm"])
    parser = argparse.ArgumentParser(prog="reeltally.llm", description=__doc__)
    parser.add_argument("name", choices=jobs)
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(parser.prog).getOrCreate()
    jobs[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
