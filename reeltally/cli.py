"""Build quality-checked Bronze, Silver and Gold tables of movie ratings."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from reeltally.context import RunContext
from reeltally.errors import DataQualityError
from reeltally.plans.drops import archive_source
from reeltally.plans.medallion import csv_source, publish_medallion, run_medallion
from reeltally.registry import all_jobs
from reeltally.sources.archives import read_archives
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a source is missing or a quality gate fails."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _run_pipeline and bool(options.ratings) != bool(
        options.movies
    ):
        parser.error("--ratings and --movies go together")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    try:
        options.command(options)
    except DataQualityError as error:
        print(f"Data quality error: {error}", file=sys.stderr)
        return 1
    except SparkRuntimeException as error:
        # Strict-mode cast errors are raised inside a task, so they surface as Spark exceptions.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        print(f"Data quality error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="build the four layers and print the run's summary"
    )
    run_parser.set_defaults(command=_run_pipeline)
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--ratings", help="ratings CSV file or folder")
    source_group.add_argument(
        "--archives", help="zip file, folder or glob holding both CSV files"
    )
    run_parser.add_argument("--movies", help="movies CSV file or folder")
    run_parser.add_argument("--output", required=True, help="root folder of the layers")
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed number"
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="finish a stopped run of this id"
    )
    mode_group.add_argument(
        "--gate-first",
        action="store_true",
        help="publish to a warehouse only if the gates pass",
    )
    # Airflow exports these environment variables to its tasks.
    run_parser.add_argument("--dag-id", default=os.environ.get("AIRFLOW_CTX_DAG_ID"))
    run_parser.add_argument(
        "--run-id", default=os.environ.get("AIRFLOW_CTX_DAG_RUN_ID")
    )
    run_parser.add_argument(
        "--scheduled-at",
        type=datetime.fromisoformat,
        default=os.environ.get("AIRFLOW_CTX_EXECUTION_DATE") or None,
    )
    run_parser.add_argument("--trigger-source")

    job_parser = subparsers.add_parser(
        "job", help="run one job over a folder of stored feeds"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="folder with ratings.parquet and the rest"
    )
    job_parser.add_argument(
        "--output", help="new Parquet folder for the result; else it is shown"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("reeltally").getOrCreate()


def _run_pipeline(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    output = ParquetFolders(spark, options.output)
    context = RunContext.create(
        trigger_source=options.trigger_source,
        run_id=options.run_id,
        scheduled_at=options.scheduled_at,
        dag_id=options.dag_id,
    )
    if options.archives:
        archives = read_archives(spark, options.archives)
        source = archive_source(
            archives, options.archives, output, strict=options.strict
        )
    else:
        source = csv_source(
            spark, options.ratings, options.movies, strict=options.strict
        )
    if options.gate_first:
        report = publish_medallion(source, Warehouse(spark, options.output), context)
    else:
        report = run_medallion(source, output, context, resume=options.resume)
    print(json.dumps(report.summary(), default=datetime.isoformat, indent=2))


def _run_job(options: argparse.Namespace) -> None:
    result = all_jobs()[options.name](_get_spark_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")
