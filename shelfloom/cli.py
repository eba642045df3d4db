"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.feature_datasets import DATASETS, RunFailed, build_feature_datasets
from shelfloom.jobs.ingest import ingest_catalog, ingest_reviews
from shelfloom.jobs.refresh import refresh_catalog, refresh_reviews
from shelfloom.plans import (
    features,
    graphs,
    incremental,
    ingestion,
    learning,
    quality,
    recommendations,
    reports,
    streams,
    text,
)
from shelfloom.session import session_builder
from shelfloom.settings import Settings
from shelfloom.sources.datasets import write_dataset
from shelfloom.streaming.feeds import read_lines_stream
from shelfloom.streaming.ingest import ingest_review_lines

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    ingestion,
    features,
    text,
    quality,
    reports,
    recommendations,
    graphs,
    incremental,
    streams,
    learning,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in ``plans``, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        arguments.run(spark, arguments)
    except (FileExistsError, FileNotFoundError, RunFailed) as error:
        log.error("%s failed: %s", arguments.command, error)
        return 1
    return 0


def _features(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the five feature datasets from the two raw JSON Lines inputs."""
    paths = (arguments.reviews, arguments.catalog, arguments.output)
    build_feature_datasets(
        spark, *paths, _build_settings(arguments), dict(arguments.max_files)
    )


def _ingest_reviews(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean raw reviews and write the 'reviews' dataset."""
    ingest_reviews(
        spark, arguments.source, arguments.output, _build_settings(arguments)
    )


def _ingest_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean a raw catalog and write the 'metadata' dataset."""
    ingest_catalog(
        spark, arguments.source, arguments.output, _build_settings(arguments)
    )


def _stream_reviews(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append reviews from new JSON Lines files to the 'reviews' dataset, exactly once."""
    lines = read_lines_stream(spark, arguments.source)
    settings = _build_settings(arguments)
    ingest_review_lines(
        lines, arguments.output, settings, arguments.interval
    ).awaitTermination()


def _refresh_reviews(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge review exports into the stored reviews and their product and user statistics."""
    paths = (arguments.initial, arguments.updates, arguments.output)
    refresh_reviews(spark, *paths, _build_settings(arguments))


def _refresh_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge catalog exports into the stored catalog and its document frequencies."""
    paths = (arguments.initial, arguments.updates, arguments.output)
    refresh_catalog(spark, *paths, _build_settings(arguments))


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in query on a directory of export tables, and write or show the result."""
    query = available_queries()[arguments.name]
    output = arguments.output
    options = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    result = query(spark, arguments.tables, **options)
    if output:
        write_dataset(result, f"{output}/results/{arguments.name}")
    else:
        result.show()


def _build_settings(arguments: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(arguments, field.name) for field in fields(Settings)}
    )


def _file_limit(argument: str) -> tuple[str, int]:
    dataset, _, limit = argument.partition("=")
    if dataset not in DATASETS or not limit.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected DATASET=N with one of {', '.join(DATASETS)}"
        )
    return dataset, int(limit)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    for field in fields(Settings):
        option = f"--{field.name.replace('_', '-')}"
        common.add_argument(
            option, type=field.type, default=field.default, help="(%(default)s)"
        )

    parser = argparse.ArgumentParser(prog="shelfloom")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, run: Callable, *path_args: str) -> argparse.ArgumentParser:
        job = commands.add_parser(
            name, parents=[common], help=run.__doc__, description=run.__doc__
        )
        for path_arg in path_args:
            job.add_argument(path_arg)
        job.set_defaults(run=run)
        return job

    add_job("features", _features, "reviews", "catalog", "output").add_argument(
        "--max-files", type=_file_limit, nargs="+", default=[], metavar="DATASET=N"
    )
    add_job("ingest-reviews", _ingest_reviews, "source", "output")
    add_job("ingest-catalog", _ingest_catalog, "source", "output")
    add_job("stream-reviews", _stream_reviews, "source", "output").add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    add_job("refresh-reviews", _refresh_reviews, "initial", "updates", "output")
    add_job("refresh-catalog", _refresh_catalog, "initial", "updates", "output")

    query = commands.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("tables")
    query.add_argument("--output")
    query.set_defaults(run=_query)
    commands.add_parser("list", help="Name and describe the ready-made queries.")
    return parser
