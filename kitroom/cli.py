"""Command-line interface: ``python -m kitroom JOB ...`` runs a job with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from kitroom.plans import (
    archive,
    audits,
    feeds,
    insights,
    loading,
    lookups,
    numbering,
    reporting,
    team_report,
    transfers,
    upkeep,
)
from kitroom.scratch import scratch_scope
from kitroom.session import session_builder
from kitroom.streaming import aggregates, capacity, intake, pairing, replay
from kitroom.streaming import transfers as transfer_stream

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    loading,
    archive,
    feeds,
    numbering,
    audits,
    reporting,
    transfers,
    team_report,
    insights,
)
_STREAMING_MODULES = (intake, aggregates, capacity, pairing, transfer_stream, replay)
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
}


def get_registered_jobs() -> dict[str, Job]:
    """Return all player registry jobs, keyed by name."""
    return discover_jobs(*_BATCH_MODULES, *_STREAMING_MODULES, lookups, upkeep)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__.get("return") is DataFrame
    }


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kitroom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered`` (default: the registry jobs) and save or show its result."""
    offered = offered or get_registered_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig()
    logging.getLogger("kitroom").setLevel(logging.INFO)
    spark = session_builder(f"kitroom {job.__name__}").getOrCreate()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
            result_df = spark.read.parquet(output_path)
        if num_rows:
            result_df.show(num_rows, truncate=False)
