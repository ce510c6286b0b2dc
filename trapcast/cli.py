"""Command-line interface for running the four end-to-end jobs or any query by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from trapcast.audit import DataQualityError
from trapcast.jobs import centered, lagged, same_day, scoring
from trapcast.jobs.inputs import Inputs
from trapcast.operators.splits import DEFAULT_SEED
from trapcast.queries.catalog import QUERIES

log = logging.getLogger(__name__)

_OPTIONS = {
    "weather": {"required": True, "help": "the weather reports"},
    "results": {"required": True, "help": "the tested batches to learn from"},
    "requests": {"required": True, "help": "the rows to score"},
    "model": {
        "required": True,
        "help": "a saved logistic model, or saved trees, network or SVM",
    },
    "dictionaries": {
        "help": "the dictionaries saved with a model of the centered features"
    },
    "own-statistics": {
        "action": "store_true",
        "help": "fill and scale by the requests' statistics instead of the model's",
    },
    "output": {"required": True, "help": "the folder to write under"},
    "file-format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "the format of the weather, results and requests",
    },
    "stations": {
        "help": "a Parquet station list; by default the built-in two stations"
    },
    "species-flags": {
        "help": "a Parquet species dictionary; by default the built-in one"
    },
    "strict": {
        "action": "store_true",
        "help": "stop at faulty input instead of warning",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of the random split",
    },
    "single-file": {
        "action": "store_true",
        "help": "write each CSV output as one part file",
    },
    "below": {
        "action": "store_true",
        "help": "decide True below the cut instead of above it",
    },
    "renumber": {
        "action": "store_true",
        "help": "write the ids 1 to n instead of the requests'",
    },
}

_COMMON_OPTIONS = ("weather", "output", "file-format", "stations", "strict")
_JOBS = {
    "same-day": (same_day.run, ("results", "species-flags", "seed")),
    "lagged": (
        lagged.run,
        ("results", "requests", "species-flags", "seed", "single-file", "below"),
    ),
    "centered": (centered.run, ("results", "requests", "single-file", "renumber")),
    "score": (
        scoring.run,
        (
            "requests",
            "model",
            "dictionaries",
            "own-statistics",
            "species-flags",
            "single-file",
            "below",
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trapcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"trapcast {command}").getOrCreate()
    try:
        if command == "query":
            _run_query(spark, **options)
        else:
            input_options = {
                field.name: options.pop(field.name, None) for field in fields(Inputs)
            }
            run_job, _ = _JOBS[command]
            run_job(spark, Inputs(**input_options), **options)
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_query(spark: SparkSession, name: str, data_dir: str, save: str | None) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trapcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (run_job, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_docstring_summary(run_job).replace("%", "%%")
        )
        for option in (*_COMMON_OPTIONS, *options):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run one query over a data folder."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="a new folder for the result; by default it is shown"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
