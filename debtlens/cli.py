"""CLI: `python -m debtlens <command> ...` or `spark-submit debtlens/__main__.py ...`."""

import argparse
import logging
import tomllib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from debtlens.indicators import HEADLINE_INDICATORS, get_output_names
from debtlens.plans.analysis import run_analysis, run_sheet_analysis
from debtlens.plans.csv_folder import run_csv_analysis
from debtlens.plans.definitions import Definitions
from debtlens.plans.incremental import refresh_analysis
from debtlens.queries import catalog
from debtlens.session import build_session
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs
from debtlens.streaming.borrowing import ForeignCurrencyService
from debtlens.streaming.revisions import CurrentCells, InputReadiness, RevisionActivity
from debtlens.streaming.submissions import SheetAnalysis

STREAM_JOBS = {
    "current-cells": CurrentCells,
    "revision-activity": RevisionActivity,
    "input-readiness": InputReadiness,
    "fc-service": ForeignCurrencyService,
    "sheet-analysis": SheetAnalysis,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path, or list the available queries."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:30} {query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("debtlens").setLevel(logging.INFO)
        print(options.run(build_session(), options))


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> str:
    options.analysis(
        spark, options.input, options.output, options.run_id, options.definitions
    )
    return ResultTable(spark, f"{options.output}/panel").last_written()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    series = list(
        dict.fromkeys(
            [*HEADLINE_INDICATORS, *get_output_names(options.definitions.formulas)]
        )
    )
    refresh_analysis(
        Inputs(spark, options.input), options.output, series, options.definitions
    )
    return f"{options.output}/results"


def _run_query(spark: SparkSession, options: argparse.Namespace) -> str:
    result_df = catalog()[options.name](spark, options.input)
    result_df.write.format(options.format).option("header", "true").save(options.output)
    return options.output


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> str:
    job = STREAM_JOBS[options.job](Inputs(spark, options.input), options.output)
    job.start(options.watch, options.every).awaitTermination()
    return job.results.path


def _read_definitions(path: str) -> Definitions:
    with open(path, "rb") as file:
        return Definitions(**tomllib.load(file))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="debtlens", description="Public debt analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the available queries")

    analyse = subparsers.add_parser(
        "analyse", help="publish the complete panel; resumes if stopped"
    )
    source_group = analyse.add_mutually_exclusive_group()
    for flag, job, help_text in (
        (
            "--from-sheets",
            run_sheet_analysis,
            "use the table of sheets, not the ledgers",
        ),
        (
            "--from-csv",
            run_csv_analysis,
            "use series/, rates.csv and profiles.csv in the input",
        ),
    ):
        source_group.add_argument(
            flag, dest="analysis", action="store_const", const=job, help=help_text
        )
    analyse.set_defaults(analysis=run_analysis)
    analyse.add_argument(
        "--run-id", help="the run to start or resume (default: by input files)"
    )

    refresh = subparsers.add_parser(
        "refresh", help="recompute the entities that have changed"
    )
    for subparser in (analyse, refresh):
        subparser.add_argument(
            "--definitions",
            type=_read_definitions,
            default=Definitions(),
            help="TOML file with short_term_rate, extra_series, [replacing] and [formulas]",
        )

    query = subparsers.add_parser(
        "query", help="write the result of one query to a new folder"
    )
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="as shown by 'list'"
    )
    query.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )

    stream = subparsers.add_parser(
        "stream", help="keep a table current from arriving files"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--watch", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes' (default: catch up once and stop)"
    )

    handlers = {
        analyse: _run_analysis,
        refresh: _run_refresh,
        query: _run_query,
        stream: _run_stream,
    }
    for subparser, handler in handlers.items():
        subparser.add_argument("input", help="folder with the input tables")
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(run=handler)
    return parser
