"""Command-line interface: run a job, load the warehouse, update a stream, or run a SQL query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs import all_jobs, jobs_by_subject
from farelane.ml.isotonic import IsotonicCurve
from farelane.plans.warehouse.layers import Warehouse
from farelane.plans.warehouse.publishing import load
from farelane.plans.warehouse.views import analysis_views
from farelane.reporting import LOGGER
from farelane.session import build_session
from farelane.sources.catalog import Database, register_views
from farelane.sources.files import FORMATS_BY_NAME
from farelane.streaming.feeds import Feed
from farelane.streaming.playcounts import update_totals
from farelane.streaming.replies import update_replies
from farelane.streaming.rides import update_clean_rides

# Default input file format for each stream.
STREAM_FORMATS = {"rides": "csv", "playcounts": "text", "replies": "json"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list())
        return
    if error := _validate_options(options):
        parser.error(error)

    logging.basicConfig(format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    result_df = options.action(build_session(settings=dict(options.conf)), options)
    if options.save:
        FORMATS_BY_NAME[options.save_as].write(result_df, options.save)
    else:
        result_df.show(options.rows, truncate=40)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return all_jobs()[options.job](spark, options.data_dir, **dict(options.parameters))


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = Database(spark, options.database, options.table_format)
    return load(Warehouse(spark, options.root, options.one_row_per_line), database)


def _update_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    file_format = FORMATS_BY_NAME[options.form or STREAM_FORMATS[options.stream]]
    feed = Feed(options.root, file_format, options.files_per_batch)
    if options.stream == "replies":
        return update_replies(spark, feed, IsotonicCurve.load(options.model))
    return {"rides": update_clean_rides, "playcounts": update_totals}[options.stream](
        spark, feed
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    register_views(analysis_views(spark, options.data_dir, options.statement))
    return spark.sql(options.statement)


def _format_job_list() -> str:
    lines = []
    for subject, jobs in jobs_by_subject().items():
        lines.append(subject)
        lines += (
            f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs.items()
        )
    return "\n".join(lines)


def _validate_options(options: argparse.Namespace) -> str | None:
    """Return an error message if the options are invalid. Runs before the Spark session starts."""
    if (
        options.command == "update"
        and options.stream == "replies"
        and not options.model
    ):
        return "the replies need --model"
    if options.command == "run":
        valid_params = list(inspect.signature(all_jobs()[options.job]).parameters)[2:]
        if unknown_params := [
            name for name, _ in options.parameters if name not in valid_params
        ]:
            return f"{options.job} takes the parameters {valid_params}, not {unknown_params}"
    return None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write all of it to a new folder instead"
    )
    common.add_argument("--save-as", choices=FORMATS_BY_NAME, default="parquet")
    common.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        default=[],
        help="a Spark setting, KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and what they do")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_job, "run a job on the tables in a folder")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="the folder with the tables, each as NAME.parquet"
    )
    run_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="JSON or plain text",
    )

    load_parser = add_command(
        "load", _load_warehouse, "build clean, joined and catalog tables from ROOT/raw"
    )
    load_parser.add_argument("root")
    load_parser.add_argument(
        "--database", default="ride_warehouse", help="is dropped and made anew"
    )
    load_parser.add_argument("--table-format", default="parquet")
    load_parser.add_argument(
        "--one-row-per-line",
        action="store_true",
        help="lets several tasks read one raw file",
    )

    update_parser = add_command(
        "update",
        _update_stream,
        "bring ROOT/table up to date with the files in ROOT/inbox",
    )
    update_parser.add_argument("stream", choices=STREAM_FORMATS)
    update_parser.add_argument("root")
    update_parser.add_argument(
        "--form", choices=FORMATS_BY_NAME, help="of the arriving files"
    )
    update_parser.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch
    )
    update_parser.add_argument("--model", help="the folder of a saved duration model")

    sql_parser = add_command(
        "sql", _run_sql, "query the clean tables, the raw_ ones, joined and joined_all"
    )
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("statement")
    return parser
