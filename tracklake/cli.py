"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs import Job, all_jobs
from tracklake.publishing.layers import count_rows_by_dataset, run_layers
from tracklake.session import build_session
from tracklake.sources.broker import TRANSACTION_TOPIC
from tracklake.sources.database import Database
from tracklake.sources.text_formats import read_csv_lines
from tracklake.streaming.arrivals import stream_landing_files
from tracklake.streaming.transactions import consume_topic


def layers(
    spark: SparkSession,
    catalog_folder: str,
    saved_folder: str,
    out: str,
    run_date: date | None = None,
    url: str | None = None,
) -> DataFrame:
    """Build all lake layers from folders of raw catalog and library files."""
    database = Database.at(spark, url) if url else None
    lines = read_csv_lines(spark, catalog_folder)
    file_stream = stream_landing_files(spark, saved_folder)
    return count_rows_by_dataset(
        run_layers(lines, file_stream, out, run_date, database)
    )


def consume(
    spark: SparkSession,
    servers: str,
    out: str,
    topic: str = TRANSACTION_TOPIC,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the Kafka transaction topic, resuming from the last checkpoint."""
    return consume_topic(spark, servers, out, topic, interval).result()


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _argument_options(annotation: type) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    arg_type = (get_args(annotation) or [annotation])[0]
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            arg_type, arg_type
        )
    }


def build_parser(commands: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with positional arguments for required parameters and options for the rest."""
    parser = argparse.ArgumentParser(prog="tracklake")
    subcommands = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in commands.items():
        doc = inspect.getdoc(job)
        command = subcommands.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **kwargs)
            elif parameter.name == "out":
                command.add_argument(
                    "--out", required=True, help="the root folder of the lake"
                )
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                help_text = f"default: {parameter.default}"
                command.add_argument(
                    option, default=parameter.default, help=help_text, **kwargs
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="store the result in a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show the first rows of its result."""
    commands = {"layers": layers, "consume": consume, **all_jobs()}
    arguments = vars(build_parser(commands).parse_args(argv))
    job = commands[arguments.pop("command")]
    save_path = arguments.pop("save")
    result = job(spark or build_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
        result = result.sparkSession.read.parquet(save_path)
    result.show()
