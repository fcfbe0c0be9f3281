"""Command-line interface: ``python -m treadline <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Iterable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession

from treadline import catalog
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star, publish_views
from treadline.session import build_session
from treadline.sources.tables import Tables, Warehouse
from treadline.warehouse.calendar_days import build_calendar
from treadline.warehouse.demo_data import DemoDataGenerator, Volumes
from treadline.warehouse.load import count_rows, load_tables

# Errors caused by invalid arguments or data. The first line of the message is enough to diagnose them.
_INPUT_ERRORS = (
    ValueError,
    FileNotFoundError,
    AnalysisException,
    IllegalArgumentException,
    SparkRuntimeException,
)

# argparse options by parameter type annotation. Parameters of other types are not exposed and keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool | None": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def demo(
    spark: SparkSession,
    output_dir: str,
    as_of: date | None = None,
    rows: Sequence[str] = (),
) -> DataFrame:
    """Create a warehouse of synthetic data for the three years up to the as-of date (default: today).

    Set row counts with, for example, --rows sales_orders=1000000 tire_telemetry=50000000.
    """
    row_counts = {
        table: int(count) for table, count in _parse_assignments(rows).items()
    }
    supported_tables = [field.name for field in fields(Volumes)]
    if not set(row_counts) <= set(supported_tables):
        raise ValueError(f"row counts can be set for {', '.join(supported_tables)}")
    warehouse = Warehouse(spark, output_dir)
    load_tables(
        warehouse,
        DemoDataGenerator(
            build_calendar(spark, as_of or date.today()), Volumes(**row_counts)
        ).tables(),
    )
    return count_rows(warehouse)


def metrics(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Sequence[str] = (),
) -> DataFrame:
    """Query sales metrics grouped by the given dimensions.

    Add filters with, for example, --where year=2024 store_type=Company,Dealer.
    """
    filters = {
        dimension: values.split(",")
        for dimension, values in _parse_assignments(where).items()
    }
    result_df = SALES_MODEL.query(Star.at(spark, data_dir), names, by, filters)
    return result_df.orderBy(*by) if by else result_df


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the published views, the sales_model view and the core_* tables."""
    publish_views(Tables(spark, data_dir))
    SALES_MODEL.publish(spark, "sales_model")
    return spark.sql(statement)


def main(
    argv: Sequence[str] | None = None, commands: Iterable[catalog.Job] = ()
) -> None:
    """Parse the arguments and run the selected command. ``commands`` defaults to the built-in commands and jobs."""
    parser = _build_parser(commands or (demo, metrics, sql, *catalog.jobs().values()))
    options = vars(parser.parse_args(argv))
    command, num_rows, save_path, file_format = (
        options.pop(name) for name in ("command", "show", "save", "format")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("treadline").setLevel(logging.INFO)
    try:
        result_df = command(
            build_session(
                options.pop("master"), _parse_assignments(options.pop("conf"))
            ),
            **options,
        )
        if save_path:
            result_df.write.format(file_format).option("header", True).save(save_path)
        else:
            result_df.show(num_rows, truncate=False)
    except _INPUT_ERRORS as exc:
        parser.exit(2, f"treadline: {str(exc).partition(os.linesep)[0]}\n")


def _build_parser(jobs: Iterable[catalog.Job]) -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    base_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder instead"
    )
    base_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    base_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    base_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="treadline", description="Tire sales, sensor and warranty analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__,
            parents=[base_parser],
            help=catalog.get_job_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(command=job)
        for name, parameter in inspect.signature(job).parameters.items():
            arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation)
            if arg_options is not None and parameter.default is parameter.empty:
                subparser.add_argument(name, **arg_options)
            elif arg_options is not None:
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if not all("=" in assignment for assignment in assignments):
        raise ValueError(f"expected NAME=VALUE, got {' '.join(assignments)}")
    return dict(assignment.split("=", 1) for assignment in assignments)
