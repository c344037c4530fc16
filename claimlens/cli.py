"""Command-line interface with a subcommand per query, plus commands for stored results."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlens import catalog
from claimlens.functions.text import format_doubles
from claimlens.plans.claim_store import ClaimStore
from claimlens.plans.ingest import IngestedTable
from claimlens.plans.publish import load_marts
from claimlens.reports import pages
from claimlens.reports.headlines import TREND_METRICS
from claimlens.session import start_session
from claimlens.sources import schemas
from claimlens.sources.csv_files import csv_writer

ResultTables = Mapping[str, DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each result table."""
    args = build_parser().parse_args(argv)
    try:
        results = args.run(start_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"claimlens: {error}") from error
    for title, df in results.items():
        print(title)
        format_doubles(df).show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with an option for each keyword argument of a query."""
    parser = argparse.ArgumentParser(
        prog="claimlens", description="Retailer deduction analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print of each table"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("report", _report, _report).add_argument("marts_dir")

    dashboard_parser = add_command("dashboard", _dashboard, _dashboard)
    dashboard_parser.add_argument("marts_dir")
    dashboard_parser.add_argument(
        "--metric", choices=TREND_METRICS, default=TREND_METRICS[0]
    )
    dashboard_parser.add_argument("--reason-code")
    dashboard_parser.add_argument(
        "--only-anomalies", action=argparse.BooleanOptionalAction, default=True
    )

    ingest_parser = add_command("ingest", _ingest, _ingest)
    ingest_parser.add_argument(
        "table", choices=["fact_deductions", "fact_shipments", "fact_promotions"]
    )
    ingest_parser.add_argument("landing_dir")
    ingest_parser.add_argument("output_dir")

    add_command("compact", _compact, _compact).add_argument("store_dir")

    for name, query in catalog.queries().items():
        _add_query_arguments(add_command(name, _run_query, query), query)
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.set_defaults(query=query)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--save", metavar="NEW_DIR", help="store the whole result there"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    for name, default in _get_query_options(query).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        elif isinstance(default, tuple):
            parser.add_argument(flag, default=default, nargs="+")
        elif query.__annotations__[name] in (date, date | None):
            parser.add_argument(flag, default=default, type=date.fromisoformat)
        elif default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(flag, default=default, type=type(default))


def _get_query_options(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    options = {name: getattr(args, name) for name in _get_query_options(args.query)}
    result = args.query(spark, args.data_dir, **options)
    if not args.save:
        return {args.query.__name__: result}
    writer = (
        csv_writer(result) if args.format == "csv" else result.write.format("parquet")
    )
    writer.save(args.save)
    return {}


def _report(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    """Build the management report from published marts."""
    return pages.report(load_marts(spark, args.marts_dir))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    """Build the dashboard tables from published marts."""
    marts = load_marts(spark, args.marts_dir)
    return pages.dashboard(marts, args.metric, args.reason_code, args.only_anomalies)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    """Ingest new CSV files from a landing directory, quarantining invalid lines."""
    table = IngestedTable(spark, args.output_dir, schemas.TABLES[args.table])
    table.load_folder(args.landing_dir)
    return {"Lines per file": table.receipt(), "Lines set aside": table.rejected()}


def _compact(spark: SparkSession, args: argparse.Namespace) -> ResultTables:
    """Compact merged revisions into the table maintained by upsert_deductions."""
    ClaimStore(spark, args.store_dir).compact()
    return {}
