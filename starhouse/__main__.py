"""CLI for schedulers: ``python -m starhouse run|report|sql|gates|repair|status|unused``.

The exit code is 0 on success and 1 on any failure.
"""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starhouse.cleaning.quarantine import read_rejects
from starhouse.config import GateLimits, Settings
from starhouse.plans.load import LoadRejectedError, read_star_schema
from starhouse.plans.repair import open_for_repair, repair
from starhouse.plans.run import open_lake, run_etl
from starhouse.plans.status import last_run_summary, order_history
from starhouse.plans.views import query_warehouse
from starhouse.quality.gates import QualityGateError, enforce_gates
from starhouse.reports.report import REPORT_TABLES, open_report, write_report
from starhouse.session import build_session
from starhouse.sources.delivery import SourceFileError

log = logging.getLogger("starhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (SourceFileError, LoadRejectedError, QualityGateError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings(
        limits=_gate_limits_from_args(args),
        publish_after_gates=args.publish_after_gates,
    )
    run_etl(spark, args.source, args.output, args.reset, settings)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = open_lake(spark, args.output)
    customers, products, orders, _ = read_star_schema(lake.warehouse)
    report = open_report(spark, f"{args.output}/report")
    write_report(report, customers, products, orders, read_rejects(lake.cleaned))
    log.info("report written to %s", report.path)
    for table in REPORT_TABLES:
        print(table)
        _print_rows(report.read(table))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_rows(
        query_warehouse(spark, open_lake(spark, args.output).warehouse.path, args.query)
    )


def _run_gates(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = open_lake(spark, args.output)
    warehouse = read_star_schema(lake.warehouse)
    rejects = read_rejects(lake.cleaned)
    log.info(
        "passed: %s",
        ", ".join(enforce_gates(warehouse, rejects, _gate_limits_from_args(args))),
    )


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = open_lake(spark, args.output)
    warehouse = open_for_repair(spark, lake.warehouse.path)
    for step in repair(
        warehouse, read_rejects(lake.cleaned), _gate_limits_from_args(args)
    ):
        if step.moved_rows:
            log.info("%s; moved %d rows to the quarantine", step.error, step.moved_rows)
    _run_gates(spark, args)


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = open_lake(spark, args.output)
    order_history(lake).orderBy("run_no", ascending=False).show(truncate=False)
    last_run_summary(lake).show(truncate=False)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for store in (
        *open_lake(spark, args.output),
        open_report(spark, f"{args.output}/report"),
    ):
        for folder in store.unused_folders():
            print(folder)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _gate_limits_from_args(args: argparse.Namespace) -> GateLimits:
    return GateLimits(
        args.min_customers, args.min_products, args.min_orders, args.min_rejects
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder that holds the job's tables"
    )
    limits_parser = argparse.ArgumentParser(add_help=False)
    for table in ("customers", "products", "orders", "rejects"):
        default = getattr(GateLimits, f"min_{table}")
        help_text = f"fewest {table} that pass the gates (default {default})"
        limits_parser.add_argument(
            f"--min-{table}", type=int, default=default, metavar="N", help=help_text
        )

    parser = argparse.ArgumentParser(prog="starhouse")
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser, limits_parser],
        help="extract, clean, load and gate",
    )
    run_parser.add_argument(
        "--source", required=True, help="folder that holds the delivered files"
    )
    run_parser.add_argument(
        "--reset", action="store_true", help="read every order file again"
    )
    run_parser.add_argument(
        "--publish-after-gates",
        action="store_true",
        help="hide the load unless all gates pass",
    )
    run_parser.set_defaults(command=_run)
    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the warehouse by table name"
    )
    sql_parser.add_argument(
        "query", help="Spark SQL, such as 'SELECT count(*) FROM fact_orders'"
    )
    sql_parser.set_defaults(command=_run_sql)
    for name, parents, command, help_text in (
        (
            "report",
            [output_parser],
            _run_report,
            "write the six tables of the analytics report",
        ),
        (
            "gates",
            [output_parser, limits_parser],
            _run_gates,
            "run the quality gates on the warehouse",
        ),
        (
            "repair",
            [output_parser, limits_parser],
            _run_repair,
            "quarantine the stored rows that fail the gates",
        ),
        (
            "status",
            [output_parser],
            _show_status,
            "show recent runs and where the last one's rows went",
        ),
        (
            "unused",
            [output_parser],
            _list_unused_folders,
            "list the data folders that no current table uses",
        ),
    ):
        subparsers.add_parser(name, parents=parents, help=help_text).set_defaults(
            command=command
        )
    return parser


if __name__ == "__main__":
    sys.exit(main())
