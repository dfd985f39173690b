"""Command line for the batch jobs: build, validate-data, report and export-web.

Each command starts (or joins) a Spark session, runs one job over a folder of stored input
tables and exits 0 on success, 1 when the job's own check fails (an invalid delivery, a
closed gate).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from creditlens.operators import controls, loss
from creditlens.plans import report, warehouse
from creditlens.sources import deliveries, tables


def _session() -> SparkSession:
    return SparkSession.builder.appName("creditlens").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, help_text in (
        ("build", "build, gate and publish the warehouse"),
        ("validate-data", "check every delivered file against the input contract"),
        ("report", "write the executive credit review"),
        ("export-web", "write the dashboard bundle"),
        ("export-csv", "write every mart as a CSV file"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=True, help="output folder or file")
        if name == "validate-data":
            p.add_argument("--no-profile", action="store_true", help="skip the deep record profile")
    args = parser.parse_args(argv)
    spark = _session()
    try:
        if args.command == "build":
            counts = warehouse.build_warehouse(
                spark, tables.clean_tape(spark, args.tables), tables.scenarios(spark, args.tables), args.out
            )
            counts.show(truncate=False)
        elif args.command == "validate-data":
            result = deliveries.validate_data(
                tables.tape_files(spark, args.tables), tables.file_manifest(spark, args.tables),
                profile=not args.no_profile,
            )
            ok = deliveries.write_validation_report(result, args.out)
            result.orderBy("path").show(200, truncate=False)
            return 0 if ok else 1
        elif args.command == "report":
            tbl = warehouse.lazy_tables(tables.loan_tape(spark, args.tables), tables.scenarios(spark, args.tables))
            report.executive_credit_review(spark, tbl, args.out)
        elif args.command == "export-web":
            tbl = warehouse.lazy_tables(tables.clean_tape(spark, args.tables), tables.scenarios(spark, args.tables))
            warehouse.dashboard_bundle(spark, tbl, args.out)
        elif args.command == "export-csv":
            tbl = warehouse.lazy_tables(tables.clean_tape(spark, args.tables), tables.scenarios(spark, args.tables))
            warehouse.export_mart_csv(spark, tbl, args.out).show(truncate=False)
    except (controls.GateClosed, warehouse.ContractError, loss.ScenarioError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

