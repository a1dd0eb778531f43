"""CLI for routine jobs. Run with ``python -m titlemill HOME COMMAND`` or spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.text import clean_title, tidy_title
from titlemill.plans.analysis import views
from titlemill.plans.exports.formats import write_json_lines, write_text_dump
from titlemill.plans.intake import archive, health, raw, typed
from titlemill.plans.intake.drain import drain_folder
from titlemill.plans.intake.folder import (
    ImportOptions,
    import_folder,
    find_lingering_files,
)
from titlemill.plans.intake.housekeeping import AGE_LIMIT
from titlemill.plans.intake.large_delivery import import_delivery
from titlemill.plans.intake.staging import Staging
from titlemill.plans.warehouse.feeds import load_feed, withdraw_drops
from titlemill.plans.warehouse.increments import load_new_drops
from titlemill.plans.warehouse.loads import append_new_rows, build_warehouse
from titlemill.plans.warehouse.model import Warehouse
from titlemill.plans.warehouse.retention import VERSION_RETENTION, find_unused_parts
from titlemill.plans.warehouse.startup import initialise_tables
from titlemill.session import get_spark_session
from titlemill.streaming.watch import WATCH_INTERVAL, watch_and_load, watch_folder

# Longer reports are truncated in the console, with a notice. ``--output`` writes the full report.
MAX_PRINTED_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job against the staging area and warehouse in the home folder."""
    args = _build_parser().parse_args(argv)
    spark = get_spark_session(args.command)
    staging = Staging(spark, f"{args.home}/staging", args.staging_namespace)
    warehouse = Warehouse(spark, f"{args.home}/warehouse", args.warehouse_namespace)

    match args.command:
        case "start":
            base_titles = (
                spark.read.parquet(args.base_titles) if args.base_titles else None
            )
            initialise_tables(staging, warehouse, base_titles, args.reset)
        case "import":
            import_folder(args.folder, staging, _build_import_options(args)).groupBy(
                "outcome"
            ).count().show()
        case "import-parts":
            _show_report(import_delivery(args.path, staging))
        case "watch" if args.load:
            watch_and_load(
                args.folder,
                staging,
                warehouse,
                _build_import_options(args),
                args.interval,
            ).awaitTermination()
        case "watch":
            watch_folder(
                args.folder, staging, _build_import_options(args), args.interval
            ).awaitTermination()
        case "drain":
            _output_reports(
                args,
                states=drain_folder(args.folder, staging, _build_import_options(args)),
            )
        case "restore":
            print(
                f"Restored {archive.restore_files(staging, args.folder, args.where)} files."
            )
        case "reclean":
            raw.land_archived_files(staging)
            raw.republish(staging, tidy_title if args.trim_again else clean_title)
        case "import-typed":
            raw.land_archived_files(staging)
            typed.import_typed_from_raw(staging.read(raw.RAW_RECORDS), staging)
            _output_reports(
                args,
                files=typed.read_typed_log(staging.current()).orderBy(
                    F.desc("drop_id")
                ),
            )
        case "show-typed":
            _output_reports(
                args, rows=typed.read_typed_table(staging.current(), args.table)
            )
        case "stale":
            _output_reports(
                args,
                files=find_lingering_files(
                    args.folder, staging, args.older_than
                ).orderBy(F.desc("age_hours")),
            )
        case "health":
            daily_metrics = health.compute_daily_feed_metrics(staging.log()).orderBy(
                F.desc("silent_since"), F.desc("day")
            )
            _output_reports(
                args,
                days=daily_metrics,
                failing=health.find_unresolved_failures(staging.log()).orderBy(
                    F.desc("drop_id")
                ),
            )
        case "load" if args.new:
            print(f"Loaded {load_new_drops(staging, warehouse)} new files.")
        case "load" if args.feed is not None:
            if not load_feed(staging, args.feed, warehouse):
                raise SystemExit(f"There is no staging table {args.feed}.")
        case "load":
            load = build_warehouse if args.replace else append_new_rows
            load(staging.spread_loads(), warehouse)
        case "withdraw":
            withdraw_drops(
                spark.createDataFrame(zip(args.drop_ids), "drop_id bigint"),
                staging,
                warehouse,
            )
        case "analyse":
            views.create_views(warehouse, related_title=args.related_title)
            _show_report(views.read_views(warehouse))
        case "export":
            export = write_text_dump if args.array_text else write_json_lines
            export(staging.loads(), args.folder)
        case "unused":
            unused_parts = find_unused_parts(staging, args.keep).union(
                find_unused_parts(warehouse, args.keep)
            )
            for folder, size_bytes in unused_parts.toLocalIterator():
                print(size_bytes, folder, sep="\t")


def _show_report(report: DataFrame) -> None:
    report.show(MAX_PRINTED_ROWS, truncate=False)


def _output_reports(args: argparse.Namespace, **reports: DataFrame) -> None:
    for name, report in reports.items():
        if args.output:
            report.write.parquet(f"{args.output}/{name}")
        else:
            _show_report(report)


def _build_import_options(args: argparse.Namespace) -> ImportOptions:
    return ImportOptions(settle=args.settle, replace=args.replace, archive=args.archive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="titlemill",
        description="From CSV deliveries to a warehouse of job titles.",
    )
    parser.add_argument(
        "home", help="shared folder that holds the staging area and the warehouse"
    )
    parser.add_argument("--staging-namespace", default="staging")
    parser.add_argument("--warehouse-namespace", default="datawarehouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    duration_kwargs = {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    }

    start_parser = subparsers.add_parser(
        "start", help="create the namespaces and tables that are absent"
    )
    start_parser.add_argument(
        "--base-titles", metavar="PATH", help="Parquet rows for an empty job_titles"
    )
    start_parser.add_argument(
        "--reset", action="store_true", help="make the warehouse tables anew"
    )

    import_parser = subparsers.add_parser(
        "import", help="import what is new in a landing folder"
    )
    watch_parser = subparsers.add_parser(
        "watch", help="keep importing the files that arrive in a landing folder"
    )
    drain_parser = subparsers.add_parser(
        "drain",
        help="import and archive a folder, and list the files that can be cleared",
    )
    drain_parser.set_defaults(archive=True)
    for subparser in (import_parser, watch_parser, drain_parser):
        subparser.add_argument("folder")
        subparser.add_argument(
            "--settle",
            **duration_kwargs,
            default=ImportOptions.settle,
            help="how long a file must lie still",
        )
        subparser.add_argument(
            "--replace",
            action="store_true",
            help="let a file's new version replace its old rows",
        )
    for subparser in (import_parser, watch_parser):
        subparser.add_argument(
            "--archive", action="store_true", help="keep a compressed copy of each file"
        )
    watch_parser.add_argument(
        "--interval",
        **duration_kwargs,
        default=WATCH_INTERVAL,
        help="the time between two looks",
    )
    watch_parser.add_argument(
        "--load", action="store_true", help="carry each import on into the warehouse"
    )

    import_parts_parser = subparsers.add_parser(
        "import-parts", help="import a folder of CSV parts as one delivery"
    )
    import_parts_parser.add_argument("path")

    restore_parser = subparsers.add_parser(
        "restore", help="write archived files to a new folder, byte for byte"
    )
    restore_parser.add_argument("folder")
    restore_parser.add_argument(
        "--where",
        default="true",
        help="an SQL condition on drop_id, file_path or modified_at",
    )

    reclean_parser = subparsers.add_parser(
        "reclean", help="clean the archived files again and replace their staged rows"
    )
    reclean_parser.add_argument(
        "--trim-again",
        action="store_true",
        help="also trim titles once punctuation has gone",
    )

    import_typed_parser = subparsers.add_parser(
        "import-typed", help="import archived CSV files of any layout into typed tables"
    )
    show_typed_parser = subparsers.add_parser(
        "show-typed", help="report the rows of a typed table"
    )
    show_typed_parser.add_argument("table")

    health_parser = subparsers.add_parser(
        "health", help="report the feeds' days and the files that still fail"
    )
    stale_parser = subparsers.add_parser(
        "stale", help="report the old files that still lie in a landing folder"
    )
    stale_parser.add_argument("folder")
    stale_parser.add_argument("--older-than", **duration_kwargs, default=AGE_LIMIT)
    for subparser in (
        drain_parser,
        import_typed_parser,
        show_typed_parser,
        health_parser,
        stale_parser,
    ):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole report below this folder, as Parquet",
        )

    load_parser = subparsers.add_parser(
        "load", help="add the staged titles and pairs that the warehouse lacks"
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--feed", metavar="NAME", help="read only this staging table"
    )
    mode_group.add_argument(
        "--new",
        action="store_true",
        help="read only the files imported since the last such load",
    )
    mode_group.add_argument(
        "--replace",
        action="store_true",
        help="give up the warehouse's rows and build it from staging",
    )

    withdraw_parser = subparsers.add_parser(
        "withdraw", help="take imported files back from staging and the warehouse"
    )
    withdraw_parser.add_argument("drop_ids", metavar="DROP_ID", type=int, nargs="+")

    analyse_parser = subparsers.add_parser(
        "analyse", help="create the analysis views and print them"
    )
    analyse_parser.add_argument(
        "--related-title",
        default=views.MANAGER,
        help="the title that manager_titles is about",
    )

    export_parser = subparsers.add_parser(
        "export", help="write all that is staged to a new folder, as JSON lines"
    )
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--array-text",
        action="store_true",
        help="write Parquet in the older, all-text form",
    )

    unused_parser = subparsers.add_parser(
        "unused", help="print the folders that only old table versions need"
    )
    unused_parser.add_argument(
        "--keep",
        **duration_kwargs,
        default=VERSION_RETENTION,
        help="how long old versions stay readable",
    )
    return parser


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    main()
