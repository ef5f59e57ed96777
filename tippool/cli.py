"""Command-line interface with one subcommand per job, so any scheduler can run them."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tippool import queries, settings
from tippool.operators.quality.checks import CHECKS, find_failing_rows
from tippool.plans import build
from tippool.plans.bootstrap import bootstrap
from tippool.plans.close import RETRY_AFTER_SECONDS, DailyClose, check_models
from tippool.plans.compaction import TARGET_FILE_BYTES, compact_files
from tippool.plans.corrections import Corrections
from tippool.plans.extraction import BadRecords, extract
from tippool.plans.ingest import Ingest
from tippool.plans.payroll import export_payroll
from tippool.plans.refresh import refresh_payouts
from tippool.schemas import RAW_TABLES
from tippool.session import session_builder
from tippool.sources.extract import DAILY_DATASETS, Sources
from tippool.sources.sheets import SHIFTS_TAB, TIPS_TAB
from tippool.sources.tables import read_table
from tippool.storage.files import Location
from tippool.storage.table import IncompleteWriteError
from tippool.storage.warehouse import DEFAULT_NAME, Warehouse
from tippool.streaming.audit import start_clockout_audit
from tippool.streaming.feeds import read_inbox_stream
from tippool.streaming.files import delivered_shifts, start_file_ingest
from tippool.streaming.payouts import compact_payouts, start_payouts
from tippool.streaming.timeclock import TimeClock

log = logging.getLogger(__name__)

EXIT_CHECKS_FAILED = 3
EXIT_BAD_RECORDS = 4
EXIT_PARTIAL_WRITE = 5

_CHECKS_BY_NAME = {check.name: check for check in CHECKS}
_CORRECTIONS = {
    "venue-days": Corrections.replace_venue_days,
    "shifts": Corrections.upsert_shifts,
    "tips": Corrections.upsert_tips,
    "roster": Corrections.upsert_roster,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tippool").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return args.run(spark, args) or 0
    except BadRecords as exc:
        log.error("Nothing was written: %s", exc)
        return EXIT_BAD_RECORDS
    except IncompleteWriteError as exc:
        log.error("%s", exc)
        return EXIT_PARTIAL_WRITE


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create missing layers and raw tables, seeding them from a data directory."""
    history = {
        name: read_table(spark, args.history, name)
        for name in (*RAW_TABLES, "employees")
        if args.history
        and (
            name in RAW_TABLES
            or Location(spark, f"{args.history}/{name}.parquet").exists()
        )
    }
    bootstrap(_create_warehouse(spark, args), history)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Validate one source dataset and count the run date's rows without loading them."""
    dates = None if args.all_dates else [args.date or settings.default_run_date()]
    warehouse = _create_warehouse(spark, args)
    extract(warehouse, _create_sources(spark, args), [args.dataset], dates, args.strict)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one date partition in the raw shifts and tips tables."""
    _create_ingest(spark, args).load()


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Append a date's early clock-outs to the audit log."""
    _create_ingest(spark, args).capture()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a date and capture its early clock-outs."""
    _create_ingest(spark, args).run()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest multiple dates in one run."""
    _create_ingest(
        spark, args, [day for date_range in args.dates for day in date_range]
    ).backfill()


def _run_daily_close(spark: SparkSession, args: Namespace) -> int:
    """Run the full daily pipeline: ingest, build and check."""
    daily_close = DailyClose(
        _create_ingest(spark, args), args.rate, args.tolerance_cents, args.retry_after
    )
    return 0 if daily_close.run().passed else EXIT_CHECKS_FAILED


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Apply late-arriving and updated source rows by replacing venue-days or upserting by key."""
    warehouse = _create_warehouse(spark, args)
    corrections = Corrections(
        warehouse, _create_sources(spark, args), args.batch_time, args.strict
    )
    _CORRECTIONS[args.what](corrections)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild the payout table and register the views and tables in the catalog."""
    build.build_warehouse(_create_warehouse(spark, args), args.rate)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally rebuild payouts for venue-days that changed since their last build."""
    refresh_payouts(_create_warehouse(spark, args), args.rate)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Complete the partition swaps of interrupted corrections, refreshes and compactions."""
    for table in _create_warehouse(spark, args).batch_tables():
        table.recover()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact old partitions of the audit log or the streaming tables (stop the streams first)."""
    warehouse = _create_warehouse(spark, args)
    if args.what == "audit-log":
        compact_files(warehouse.audit_log, args.before, args.target_bytes)
    else:
        delivered_shifts(warehouse).compact(args.before)
        compact_payouts(warehouse, args.before)
        TimeClock(warehouse).compact(args.before)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality checks on the stored tables, or list one check's failing rows."""
    warehouse = _create_warehouse(spark, args)
    models = build.read_warehouse_models(warehouse, args.rate)
    models = replace(models, daily_payouts=build.read_stored_payouts(warehouse))
    if args.list:
        _write_or_show(
            find_failing_rows(models, _CHECKS_BY_NAME[args.list], args.tolerance_cents),
            args,
        )
        return 0
    return (
        0 if check_models(models, args.tolerance_cents).passed else EXIT_CHECKS_FAILED
    )


def _export_payroll(spark: SparkSession, args: Namespace) -> None:
    """Export the stored payouts as weekly CSV files."""
    export_payroll(
        build.read_stored_payouts(_create_warehouse(spark, args)),
        args.folder,
        args.week,
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard summary from the stored payouts."""
    warehouse = _create_warehouse(spark, args)
    venues_df = read_table(spark, args.tables, "venues")
    build.build_summary(warehouse, build.read_stored_payouts(warehouse), venues_df)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table name>."""
    warehouse = _create_warehouse(spark, args)

    def read_stream(table_name: str) -> DataFrame:
        return read_inbox_stream(
            spark, f"{args.inbox}/{table_name}", table_name, args.files_per_batch
        )

    if args.job == "audit":
        query = start_clockout_audit(
            warehouse, read_stream("shifts"), args.expected_hours, args.every
        )
    elif args.job == "files":
        query = start_file_ingest(warehouse, read_stream("csv_files"), args.every)
    elif args.job == "payouts":
        query = start_payouts(
            warehouse,
            read_stream("shifts"),
            read_stream("daily_tips"),
            args.rate,
            args.every,
        )
    else:
        clock = TimeClock(warehouse, args.expected_hours)
        query = clock.start(read_stream("clock_punches"), every=args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or dry-run a job against a data directory."""
    query = getattr(queries, args.name)
    date_kwargs = {
        name: vars(args)[name] for name in ("run_date", "cutoff") if vars(args)[name]
    }
    if unsupported_args := date_kwargs.keys() - signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} takes no {' or '.join(sorted(unsupported_args))}"
        )
    _write_or_show(query(spark, args.tables, **date_kwargs), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _create_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.tables:
        sources = Sources.from_tables(spark, args.tables)
    elif args.sheets:
        sources = Sources.from_folder(spark, args.sheets, "sheets", args.venue_id)
    else:
        sources = Sources.from_folder(spark, args.csv, "csv", args.venue_id)
    return replace(sources, shifts_tab=args.shifts_tab, tips_tab=args.tips_tab)


def _create_ingest(
    spark: SparkSession, args: Namespace, dates: Sequence[date] = ()
) -> Ingest:
    return Ingest(
        _create_warehouse(spark, args),
        _create_sources(spark, args),
        dates or [args.date or settings.default_run_date()],
        expected_hours=args.expected_hours,
        strict=args.strict,
    )


def _parse_date_range(text: str) -> list[date]:
    """Parse a single date or an inclusive ``FIRST..LAST`` range into a list of dates."""
    bounds = [date.fromisoformat(bound) for bound in text.split("..", 1)]
    if bounds[-1] < bounds[0]:
        raise ArgumentTypeError(f"{text} ends before it starts")
    return [
        bounds[0] + timedelta(offset)
        for offset in range((bounds[-1] - bounds[0]).days + 1)
    ]


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--name", default=DEFAULT_NAME, help="the prefix of its catalog databases"
    )
    rules_group = parser.add_argument_group("business rules")
    rules_group.add_argument("--rate", type=float, default=settings.GRATUITY_RATE)
    rules_group.add_argument(
        "--expected-hours", type=float, default=settings.EXPECTED_HOURS
    )
    rules_group.add_argument(
        "--tolerance-cents", type=int, default=settings.TOLERANCE_CENTS
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_argument_group("source")
    format_group = source_group.add_mutually_exclusive_group(required=True)
    format_group.add_argument(
        "--tables", help="a data folder with venues, csv_files and sheet_tabs"
    )
    format_group.add_argument("--csv", help="a folder tree of CSV files")
    format_group.add_argument("--sheets", help="a folder tree of tabs saved as JSON")
    source_group.add_argument(
        "--venue-id", type=int, help="the venue of a tree without a venue level"
    )
    source_group.add_argument("--shifts-tab", default=SHIFTS_TAB)
    source_group.add_argument("--tips-tab", default=TIPS_TAB)
    source_group.add_argument(
        "--strict", action="store_true", help="stop on bad records"
    )


def _add_date_option(parser: ArgumentParser) -> None:
    help_text = f"default: ${settings.RUN_DATE_ENV_VAR}, else yesterday"
    parser.add_argument("--date", type=date.fromisoformat, help=help_text)


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for all rows; default: show the first"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tippool", description="Share pooled tips among staff."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    ingest_options = (_add_warehouse_options, _add_source_options)
    add_command("bootstrap", _bootstrap, _add_warehouse_options).add_argument(
        "--history"
    )
    subparser = add_command("extract", _extract, *ingest_options, _add_date_option)
    subparser.add_argument("dataset", choices=DAILY_DATASETS)
    subparser.add_argument(
        "--all-dates", action="store_true", help="count the rows of every date"
    )
    add_command("load", _load, *ingest_options, _add_date_option)
    add_command("capture", _capture, *ingest_options, _add_date_option)
    add_command("ingest", _ingest, *ingest_options, _add_date_option)
    subparser = add_command("backfill", _backfill, *ingest_options)
    subparser.add_argument(
        "dates", nargs="+", type=_parse_date_range, help="dates, or spans FIRST..LAST"
    )
    subparser = add_command(
        "close", _run_daily_close, *ingest_options, _add_date_option
    )
    subparser.add_argument(
        "--retry-after", type=float, default=RETRY_AFTER_SECONDS, help="seconds"
    )
    subparser = add_command("correct", _correct, *ingest_options)
    subparser.add_argument("what", choices=_CORRECTIONS)
    subparser.add_argument(
        "--batch-time", type=datetime.fromisoformat, help="default: last delivery"
    )
    add_command("build", _build, _add_warehouse_options)
    add_command("refresh", _refresh, _add_warehouse_options)
    add_command("recover", _recover, _add_warehouse_options)
    subparser = add_command("compact", _compact, _add_warehouse_options)
    subparser.add_argument("what", choices=["audit-log", "streams"])
    subparser.add_argument(
        "--before", type=date.fromisoformat, required=True, help="the cutoff date"
    )
    subparser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    subparser = add_command("check", _check, _add_warehouse_options, _add_output_option)
    subparser.add_argument("--list", choices=_CHECKS_BY_NAME, metavar="CHECK")
    subparser = add_command("payroll", _export_payroll, _add_warehouse_options)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--week", type=date.fromisoformat, action="append", help="its Monday"
    )
    subparser = add_command("summarise", _summarise, _add_warehouse_options)
    subparser.add_argument(
        "--tables", required=True, help="a data folder with the venues"
    )
    subparser = add_command("stream", _stream, _add_warehouse_options)
    subparser.add_argument("job", choices=["audit", "files", "payouts", "punches"])
    subparser.add_argument("--inbox", required=True)
    subparser.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and end"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser = add_command("query", _query, _add_output_option)
    subparser.add_argument("name", choices=queries.__all__, metavar="NAME")
    subparser.add_argument(
        "--tables", required=True, help="a data folder, or WAREHOUSE/raw"
    )
    subparser.add_argument(
        "--run-date", type=date.fromisoformat, help="for trials of daily jobs"
    )
    subparser.add_argument(
        "--cutoff", type=date.fromisoformat, help="for forecasts and estimates"
    )
    return parser
