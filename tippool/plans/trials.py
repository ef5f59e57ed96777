"""Dry runs: execute each job on a copy of a data directory's tables to preview its output.

The copy is a real warehouse in scratch space, and results are read back from it. The data
directory is never modified. Dates default to a fixed example so that runs are reproducible.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from tippool.functions.numbers import exact_sum, finite_or_null, nan_to_null
from tippool.functions.times import timestamp
from tippool.operators.pay.models import derive_models
from tippool.operators.pay.payouts import read_payouts
from tippool.plans.bootstrap import bootstrap
from tippool.plans.build import (
    build_payouts,
    build_summary,
    build_warehouse,
    read_stored_payouts,
)
from tippool.plans.close import DailyClose
from tippool.plans.compaction import compact_files, count_files
from tippool.plans.corrections import Corrections
from tippool.plans.extraction import extract, extract_step, quarantine
from tippool.plans.ingest import Ingest
from tippool.plans.payroll import export_payroll
from tippool.plans.publish import PAYOUT_TABLE
from tippool.plans.refresh import refresh_payouts
from tippool.schemas import VENUE_DAY_KEY, RAW_TABLES
from tippool.settings import GRATUITY_RATE, resolve_run_date
from tippool.sources.extract import DAILY_DATASETS, Sources, count_blocking_records
from tippool.sources.tables import read_table
from tippool.storage.scratch import materialize, create_scratch_folder
from tippool.storage.warehouse import Warehouse

RUN_DATE = date(2026, 3, 28)
BATCH_TIME = datetime(2026, 4, 13, 9)
BACKFILL_DATES = tuple(date(2026, 3, 22) + timedelta(days) for days in range(15))
REFRESH_CUTOFF = datetime(2026, 3, 23)
TODAY = date(2026, 4, 6)
SCHEDULED_RUNS = {"default": None, "override": " 2026-03-28 "}

# Each published model's layer and main measure.
_PUBLISHED_MODELS = {
    "stg_shifts": ("staging", "hours_worked"),
    "stg_daily_tips": ("staging", "total_tip_pool"),
    "stg_audit_log": ("staging", "hours_at_snapshot"),
    "int_daily_tip_pool": ("staging", "total_tip_pool"),
    "int_employee_daily_hours": ("staging", "hours_worked"),
    PAYOUT_TABLE: ("mart", "total_payout"),
}


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Warehouse:
    """Create a scratch warehouse with copies of the given raw tables."""
    warehouse = Warehouse.in_scratch(spark)
    bootstrap(warehouse, _read_history(spark, data_dir, tables))
    return warehouse


def bootstrap_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new warehouse twice from historical data and return stats by table and date."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_TABLES)
    bootstrap(warehouse, _read_history(spark, data_dir, RAW_TABLES))
    return (
        _union_raw_tables(warehouse, RAW_TABLES)
        .groupBy("table_name", "shift_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("venue_id").alias("venue_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def extract_shifts(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract valid shifts from every venue's current exports, optionally for a single date."""
    return _extract_dataset(spark, data_dir, "shifts", run_date, strict)


def extract_daily_tips(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract valid daily tips from every venue's current exports, optionally for a single date."""
    return _extract_dataset(spark, data_dir, "daily_tips", run_date, strict)


def scheduled_extract(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run both extract steps as a scheduler would, with and without a run date override."""
    warehouse = Warehouse.in_scratch(spark)
    sources = Sources.from_tables(spark, data_dir)
    reports = []
    for name, override in SCHEDULED_RUNS.items():
        for dataset in DAILY_DATASETS:
            counts = extract_step(
                warehouse, sources, dataset, resolve_run_date(override, today)
            )
            reports.append(counts.select(lit(name).alias("run_name"), "*"))
    return reduce(DataFrame.union, reports)


def strict_read_gate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each venue's strict load of the run date would fail on invalid records."""
    return count_blocking_records(Sources.from_tables(spark, data_dir), run_date)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the current exports' invalid records and return them with the failing values."""
    warehouse = Warehouse.in_scratch(spark)
    quarantine(
        warehouse, *map(Sources.from_tables(spark, data_dir).records, DAILY_DATASETS)
    )
    return warehouse.quarantine.read()


def load_raw_tables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the run date's shifts and tips from the source, and return both tables."""
    ingest = _create_ingest(spark, data_dir, DAILY_DATASETS, [run_date])
    ingest.load()
    return _union_raw_tables(ingest.warehouse, DAILY_DATASETS)


def capture_audit_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the run date's early clock-outs in the source to the audit log, and return the log."""
    ingest = _create_ingest(spark, data_dir, ["audit_log"], [run_date])
    ingest.capture()
    return ingest.warehouse.audit_log.read()


def full_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and audit the run date, and return control totals per venue-day."""
    ingest = _create_ingest(spark, data_dir, RAW_TABLES, [run_date])
    ingest.run()
    return compute_control_totals(ingest.warehouse)


def backfill_dates(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Load and audit multiple dates in one run, and return control totals per venue-day."""
    ingest = _create_ingest(spark, data_dir, RAW_TABLES, dates)
    ingest.backfill()
    return compute_control_totals(ingest.warehouse)


def ingest_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate recovery: interrupt an ingest between its two loads, restart it, then rerun it.

    Returns row counts by table, venue-day and attempt, where attempt 0 means pre-existing rows.
    """
    interrupted = _create_ingest(spark, data_dir, RAW_TABLES, [run_date])
    interrupted.read_sources()
    interrupted.load_shifts()
    restart_times = [BATCH_TIME + timedelta(minutes=minutes) for minutes in (5, 10)]
    for batch_time in restart_times:
        Ingest(interrupted.warehouse, interrupted.sources, [run_date], batch_time).run()

    batch_times = array(*map(timestamp, [BATCH_TIME, *restart_times]))
    attempt = coalesce(array_position(batch_times, col("loaded_at")), lit(0))
    return (
        _union_raw_tables(interrupted.warehouse, RAW_TABLES)
        .groupBy("table_name", *VENUE_DAY_KEY, attempt.cast("int").alias("attempt"))
        .agg(count("*").alias("row_count"))
    )


def daily_close(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily close end to end and return the stored payouts."""
    job = DailyClose(
        _create_ingest(spark, data_dir, RAW_TABLES, [run_date]), retry_after_seconds=0
    )
    job.run()
    return job.models.daily_payouts


def daily_payouts(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Build and return the payout table: each employee's share of the day's gratuity and tips."""
    models = derive_models(
        **_read_history(spark, data_dir, DAILY_DATASETS), rate=rate, by_date=True
    )
    return build_payouts(Warehouse.in_scratch(spark), models).daily_payouts


def publish_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the models, ingest the run date, and aggregate each model from a separate session.

    The views reflect the new load, while the payout table still reflects the earlier build.
    """
    ingest = _create_ingest(spark, data_dir, RAW_TABLES, [run_date])
    build_warehouse(ingest.warehouse)
    ingest.run()
    analyst_session, totals = spark.newSession(), []
    for model, (layer, measure) in _PUBLISHED_MODELS.items():
        df = analyst_session.table(f"{ingest.warehouse.name}_{layer}.{model}")
        grouped = df.groupBy(lit(model).alias("model"), *VENUE_DAY_KEY)
        totals.append(
            grouped.agg(
                count("*").alias("row_count"), _exact_sum(measure).alias("total")
            )
        )
    return reduce(DataFrame.union, totals)


def compact_audit_log(
    spark: SparkSession, data_dir: str, cutoff: date = RUN_DATE, num_appends: int = 3
) -> DataFrame:
    """Write the audit log in several appends, compact it, and return it with its file counts."""
    table = Warehouse.in_scratch(spark).audit_log
    snapshots = read_table(spark, data_dir, "audit_log")
    for bucket in range(num_appends):
        table.append(
            snapshots.filter(pmod(xxhash64("audit_id"), num_appends) == bucket)
        )
    before = count_files(table).selectExpr("shift_date", "files AS files_before")
    before = materialize(before, "files")
    compact_files(table, cutoff)
    after = count_files(table).selectExpr("shift_date", "files AS files_after")
    # The file counts have one row per date, so they are small enough to broadcast.
    joined_df = table.read().join(
        broadcast(before.join(after, "shift_date")), "shift_date"
    )
    return joined_df.select(*table.schema, "files_before", "files_after")


def incremental_payout_refresh(
    spark: SparkSession, data_dir: str, loaded_before: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Build the payouts as of a load time, refresh them with the later loads, and return them."""
    warehouse = Warehouse.in_scratch(spark)
    history = _read_history(spark, data_dir, DAILY_DATASETS)
    is_late = (col("loaded_at") >= timestamp(loaded_before)).eqNullSafe(True)
    bootstrap(warehouse, {name: df.filter(~is_late) for name, df in history.items()})
    refresh_payouts(warehouse)
    for name, df in history.items():
        warehouse.raw_table(name).append(df.filter(is_late))
    refresh_payouts(warehouse)
    return warehouse.daily_payouts.read()


def refresh_after_reload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload the run date and refresh its payouts: the daily close without a full rebuild."""
    ingest = _create_ingest(spark, data_dir, DAILY_DATASETS, [run_date])
    refresh_payouts(ingest.warehouse)
    ingest.load()
    refresh_payouts(ingest.warehouse)
    return read_stored_payouts(ingest.warehouse)


def replace_venue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the venue-days present in the source, and return shifts and tips."""
    corrections = _create_corrections(spark, data_dir, DAILY_DATASETS)
    corrections.replace_venue_days()
    return _union_raw_tables(corrections.warehouse, DAILY_DATASETS)


def shift_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source into the shifts table, and return each row with its merge action."""
    return (
        _create_corrections(spark, data_dir, ["shifts"])
        .upsert_shifts()
        .outcome()
        .drop("stored_rows")
    )


def tips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source into the daily tips table, and return one row per venue-day."""
    merged = (
        _create_corrections(spark, data_dir, ["daily_tips"]).upsert_tips().outcome()
    )
    return _replace_nan_with_null(merged).fillna({"stored_rows": 1})


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert employees from the latest roster files, and return each row with its merge action."""
    sources = Sources.from_files(read_table(spark, data_dir, "csv_files"))
    corrections = Corrections(
        create_scratch_warehouse(spark, data_dir, ["employees"]), sources
    )
    return corrections.upsert_roster().outcome().drop("stored_rows")


def weekly_payroll_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each employee's weekly hours and tips to CSV and read the files back."""
    return export_payroll(
        read_payouts(spark, data_dir), create_scratch_folder(spark, "payroll")
    )


def payout_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weekly summary of payouts by venue, by chain and overall."""
    venues = read_table(spark, data_dir, "venues")
    return build_summary(
        Warehouse.in_scratch(spark), read_payouts(spark, data_dir), venues
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each raw table's row count and the exact sum of its main measure per venue-day."""
    counts = {
        "shift_rows": "shifts",
        "tips_rows": "daily_tips",
        "audit_rows": "audit_log",
    }
    sums = {
        "supplied_hours": "hours_worked",
        "gross_sales": "gross_sales",
        "audit_hours": "hours_at_snapshot",
    }
    aggs = [
        count_if(col("table_name") == table).alias(name)
        for name, table in counts.items()
    ]
    aggs += [_exact_sum(column).alias(name) for name, column in sums.items()]
    return _union_raw_tables(warehouse, RAW_TABLES).groupBy(*VENUE_DAY_KEY).agg(*aggs)


def _exact_sum(column: str) -> Column:
    """Sum a column's finite values exactly at six decimal places, or return 0 if there are none."""
    return coalesce(exact_sum(finite_or_null(col(column)), 6), lit(0.0))


def _read_history(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in tables}


def _extract_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    run_date: date | None,
    strict: bool,
) -> DataFrame:
    sources = Sources.from_tables(spark, data_dir)
    dates = None if run_date is None else [run_date]
    extracts = extract(Warehouse.in_scratch(spark), sources, [dataset], dates, strict)
    return extracts[dataset].drop("record_id")


def _create_ingest(
    spark: SparkSession, data_dir: str, tables: Sequence[str], dates: Sequence[date]
) -> Ingest:
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    return Ingest(warehouse, Sources.from_tables(spark, data_dir), dates, BATCH_TIME)


def _create_corrections(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Corrections:
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    return Corrections(warehouse, Sources.from_tables(spark, data_dir), BATCH_TIME)


def _union_raw_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Union the given raw tables, labelling each row with its ``table_name``."""
    labelled_dfs = [
        warehouse.raw_table(name).read().selectExpr(f"'{name}' AS table_name", "*")
        for name in tables
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs
    )
    return _replace_nan_with_null(combined_df).selectExpr(
        "* EXCEPT (loaded_at)", "loaded_at"
    )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})
