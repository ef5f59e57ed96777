"""Extract each venue's latest CSV or spreadsheet exports into a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lower, struct

from tippool.functions.times import is_in_dates
from tippool.operators.skew.joins import bloom_semi_join
from tippool.schemas import CSV_FILES, QUARANTINE, SHEET_TABS
from tippool.settings import utc_now
from tippool.sources.csv_files import (
    ROSTER_FILE,
    SHIFTS_FILE,
    TIPS_FILE,
    read_roster_files,
    read_shift_files,
    read_tips_files,
)
from tippool.sources.folders import read_csv_folder, read_sheet_folder
from tippool.sources.records import ERROR_DETAIL_COLUMNS
from tippool.sources.sheets import SHIFTS_TAB, TIPS_TAB, read_shift_tabs, read_tips_tabs
from tippool.sources.tables import create_empty_df, read_table

# Datasets are named after their target raw tables. The roster ("employees") is a third dataset.
DAILY_DATASETS = ("shifts", "daily_tips")


@dataclass(frozen=True)
class Sources:
    """All delivered exports, plus the settings that select each venue's data source."""

    venues: DataFrame
    csv_files: DataFrame
    sheet_tabs: DataFrame
    shifts_tab: str = SHIFTS_TAB
    tips_tab: str = TIPS_TAB

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Load sources from the input tables in ``data_dir``."""
        table_names = ("venues", "csv_files", "sheet_tabs")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def from_files(cls, csv_files: DataFrame) -> "Sources":
        """Build CSV-only sources for the venues in ``csv_files``."""
        venues = csv_files.selectExpr("venue_id", "'csv' AS data_source").distinct()
        return cls(
            venues, csv_files, create_empty_df(csv_files.sparkSession, SHEET_TABS)
        )

    @classmethod
    def from_tabs(cls, sheet_tabs: DataFrame) -> "Sources":
        """Build spreadsheet-only sources for the venues in ``sheet_tabs``."""
        venues = sheet_tabs.selectExpr("venue_id", "'sheets' AS data_source").distinct()
        return cls(
            venues, create_empty_df(sheet_tabs.sparkSession, CSV_FILES), sheet_tabs
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        source_type: str = "csv",
        venue_id: int | None = None,
    ) -> "Sources":
        """Load exports under ``root``: saved tabs if ``source_type`` is ``sheets``, else CSV files.

        Raises ``FileNotFoundError`` if there are none, since an empty load would delete the run
        date's data.
        """
        is_sheets = source_type.lower() == "sheets"
        read_folder = read_sheet_folder if is_sheets else read_csv_folder
        exports = read_folder(spark, root, venue_id).filter("venue_id IS NOT NULL")
        if exports.isEmpty():
            raise FileNotFoundError(
                f"{root} holds no {source_type} exports of any venue"
            )
        return cls.from_tabs(exports) if is_sheets else cls.from_files(exports)

    def records(self, dataset: str) -> DataFrame:
        """Return all valid and invalid records from a dataset's latest exports."""
        if dataset == "employees":
            rosters = read_roster_files(self._current_files(ROSTER_FILE, venues=None))
            return add_record_keys(rosters, dataset)
        read_files, file_name, read_tabs, tab_name = {
            "shifts": (read_shift_files, SHIFTS_FILE, read_shift_tabs, self.shifts_tab),
            "daily_tips": (read_tips_files, TIPS_FILE, read_tips_tabs, self.tips_tab),
        }[dataset]
        uses_sheets = lower("data_source").eqNullSafe("sheets")
        files = self._current_files(file_name, self.venues.filter(~uses_sheets))
        tabs = self._current_tabs(tab_name, self.venues.filter(uses_sheets))
        csv_records = add_record_keys(read_files(files), dataset)
        return csv_records.unionByName(
            add_record_keys(read_tabs(tabs, tab_name), dataset)
        )

    def rows(self, dataset: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Return valid records from a dataset's latest exports, optionally filtered by date."""
        return filter_valid_records(self.records(dataset), dates)

    def last_delivery(self) -> datetime:
        """Return the latest export's arrival time, or the current UTC time if there is none."""
        times = self.csv_files.select("received_at").union(
            self.sheet_tabs.select("fetched_at")
        )
        return times.agg(F.max("received_at")).first()[0] or utc_now()

    def _current_files(self, file_name: str, venues: DataFrame | None) -> DataFrame:
        versions = self.csv_files.filter(col("file_name") == file_name)
        return _get_latest_exports(
            versions, ["venue_id", "folder"], "received_at", "file_id", venues
        )

    def _current_tabs(self, tab_name: str, venues: DataFrame) -> DataFrame:
        versions = self.sheet_tabs.filter(col("tab_name") == tab_name)
        return _get_latest_exports(
            versions, ["venue_id"], "fetched_at", "fetch_id", venues
        )


def _get_latest_exports(
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    venues: DataFrame | None,
) -> DataFrame:
    """Return the latest export per key, ranking on metadata to avoid shuffling outdated content."""
    latest = versions.groupBy(*keys).agg(
        expr(f"max(({time_col}, {id_col})).{id_col} AS {id_col}")
    )
    if venues is not None:
        latest = latest.join(venues, "venue_id", "semi")
    return bloom_semi_join(versions, latest, id_col)


def add_record_keys(records: DataFrame, dataset: str) -> DataFrame:
    """Key parsed records by ``source``, ``export_id`` and ``row_no``, and add the dataset name."""
    is_csv = "file_id" in records.columns
    source, id_col = ("csv", "file_id") if is_csv else ("sheets", "fetch_id")
    return records.selectExpr(
        f"'{source}' AS source",
        f"{id_col} AS export_id",
        "*",
        f"'{dataset}' AS dataset",
    ).drop(id_col, "folder", "received_at")


def filter_valid_records(
    records: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return records that passed validation, optionally filtered by date."""
    valid = records.filter("bad_column IS NULL").drop(
        "dataset", "bad_column", *ERROR_DETAIL_COLUMNS
    )
    return valid if dates is None else valid.filter(is_in_dates(dates))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records that failed validation, in the quarantine table schema."""
    return records.filter("bad_column IS NOT NULL").select(*QUARANTINE)


def blocks_strict_read(dates: Sequence[date] | None) -> Column:
    """Return a predicate for records that fail a strict read of ``dates`` (all dates if None).

    Any invalid spreadsheet record blocks the read. Invalid CSV records on other dates are
    tolerated, provided their date and clock-in are blank or parseable.
    """
    is_rejected = isnotnull("bad_column")
    if dates is None:
        return is_rejected
    blocks_all_dates = expr("source = 'sheets' OR garbled_time")
    return is_rejected & (blocks_all_dates | is_in_dates(dates))


def count_blocking_records(sources: Sources, run_date: date) -> DataFrame:
    """Count the records that would block a strict load of the run date, per venue and dataset."""
    counts = {
        "records": F.count("*"),
        "rejected": F.count("bad_column"),
        "blocking": count_if(blocks_strict_read([run_date])),
    }
    counts_struct = struct(*[count.alias(name) for name, count in counts.items()])
    venues = sources.venues.select("venue_id")
    for dataset in DAILY_DATASETS:
        venue_stats = (
            sources.records(dataset)
            .groupBy("venue_id")
            .agg(counts_struct.alias(dataset))
        )
        venues = venues.join(venue_stats, "venue_id", "left")
    may_load = " AND ".join(
        f"coalesce({dataset}.blocking, 0) = 0" for dataset in DAILY_DATASETS
    )
    return (
        venues.withColumn("may_load", expr(may_load))
        .unpivot(["venue_id", "may_load"], DAILY_DATASETS, "dataset", "tally")
        .selectExpr(
            "venue_id",
            "dataset",
            *[f"coalesce(tally.{name}, 0) AS {name}" for name in counts],
            "may_load",
        )
    )
