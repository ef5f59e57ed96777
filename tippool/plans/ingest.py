"""Load full business dates into the raw tables and snapshot their early clock-outs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tippool.functions.times import timestamp
from tippool.operators.audit.clockouts import (
    find_early_clockouts,
    create_audit_snapshots,
)
from tippool.plans.bootstrap import bootstrap
from tippool.plans.extraction import extract
from tippool.settings import EXPECTED_HOURS, default_run_date, utc_now
from tippool.sources.extract import DAILY_DATASETS, Sources
from tippool.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Step = Callable[[], object]


@dataclass
class Ingest:
    """An ingest run for the given business dates, defaulting to yesterday.

    Loads are idempotent because they overwrite their date partitions for all venues. The audit log
    is append-only: every run adds its own snapshots, and retries within a run add no duplicates.
    """

    warehouse: Warehouse
    sources: Sources
    dates: Sequence[date] = field(default_factory=lambda: [default_run_date()])
    batch_time: datetime = field(default_factory=utc_now)
    expected_hours: float = EXPECTED_HOURS
    strict: bool = False
    written: dict[str, int] = field(default_factory=dict, init=False)
    _extracts: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def steps(self) -> list[Step]:
        """Return the steps of a full run in order. Each can be retried independently."""
        return [
            self.read_sources,
            self.load_shifts,
            self.load_tips,
            self.append_snapshots,
        ]

    def run(self) -> dict[str, int]:
        """Load shifts and tips, append audit snapshots and return written row counts by table."""
        for step in self.steps():
            step()
        return self.written

    def load(self) -> dict[str, int]:
        """Load shifts and tips without capturing audit snapshots."""
        self.read_sources()
        self.load_shifts()
        self.load_tips()
        return self.written

    def capture(self) -> dict[str, int]:
        """Snapshot the source's early clock-outs without loading shifts or tips."""
        self.read_sources(["shifts"])
        self.append_snapshots()
        return self.written

    def backfill(self) -> dict[date, dict[str, int]]:
        """Run a full ingest, reading the source once, and return row counts by date and table."""
        self.run()
        labelled_dfs = [
            df.select("shift_date", lit(name).alias("table_name"))
            for name, df in {**self._extracts, "audit_log": self._snapshots()}.items()
        ]
        counts = (
            reduce(DataFrame.union, labelled_dfs)
            .groupBy("shift_date", "table_name")
            .count()
        )
        report = {day: dict.fromkeys(self.written, 0) for day in sorted(self.dates)}
        for day, name, count in counts.collect():
            report[day][name] = count
        for day, row_counts in report.items():
            log.info("Backfilled %s: %s", day, row_counts)
        return report

    def read_sources(self, datasets: Sequence[str] = DAILY_DATASETS) -> None:
        """Extract and validate the sources before creating any missing raw tables."""
        self._extracts = extract(
            self.warehouse, self.sources, datasets, self.dates, self.strict
        )
        bootstrap(self.warehouse)

    def load_shifts(self) -> None:
        self._replace_dates("shifts")

    def load_tips(self) -> None:
        self._replace_dates("daily_tips")

    def append_snapshots(self) -> None:
        """Append audit snapshots, keyed by source record ID so that retries are idempotent."""
        snapshots = self._snapshots()
        count = snapshots.count()
        if count:
            self.warehouse.audit_log.append_new(snapshots, ["audit_id"], self.dates)
        self._report("audit_log", count)

    def _snapshots(self) -> DataFrame:
        clockouts = find_early_clockouts(self._extracts["shifts"], self.expected_hours)
        return create_audit_snapshots(
            clockouts, timestamp(self.batch_time), col("record_id")
        )

    def _replace_dates(self, name: str) -> None:
        df = self._extracts[name].withColumn("loaded_at", timestamp(self.batch_time))
        self._report(
            name, self.warehouse.raw_table(name).replace_dates(df, self.dates).rows
        )

    def _report(self, name: str, row_count: int) -> None:
        self.written[name] = row_count
        log.info("Wrote %d rows to %s", row_count, name)
