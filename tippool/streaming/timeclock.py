"""Ingest time-clock webhooks and incrementally update shifts, alerts and hourly counts.

All tables are partitioned by punch date, so duplicates land in the same partition. A punch affects
only its own hour and the employee's preceding day, so only those are recomputed and written.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from tippool.functions.times import is_in_dates, timestamp
from tippool.operators.skew.joins import skew_join
from tippool.operators.timeclock.punches import (
    assemble_shifts,
    count_by_hour,
    find_missing_clockouts,
    validate_punches,
)
from tippool.plans.compaction import compact_files
from tippool.schemas import EMPLOYEE_KEY
from tippool.session import run_concurrently
from tippool.settings import EXPECTED_HOURS, MAX_SHIFT_HOURS
from tippool.storage.files import Location
from tippool.storage.revisions import RevisedTable, venue_filter
from tippool.storage.table import collect_distinct_dates
from tippool.storage.warehouse import Warehouse
from tippool.streaming.feeds import for_each_batch, replay

OUTPUTS = ("shifts", "alerts", "counts")

_EMPLOYEE_PUNCH_DATE_KEY = (*EMPLOYEE_KEY, "punch_date")
_VENUE_HOUR_KEY = ("venue_id", "punch_date", "hour_start")

_PUNCHES_SCHEMA = {
    "punch_id": "bigint",
    "venue_id": "bigint",
    "employee_name": "string",
    "shift_date": "date",
    "punch_type": "string",
    "punched_at": "timestamp_ntz",
    "is_mid_shift_clockout": "boolean",
    "delay_seconds": "double",
    "bad_column": "string",
    "punch_date": "date",
}
_SHIFTS_SCHEMA = {
    "punch_id": "bigint",
    "venue_id": "bigint",
    "shift_date": "date",
    "employee_name": "string",
    "clock_in": "timestamp_ntz",
    "clock_out": "timestamp_ntz",
    "is_mid_shift_clockout": "boolean",
    "hours_at_snapshot": "double",
    "is_early": "boolean",
    "punch_date": "date",
}
_ALERTS_SCHEMA = {
    "punch_id": "bigint",
    "venue_id": "bigint",
    "employee_name": "string",
    "clock_in": "timestamp_ntz",
    "due_at": "timestamp_ntz",
    "punch_date": "date",
}
_COUNTS_SCHEMA = {
    "venue_id": "bigint",
    "hour_start": "timestamp_ntz",
    "clock_ins": "bigint",
    "clock_outs": "bigint",
    "mid_shift_clockouts": "bigint",
    "punch_date": "date",
}


@dataclass(frozen=True)
class _Punches:
    """Valid punches, with their distinct dates and a venue predicate for pruning scans."""

    rows: DataFrame
    dates: list[date]
    of_venues: Column

    @classmethod
    def of(cls, df: DataFrame) -> "_Punches":
        return cls(df, collect_distinct_dates(df, "punch_date"), venue_filter(df))


class TimeClock:
    """The streaming job for clock punches and the warehouse tables it maintains."""

    def __init__(self, warehouse: Warehouse, expected_hours: float = EXPECTED_HOURS):
        make_table = partial(warehouse.table, date_column="punch_date")
        self.warehouse = warehouse
        self.expected_hours = expected_hours
        self.punches = make_table(
            "raw/punches", _PUNCHES_SCHEMA, sorted_by=["venue_id"]
        )
        self.rejected = make_table("staging/rejected_punches", _PUNCHES_SCHEMA)
        self.shifts = RevisedTable(
            make_table("staging/punched_shifts", _SHIFTS_SCHEMA),
            _EMPLOYEE_PUNCH_DATE_KEY,
        )
        self.alerts = RevisedTable(
            make_table("mart/missed_clockouts", _ALERTS_SCHEMA),
            _EMPLOYEE_PUNCH_DATE_KEY,
        )
        self.counts = RevisedTable(
            make_table("mart/hourly_punches", _COUNTS_SCHEMA), _VENUE_HOUR_KEY
        )

    def start(
        self,
        deliveries: DataFrame,
        outputs: Sequence[str] = OUTPUTS,
        every: str | None = None,
    ) -> StreamingQuery:
        """Deduplicate and store incoming punches, then update the selected ``OUTPUTS`` tables."""
        updaters = {
            "shifts": self._update_shifts,
            "alerts": self._update_alerts,
            "counts": self._update_counts,
        }
        selected_updaters = [updaters[output] for output in outputs]

        def process_valid(valid_df: DataFrame, batch_id: int) -> None:
            batch = _Punches.of(valid_df)
            existing_df = self.punches.read(batch.dates).filter(batch.of_venues)
            self.punches.append(
                valid_df.distinct().join(existing_df, "punch_id", "anti")
            )
            for update in selected_updaters:
                update(batch, batch_id)

        def process_invalid(invalid_df: DataFrame) -> None:
            dates = collect_distinct_dates(invalid_df, "punch_date")
            self.rejected.append_new(invalid_df.distinct(), ["punch_id"], dates)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.warehouse.spark,
                lambda: process_valid(batch_df.filter("bad_column IS NULL"), batch_id),
                lambda: process_invalid(batch_df.filter("bad_column IS NOT NULL")),
            )

        self.punches.recover()
        return for_each_batch(
            validate_punches(deliveries),
            self.warehouse,
            "punches",
            every,
            process_batch,
        )

    def compact(self, before: date) -> None:
        """Compact the batches in partitions older than ``before``. The stream must be stopped."""
        for table in (self.punches, self.rejected):
            compact_files(table, before)
        for output in (self.shifts, self.alerts, self.counts):
            output.compact(before)

    def _update_counts(self, batch: _Punches, batch_id: int) -> None:
        counts = count_by_hour(self.punches.read(batch.dates).filter(batch.of_venues))
        affected_counts = counts.join(
            count_by_hour(batch.rows), list(_VENUE_HOUR_KEY), "semi"
        )
        self.counts.revise(batch_id, affected_counts)

    def _update_shifts(self, batch: _Punches, batch_id: int) -> None:
        affected_keys, punches = self._around(batch, MAX_SHIFT_HOURS)
        shifts = assemble_shifts(punches, self.expected_hours)
        self.shifts.revise(
            batch_id,
            skew_join(shifts, affected_keys, _EMPLOYEE_PUNCH_DATE_KEY, "semi"),
            affected_keys,
        )

    def _update_alerts(self, batch: _Punches, batch_id: int) -> None:
        """Recompute the missed clock-out alerts affected by this batch.

        A clock-in is overdue once the maximum event time across all punches passes its deadline,
        so employees outside the batch are also checked if their deadline has just expired.
        """
        previous_max_time, current_max_time = self._advance_clock(batch, batch_id)
        timeout = timedelta(hours=2 * self.expected_hours)
        start, end = (
            max(ts, datetime.min + timeout) - timeout
            for ts in (previous_max_time, current_max_time)
        )
        dates = [
            day
            for day in self.punches.stored_dates()
            if start.date() <= day <= end.date()
        ]
        punched_at = col("punched_at")
        expired_df = self.punches.read(dates).filter("punch_type = 'clock_in'")
        expired_df = expired_df.filter(
            (punched_at >= timestamp(start)) & (punched_at < timestamp(end))
        )
        candidates = _Punches.of(
            batch.rows.select(*_EMPLOYEE_PUNCH_DATE_KEY).union(
                expired_df.select(*_EMPLOYEE_PUNCH_DATE_KEY)
            )
        )

        affected_keys, punches = self._around(candidates, 2 * self.expected_hours)
        missing_clockouts = find_missing_clockouts(punches, self.expected_hours)
        overdue_df = missing_clockouts.filter(
            col("due_at") < timestamp(current_max_time)
        )
        self.alerts.revise(
            batch_id,
            skew_join(overdue_df, affected_keys, _EMPLOYEE_PUNCH_DATE_KEY, "semi"),
            affected_keys,
        )

    def _advance_clock(
        self, batch: _Punches, batch_id: int
    ) -> tuple[datetime, datetime]:
        """Update the maximum event time and return its values before and after this batch.

        Odd and even batches use separate state files, so a replay can still read the previous
        batch's state. If that state is missing, all stored punches are treated as new.
        """
        previous_state_file, current_state_file = (
            Location(
                self.warehouse.spark,
                f"{self.alerts.shape.path}.clock-{state_batch_id % 2}",
            )
            for state_batch_id in (batch_id - 1, batch_id)
        )
        saved_time = (previous_state_file.read_json() or {}).get(str(batch_id - 1))
        previous_max_time = (
            datetime.fromisoformat(saved_time) if saved_time else datetime.min
        )
        new_punches = batch.rows if saved_time else self.punches.read()
        (latest_punch_time,) = new_punches.agg(F.max("punched_at")).first()
        current_max_time = max(
            previous_max_time, latest_punch_time or previous_max_time
        )
        current_state_file.write_json({batch_id: current_max_time})
        return previous_max_time, current_max_time

    def _around(
        self, changed: _Punches, lookback_hours: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return employee-date keys in the lookback window and the punches needed to recompute them."""
        lookback_days = math.ceil(lookback_hours / 24)
        lookback_date = explode(
            expr(
                f"transform(sequence(0, {lookback_days}), n -> date_sub(punch_date, n))"
            )
        )
        scan_dates = _find_dates_within(
            lookback_days, changed.dates, self.punches.stored_dates()
        )
        affected_keys = changed.rows.select(
            *EMPLOYEE_KEY, lookback_date.alias("punch_date")
        )
        employees = changed.rows.select(*EMPLOYEE_KEY).distinct()
        punches = self.punches.read(scan_dates).filter(changed.of_venues)
        return (
            affected_keys.filter(is_in_dates(scan_dates, "punch_date")).distinct(),
            skew_join(punches, employees, EMPLOYEE_KEY, "semi"),
        )


def _find_dates_within(
    days: int, dates: Collection[date], stored_dates: Collection[date]
) -> list[date]:
    """Return the stored dates within ``days`` of any of ``dates``, using ordinals to avoid overflow."""
    ordinals = {
        day.toordinal() + offset for day in dates for offset in range(-days, days + 1)
    }
    return [day for day in stored_dates if day.toordinal() in ordinals]


def _replay_punches(spark: SparkSession, data_dir: str, *outputs: str) -> TimeClock:
    time_clock = TimeClock(Warehouse.in_scratch(spark))
    time_clock.start(
        replay(spark, data_dir, "clock_punches"), outputs
    ).awaitTermination()
    return time_clock


def stream_punch_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the webhook deliveries and return deduplicated punches, valid or not, with delays."""
    time_clock = _replay_punches(spark, data_dir)
    return (
        time_clock.punches.read().union(time_clock.rejected.read()).drop("punch_date")
    )


def stream_punch_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the webhook deliveries and return the shifts assembled from them."""
    return _replay_punches(spark, data_dir, "shifts").shifts.read().drop("punch_date")


def stream_missed_clockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the webhook deliveries and return the missed clock-out alerts."""
    return _replay_punches(spark, data_dir, "alerts").alerts.read().drop("punch_date")


def stream_hourly_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the webhook deliveries and return hourly punch counts per venue."""
    return _replay_punches(spark, data_dir, "counts").counts.read().drop("punch_date")
