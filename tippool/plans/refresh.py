"""Incrementally refresh the payout table by rebuilding only the venue-days that have changed.

Changes are detected from the raw tables' journals rather than load timestamps, so unchanged
partitions are never read. A watermark stored next to the payout table records the offset processed
in each journal.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tippool.functions.times import is_in_dates
from tippool.operators.pay.payouts import split_pools
from tippool.schemas import VENUE_DAY_KEY
from tippool.settings import GRATUITY_RATE
from tippool.storage.files import Location
from tippool.storage.journal import Change
from tippool.storage.revisions import venue_filter
from tippool.storage.table import Table
from tippool.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_payouts(warehouse: Warehouse, rate: float = GRATUITY_RATE) -> None:
    """Update the payout table to match a full rebuild, flagging recomputed rows as ``refreshed``.

    A load invalidates entire date partitions; an append or correction invalidates only its own
    venue-days. Falls back to a full rebuild if the table was never built or the rate has changed.
    The watermark is committed last, so an interrupted refresh is redone on the next run.
    """
    table = warehouse.daily_payouts
    raw_tables = _raw_tables(warehouse)
    watermark = _capture_watermark(warehouse, rate)
    changes = _get_pending_changes(warehouse, rate)
    if any(change.dates is None for change in changes):
        with building_in_full(warehouse, rate):
            payouts = split_pools(
                *(raw.read() for raw in raw_tables), rate, by_date=True
            )
            table.as_laid_out().replace_all(payouts.withColumn("refreshed", lit(False)))
        return

    full_dates = {
        day for change in changes if change.venue_days is None for day in change.dates
    }
    partial_dates = {day for change in changes for day in change.dates} - full_dates
    if full_dates:
        payouts = split_pools(
            *(raw.read(full_dates) for raw in raw_tables), rate, by_date=True
        )
        table.as_laid_out().replace_dates(
            payouts.withColumn("refreshed", lit(True)), full_dates
        )
    if partial_dates:
        key_dfs = (
            change.venue_days for change in changes if change.venue_days is not None
        )
        changed_keys = (
            reduce(DataFrame.union, key_dfs)
            .filter(is_in_dates(partial_dates))
            .distinct()
        )
        payouts = compute_venue_day_payouts(
            changed_keys, partial_dates, *raw_tables, rate
        )
        table.replace_groups(
            payouts.withColumn("refreshed", lit(True)), changed_keys, partial_dates
        )
    _watermark_location(warehouse).write_json(watermark)
    log.info(
        "Refreshed %d whole dates, and venues on %d more",
        len(full_dates),
        len(partial_dates),
    )


def compute_venue_day_payouts(
    venue_days: DataFrame,
    dates: Collection[date],
    shifts: Table,
    daily_tips: Table,
    rate: float,
) -> DataFrame:
    """Compute payouts for ``venue_days``, which must be distinct and fall within ``dates``.

    Each venue-day is computed from all its raw rows, since one late-arriving shift changes every
    employee's share. The result is partitioned by date.
    """
    venue_predicate = venue_filter(venue_days)
    raw_dfs = (
        table.read(dates).filter(venue_predicate) for table in (shifts, daily_tips)
    )
    return split_pools(*raw_dfs, rate, venue_days, by_date=True)


@contextmanager
def building_in_full(warehouse: Warehouse, rate: float) -> Iterator[None]:
    """Clear the watermark during a full rebuild and commit a new one on success.

    The next refresh resumes from that watermark, or starts over if the rebuild failed.
    """
    watermark = _capture_watermark(warehouse, rate)
    _watermark_location(warehouse).write_json(None)
    yield
    _watermark_location(warehouse).write_json(watermark)


def _get_pending_changes(warehouse: Warehouse, rate: float) -> list[Change]:
    watermark = _watermark_location(warehouse).read_json()
    if watermark is None or watermark["rate"] != rate:
        return [Change(dates=None)]
    offsets = zip(_raw_tables(warehouse), watermark["positions"])
    return [
        change
        for table, offset in offsets
        for change in table.journal.changes_since(offset)
    ]


def _capture_watermark(warehouse: Warehouse, rate: float) -> dict:
    """Return the current watermark. Call before reading so concurrent writes are reprocessed."""
    for table in _raw_tables(warehouse):
        table.refuse_if_half_written()
    return {
        "rate": rate,
        "positions": [raw.journal.position() for raw in _raw_tables(warehouse)],
    }


def _raw_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return warehouse.shifts, warehouse.daily_tips


def _watermark_location(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, f"{warehouse.daily_payouts.path}.mark")
