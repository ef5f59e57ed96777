"""Streaming jobs handle out-of-order rows and apply failed, replayed batches exactly once."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SHIFTS_HEADER,
    TUESDAY,
    create_arrow_table,
    timestamp_at,
    row_multiset,
    csv_file_row,
    punch_row,
    shift,
    daily_tips_row,
)
from tippool.schemas import INPUT_TABLES
from tippool.storage.table import Table
from tippool.streaming.audit import live_audit_log_table, start_clockout_audit
from tippool.streaming.feeds import read_inbox_stream
from tippool.streaming.files import delivered_shifts, start_file_ingest
from tippool.streaming.payouts import compact_payouts, live_payouts, start_payouts
from tippool.streaming.timeclock import TimeClock


class StreamInputDir:
    """A streaming source directory where a test writes one table's input rows."""

    def __init__(self, spark, parent_dir, table_name):
        self.table = table_name
        self.folder = parent_dir / table_name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_inbox_stream(spark, str(self.folder), table_name)

    def deliver(self, *rows):
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(create_arrow_table(INPUT_TABLES[self.table], rows), path)


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Return a helper that fails a batch after it writes to a table, then restarts the query."""

    def fail_and_restart(start_query, table):
        original_write = Table._write

        def write_and_fail(self, *args):
            result = original_write(self, *args)
            if self == getattr(table, "revisions", table):
                raise ConnectionError
            return result

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_fail)
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def read_sorted_rows(table, *columns):
    return sorted(row_multiset(table.read(), *columns).elements())


def read_batch_rows(table, batch_id, *columns):
    """Return the distinct rows that a micro-batch wrote to a table."""
    return set(
        row_multiset(table.revisions.read().filter(f"batch_id = {batch_id}"), *columns)
    )


def test_live_audit_is_idempotent_on_batch_replay(spark, warehouse, tmp_path):
    inbox = StreamInputDir(spark, tmp_path, "shifts")
    inbox.deliver(shift("Ana", end="12"), shift("Ana", end="12"), shift("Ben"))
    start_clockout_audit(warehouse, inbox.stream).awaitTermination()
    initial_ids = read_sorted_rows(live_audit_log_table(warehouse), "audit_id")

    for commit_file in (
        tmp_path / "warehouse/progress/clockout_audit/commits"
    ).iterdir():
        commit_file.unlink()
    inbox.deliver(shift("Cy", end=None, flag=True))
    start_clockout_audit(warehouse, inbox.stream).awaitTermination()
    audit_log = live_audit_log_table(warehouse)
    assert read_sorted_rows(audit_log, "employee_name", "hours_at_snapshot") == [
        ("Ana", 2),
        ("Ana", 2),
        ("Cy", 0),
    ]
    assert set(initial_ids) < set(read_sorted_rows(audit_log, "audit_id"))


def test_newer_files_overwrite_only_dates_they_contain(
    spark, warehouse, tmp_path, stop_and_resume
):
    def make_csv_file(file_id, received, name, *days):
        lines = [f"2026-03-{day},{name},2026-03-01 9:00" for day in days]
        return csv_file_row(
            file_id, "shifts.csv", SHIFTS_HEADER, *lines, received=received
        )

    inbox = StreamInputDir(spark, tmp_path, "csv_files")
    table = delivered_shifts(warehouse)
    inbox.deliver(make_csv_file(1, "8", "First", 1, 2))
    start_file_ingest(warehouse, inbox.stream).awaitTermination()
    inbox.deliver(
        make_csv_file(2, "9", "Newer", 2, 2, 99), make_csv_file(3, "7", "Older", 1, 3)
    )
    inbox.deliver(make_csv_file(4, "10", "Empty"))
    stop_and_resume(lambda: start_file_ingest(warehouse, inbox.stream), table)
    days = [
        (day.day, name)
        for day, name in read_sorted_rows(table, "shift_date", "employee_name")
    ]
    assert days == [(1, "First"), (2, "Newer"), (2, "Newer"), (3, "Older")]
    assert read_sorted_rows(warehouse.quarantine, "export_id", "bad_value") == [
        (2, "2026-03-99")
    ]
    assert read_batch_rows(table, 1, "employee_name") == {("Newer",), ("Older",)}

    rows_before_compaction = row_multiset(table.read())
    table.compact(before=date.max)
    assert row_multiset(table.read()) == rows_before_compaction
    assert table.revisions.read().count() == 4


def test_late_shift_recomputes_venue_day_payouts(
    spark, warehouse, tmp_path, stop_and_resume
):
    shifts = StreamInputDir(spark, tmp_path, "shifts")
    tips = StreamInputDir(spark, tmp_path, "daily_tips")
    table = live_payouts(warehouse)

    def start_query():
        return start_payouts(warehouse, shifts.stream, tips.stream)

    shifts.deliver(shift("Ana"), shift("Cy", venue=2), shift("Di", venue=3))
    tips.deliver(daily_tips_row(100.0), daily_tips_row(100.0, venue=2))
    start_query().awaitTermination()
    assert read_sorted_rows(table, "employee_name", "total_payout") == [
        ("Ana", 19),
        ("Cy", 19),
    ]

    shifts.deliver(shift("Ben", end="14"), shift("Ben", end="14"))
    tips.deliver(daily_tips_row(200.0, venue=3))
    stop_and_resume(start_query, table)
    expected = [("Ana", 9.5), ("Ben", 9.5), ("Cy", 19), ("Di", 38)]
    assert read_sorted_rows(table, "employee_name", "total_payout") == expected
    assert read_batch_rows(table, 1, "venue_id") == {(1,), (3,)}

    compact_payouts(warehouse, before=TUESDAY)
    assert table.revisions.read().count() == 4
    for commit_file in (tmp_path / "warehouse/progress/payouts/commits").glob("*1*"):
        commit_file.unlink()
    start_query().awaitTermination()
    assert read_sorted_rows(table, "employee_name", "total_payout") == expected


def test_batch_shuffles_shifts_once(spark, warehouse, tmp_path, times_shuffled):
    shifts = StreamInputDir(spark, tmp_path, "shifts")
    tips = StreamInputDir(spark, tmp_path, "daily_tips")
    shifts.deliver(shift("Ana"), shift("Ben"))
    tips.deliver(daily_tips_row(100.0))
    start_payouts(warehouse, shifts.stream, tips.stream).awaitTermination()
    assert read_sorted_rows(live_payouts(warehouse), "total_payout") == [(9.5,), (9.5,)]
    assert times_shuffled("received_shifts", "employee_name") == 0
    assert times_shuffled("live_payouts", "employee_name") == 1


def test_late_punches_close_shifts_and_retract_alerts(
    spark, warehouse, tmp_path, stop_and_resume
):
    inbox = StreamInputDir(spark, tmp_path, "clock_punches")
    clock = TimeClock(warehouse)
    evening_punches = [
        punch_row(1, "Ana", "clock_in", "20"),
        punch_row(2, "Ben", "clock_in", "20:30"),
    ]
    blank_name_punch = punch_row(3, " ", "clock_in", "900")

    inbox.deliver(*evening_punches, blank_name_punch)
    clock.start(inbox.stream).awaitTermination()
    assert read_sorted_rows(clock.alerts, "punch_id") == []

    inbox.deliver(punch_row(4, "Cy", "clock_in", "240"))
    clock.start(inbox.stream).awaitTermination()
    assert read_sorted_rows(clock.alerts, "punch_id", "due_at") == [
        (1, timestamp_at("36")),
        (2, timestamp_at("36:30")),
    ]
    assert read_sorted_rows(clock.shifts, "punch_id", "clock_out") == [
        (1, None),
        (2, None),
        (4, None),
    ]

    inbox.deliver(
        punch_row(5, " Ana", "CLOCK_OUT", "26", flag=True),
        *evening_punches,
        blank_name_punch,
    )
    stop_and_resume(lambda: clock.start(inbox.stream), clock.punches)
    assert read_sorted_rows(clock.punches, "punch_id") == [(1,), (2,), (4,), (5,)]
    assert read_sorted_rows(clock.rejected, "punch_id", "bad_column") == [
        (3, "employee_name")
    ]
    assert read_sorted_rows(clock.alerts, "punch_id") == [(2,)]
    assert read_sorted_rows(
        clock.shifts, "punch_id", "hours_at_snapshot", "is_early"
    ) == [
        (1, 6.0, True),
        (2, 0.0, False),
        (4, 0.0, False),
    ]
    assert read_sorted_rows(
        clock.counts, "hour_start", "clock_ins", "clock_outs", "mid_shift_clockouts"
    ) == [
        (timestamp_at("20"), 2, 0, 0),
        (timestamp_at("26"), 0, 1, 1),
        (timestamp_at("240"), 1, 0, 0),
    ]


def test_late_punch_updates_only_affected_employee_and_hour(spark, warehouse, tmp_path):
    inbox = StreamInputDir(spark, tmp_path, "clock_punches")
    clock = TimeClock(warehouse)
    clock_ins = [
        punch_row(n, f"Person {n}", "clock_in", f"{n}", venue=n % 2)
        for n in range(1, 9)
    ]
    inbox.deliver(*clock_ins, punch_row(9, "Cy", "clock_in", "100"))
    clock.start(inbox.stream).awaitTermination()
    inbox.deliver(punch_row(10, "Person 3", "clock_out", "5:30"))
    clock.start(inbox.stream).awaitTermination()

    for table in (clock.shifts, clock.alerts):
        assert read_batch_rows(table, 1, "employee_name") == {("Person 3",)}
    assert read_batch_rows(
        clock.counts, 1, "hour_start", "clock_ins", "clock_outs"
    ) == {(timestamp_at("5"), 1, 1)}
    clock.compact(before=TUESDAY)
    assert read_sorted_rows(clock.alerts, "punch_id") == [
        (n,) for n in (1, 2, 4, 5, 6, 7, 8)
    ]
    assert clock.punches.read().count() == 10


def test_punches_on_min_and_max_dates_do_not_fail_stream(spark, warehouse, tmp_path):
    inbox = StreamInputDir(spark, tmp_path, "clock_punches")
    clock = TimeClock(warehouse)
    for first_id, day in ((1, date.min), (3, date.max)):
        valid_punch = punch_row(first_id, "Ana", "clock_in", "9", day=day)
        inbox.deliver(
            valid_punch, punch_row(first_id + 1, None, "clock_in", "9", day=day)
        )
        clock.start(inbox.stream).awaitTermination()
    assert read_sorted_rows(clock.shifts, "punch_id") == [(1,), (3,)]
    assert read_sorted_rows(clock.rejected, "punch_id") == [(2,), (4,)]
    assert read_sorted_rows(clock.alerts, "punch_id") == [(1,)]
