"""Test reports on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.support import (
    MONDAY,
    SHIFTS_HEADER,
    TIPS_HEADER,
    TUESDAY,
    WEDNESDAY,
    DataFolder,
    timestamp_at,
    row_multiset,
    csv_file_row,
    punch_row,
    shift,
    daily_tips_row,
)
from tippool import queries

NEXT_MONDAY = MONDAY + timedelta(days=7)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its rows, asserting no duplicates."""

    def run(query, *columns, **tables):
        row_counts = row_multiset(
            query(spark, DataFolder.write(tmp_path, **tables).path), *columns
        )
        assert set(row_counts.values()) == {1}
        return set(row_counts)

    return run


def test_clockout_returns_use_next_paid_clock_in_on_same_day(report):
    shifts = [shift("Ana", "9", "12")] * 2 + [shift(" Ana", "13:30:59", "22")]
    shifts += [
        shift("Ana", "12:10", None),
        shift("Ben", "9", "12"),
        shift("Ben", day=TUESDAY),
    ]
    columns = "employee_name", "clock_out", "returned_at", "break_minutes"
    assert report(queries.clockout_returns, *columns, shifts=shifts) == {
        ("Ana", timestamp_at("12"), timestamp_at("13:30:59"), 90),
        ("Ben", timestamp_at("12"), None, None),
    }


def test_audit_coverage_reports_all_four_statuses(report):
    def audit_row(name, hours, snapshot_time="30"):
        return (
            name + snapshot_time,
            1,
            name,
            MONDAY,
            timestamp_at(snapshot_time),
            timestamp_at("10"),
            timestamp_at("14"),
            hours,
            "",
            None,
        )

    shifts = [shift(name, end="14") for name in ("Ana", "Ben", "Cy")] + [shift("Di")]
    audit_rows = [audit_row("Ana", 3.0), audit_row("Ana ", 4.0000004, "31")]
    audit_rows += [audit_row("Ben", 3.5), audit_row("Di", 4.0)]
    columns = "employee_name", "shift_hours", "logged_hours", "status"
    assert report(
        queries.audit_coverage, *columns, shifts=shifts, audit_log=audit_rows
    ) == {
        ("Ana", 4, 4.0000004, "matched"),
        ("Ben", 4, 3.5, "changed"),
        ("Cy", 4, None, "missing"),
        ("Di", None, 4, "orphan"),
    }


def test_trailing_window_spans_seven_calendar_days(report):
    shifts = [
        shift("Ana"),
        shift("Ana", hours=2.0, day=TUESDAY),
        shift("Ana", day=NEXT_MONDAY),
    ]
    tips = [daily_tips_row(0.0, 40.0)] * 2 + [daily_tips_row(0.0, 70.0, day=TUESDAY)]
    tips += [
        daily_tips_row(0.0, 999.0, day=WEDNESDAY),
        daily_tips_row(0.0, 160.0, day=NEXT_MONDAY),
    ]
    assert report(queries.venue_tip_trend, shifts=shifts, daily_tips=tips) == {
        (1, MONDAY, 80, 8, 10, 10, None),
        (1, TUESDAY, 70, 2, 35, 15, None),
        (1, NEXT_MONDAY, 160, 8, 20, 23, 10),
    }


def test_dashboard_sums_duplicate_pools_without_double_counting_staff_or_hours(report):
    shifts = [
        shift("Ana"),
        shift("Ana", day=NEXT_MONDAY),
        shift("Ana", hours=4.0, venue=2),
    ]
    tips = [daily_tips_row(0.0, 40.0)] * 2 + [
        daily_tips_row(0.0, 20.0, day=NEXT_MONDAY)
    ]
    tips += [daily_tips_row(0.0, 100.0, venue=2)]
    tables = {
        "venues": [(1, "Bistro", "Chain", None)],
        "shifts": shifts,
        "daily_tips": tips,
    }
    assert report(queries.payout_dashboard_rollup, **tables) == {
        ("venue", MONDAY, "Chain", 1, 1, 8, 80, 10),
        ("venue", MONDAY, None, 2, 1, 4, 100, 25),
        ("venue", NEXT_MONDAY, "Chain", 1, 1, 8, 20, 2.5),
        ("chain", MONDAY, "Chain", None, 1, 8, 80, 10),
        ("chain", MONDAY, None, None, 1, 4, 100, 25),
        ("chain", NEXT_MONDAY, "Chain", None, 1, 8, 20, 2.5),
        ("week", MONDAY, None, None, 2, 12, 180, 15),
        ("week", NEXT_MONDAY, None, None, 1, 8, 20, 2.5),
        ("total", None, None, None, 2, 20, 200, 10),
    }


# The source keeps Ana's Monday shift, shortens Ben's, drops Cy's, and adds a Wednesday shift for Di.
CORRECTED_TABLES = {
    "venues": [(1, "Bistro", None, None)],
    "shifts": [
        shift(" Ana", flag=None),
        shift("Ben"),
        shift("Cy"),
        shift("Cy", day=TUESDAY),
    ],
    "daily_tips": [daily_tips_row(0.0, 90.0), daily_tips_row(0.0, 50.0, day=TUESDAY)],
    "csv_files": [
        csv_file_row(
            1,
            "shifts.csv",
            SHIFTS_HEADER,
            "2026-03-02,Ana,2026-03-02 10:00,2026-03-02 18:00",
            "2026-03-02,Ben,2026-03-02 10:00,2026-03-02 14:00",
            "2026-03-04,Di,2026-03-04 10:00,2026-03-04 14:00",
        ),
        csv_file_row(2, "daily_tips.csv", TIPS_HEADER, "2026-03-04,100"),
    ],
}


def test_source_drift_reports_old_and_new_rows_for_overlapping_dates(report):
    columns = "employee_name", "clock_out", "stored_rows", "source_rows"
    assert report(queries.source_drift, *columns, **CORRECTED_TABLES) == {
        ("Ben", timestamp_at("18"), 1, 0),
        ("Ben", timestamp_at("14"), 0, 1),
        ("Cy", timestamp_at("18"), 1, 0),
    }


def test_restatement_excludes_unchanged_payouts(report):
    assert report(queries.payout_restatement, **CORRECTED_TABLES) == {
        (1, MONDAY, "Ana", 30, 60, 30),
        (1, MONDAY, "Cy", 30, None, -30),
        (1, WEDNESDAY, "Di", None, 19, 19),
    }


def test_invalid_row_on_other_date_blocks_only_for_sheets_or_malformed_timestamps(
    report,
):
    venues = [(1, "A", None, None), (2, "B", None, "csv"), (3, "C", None, "Sheets")]
    files = [
        csv_file_row(
            1, "daily_tips.csv", TIPS_HEADER, "2026-03-27,tbd", "2026-03-28,100"
        ),
        csv_file_row(2, "daily_tips.csv", TIPS_HEADER, "2026-03-28,tbd", venue=2),
        csv_file_row(
            3,
            "shifts.csv",
            SHIFTS_HEADER,
            "2026-03-27,Ana,noon",
            "2026-03-27,Ben,",
            venue=2,
        ),
    ]
    tabs = [
        (
            1,
            3,
            "DailyTips",
            timestamp_at("8"),
            [TIPS_HEADER.split(","), ["2026-03-27", "tbd"]],
        )
    ]
    assert report(
        queries.strict_read_gate, venues=venues, csv_files=files, sheet_tabs=tabs
    ) == {
        (1, "shifts", 0, 0, 0, True),
        (1, "daily_tips", 2, 1, 0, True),
        (2, "shifts", 2, 2, 1, False),
        (2, "daily_tips", 1, 1, 1, False),
        (3, "shifts", 0, 0, 0, False),
        (3, "daily_tips", 1, 1, 1, False),
    }


def test_timesheet_gaps_include_skipped_days_and_exclude_days_not_yet_loaded(report):
    days = [MONDAY, TUESDAY, WEDNESDAY, date(2026, 3, 5)]
    punches = [punch_row(day.day, "Ana", "clock_in", "10", day=day) for day in days]
    punches += [punch_row(-day.day, "Ana", "clock_out", "18", day=day) for day in days]
    shifts = [shift("Ana", hours=6.5), shift("Ana", hours=7.75, day=WEDNESDAY)]
    assert report(
        queries.punch_timesheet_gaps, clock_punches=punches, shifts=shifts
    ) == {
        (1, MONDAY, "Ana", 8, 6.5, 1.5, "underpaid"),
        (1, TUESDAY, "Ana", 8, 0, 8, "day_skipped"),
    }
