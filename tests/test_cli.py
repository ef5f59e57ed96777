"""Tests the CLI commands for individual pipeline steps, corrections and streams."""

import logging

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SHIFTS_HEADER,
    TIPS_HEADER,
    TUESDAY,
    DataFolder,
    create_arrow_table,
    timestamp_at,
    row_multiset,
    shift,
    daily_tips_row,
)
from tippool.cli import main
from tippool.plans.build import read_stored_payouts
from tippool.schemas import SHIFTS
from tippool.settings import RUN_DATE_ENV_VAR
from tippool.streaming.audit import live_audit_log_table


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        assert main([*map(str, args), "--warehouse", warehouse.root]) == 0

    return run_command


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write Monday and Tuesday history, plus a spreadsheet with a different employee for Monday."""
    shifts_grid = [
        SHIFTS_HEADER.split(","),
        ["2026-03-02", "Ben", "3/2/2026 9:00", "3/2/2026 12:00"],
    ]
    tips_grid = [TIPS_HEADER.split(","), ["2026-03-02", "200"]]
    return DataFolder.write(
        tmp_path_factory.mktemp("commands"),
        venues=[(1, "Bistro", "Chain", "sheets")],
        shifts=[shift("Ana", loaded=timestamp_at("33")), shift("Cy", day=TUESDAY)],
        daily_tips=[daily_tips_row(100.0), daily_tips_row(100.0, day=TUESDAY)],
        sheet_tabs=[
            (1, 1, "Rota", timestamp_at("40"), shifts_grid),
            (2, 1, "DailyTips", timestamp_at("40"), tips_grid),
        ],
    )


def test_history_is_built_corrected_refreshed_and_summarised(run, warehouse, data):
    def get_payouts():
        return dict(
            read_stored_payouts(warehouse)
            .select("employee_name", "total_payout")
            .collect()
        )

    run("bootstrap", "--history", data.path)
    run("build", "--rate=0.1")
    assert get_payouts() == {"Ana": 10, "Cy": 10}
    run("refresh")
    run("correct", "venue-days", "--tables", data.path, "--shifts-tab=Rota")
    run("refresh")
    assert get_payouts() == {"Ben": 38, "Cy": 19}
    run("summarise", "--tables", data.path)
    assert row_multiset(
        warehouse.payout_summary.read(), "employee_count", "total_payout"
    ) == {(2, 57): 4}


def test_each_capture_appends_new_snapshots(run, warehouse, data, monkeypatch):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, "2026-03-02")
    for _ in range(2):
        run("capture", "--tables", data.path, "--shifts-tab=Rota")
    assert row_multiset(warehouse.audit_log.read(), "employee_name") == {("Ben",): 2}
    assert len(row_multiset(warehouse.audit_log.read(), "audit_id")) == 2
    assert warehouse.shifts.read().isEmpty()


@pytest.mark.parametrize(
    "pinned, options, report",
    [
        (" 2026-3-2 ", [], "1 rows of daily_tips for 2026-03-02"),
        ("2026-03-03", [], "0 rows of daily_tips for 2026-03-03"),
        ("2026-03-03", ["--all-dates"], "1 rows of daily_tips for all dates"),
    ],
)
def test_extract_logs_row_count_without_loading(
    run, warehouse, data, caplog, monkeypatch, pinned, options, report
):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, pinned)
    with caplog.at_level(logging.INFO, "tippool"):
        run("extract", "daily_tips", "--tables", data.path, *options)
    assert f"Extracted {report}" in caplog.text
    assert not warehouse.daily_tips.exists()


def test_extract_rejects_invalid_run_date(run, data, monkeypatch):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, "2026-02-30")
    with pytest.raises(ValueError):
        run("extract", "shifts", "--tables", data.path)


def test_stream_processes_pending_input_files(run, warehouse, tmp_path):
    (tmp_path / "shifts").mkdir()
    pq.write_table(
        create_arrow_table(SHIFTS, [shift("Ana")]), tmp_path / "shifts" / "1.parquet"
    )
    run("stream", "audit", "--inbox", tmp_path, "--expected-hours=9")
    assert row_multiset(
        live_audit_log_table(warehouse).read(), "hours_at_snapshot"
    ) == {(8,): 1}


def test_backfill_rejects_reversed_date_range(run, data):
    with pytest.raises(SystemExit):
        run("backfill", "2026-03-04..2026-03-02", "--tables", data.path)
