"""Test that jobs leave tables in the correct state after failures, retries and reruns."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    MONDAY,
    SHIFTS_HEADER,
    TIPS_HEADER,
    TUESDAY,
    WEDNESDAY,
    DataFolder,
    row_multiset,
    csv_file_row,
    create_df,
    shift,
    daily_tips_row,
)
from tippool.operators.pay.models import VIEWS, derive_models
from tippool.operators.pay.payouts import split_pools
from tippool.operators.quality.checks import CHECKS, find_failing_rows
from tippool.plans.build import read_stored_payouts
from tippool.plans.close import DailyClose, check_models
from tippool.plans.corrections import Corrections
from tippool.plans.ingest import Ingest
from tippool.plans.payroll import export_payroll
from tippool.plans.trials import compute_control_totals, create_scratch_warehouse
from tippool.schemas import AUDIT_LOG, DAILY_TIPS, RAW_TABLES, SHIFTS
from tippool.settings import RUN_DATE_ENV_VAR, default_run_date
from tippool.sources.extract import Sources
from tippool.storage.table import Table


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Stored data for Monday to Wednesday, and a source that corrects Monday with duplicate tips rows."""
    source_shifts = [
        "2026-03-02,Ana,2026-03-02 10:00,2026-03-02 13:00",
        "2026-03-02,Ben,2026-03-02 10:00,2026-03-02 19:00",
    ]
    return DataFolder.write(
        tmp_path_factory.mktemp("jobs"),
        venues=[(1, "Bistro", None, None)],
        shifts=[shift(" Ana"), shift("Cy", day=TUESDAY), shift("Di", day=WEDNESDAY)],
        daily_tips=[
            daily_tips_row(100.0, day=day) for day in (MONDAY, TUESDAY, WEDNESDAY)
        ],
        employees=[(1, "Ana ", None, None), (1, "Cy", None, None)],
        csv_files=[
            csv_file_row(1, "shifts.csv", SHIFTS_HEADER, *source_shifts),
            csv_file_row(
                2, "daily_tips.csv", TIPS_HEADER, "2026-03-02,400", "2026-03-02,400"
            ),
            csv_file_row(3, "employees.csv", "employee_name,role", "Ana,host", "Ben"),
        ],
    )


def test_run_date_defaults_to_yesterday_unless_overridden(monkeypatch):
    monkeypatch.setenv(RUN_DATE_ENV_VAR, " ")
    assert default_run_date() == date.today() - timedelta(days=1)
    monkeypatch.setenv(RUN_DATE_ENV_VAR, "2026-03-02")
    assert default_run_date() == MONDAY


def test_daily_close_retries_only_failed_step(spark, data, monkeypatch):
    warehouse = create_scratch_warehouse(spark, data.path, RAW_TABLES)
    written_tables, original_write = [], Table._write

    def fail_after_first_audit_write(table, *args):
        result = original_write(table, *args)
        written_tables.append(table)
        if table == warehouse.audit_log and written_tables.count(table) == 1:
            raise ConnectionError
        return result

    monkeypatch.setattr(Table, "_write", fail_after_first_audit_write)
    ingest = Ingest(
        warehouse, Sources.from_tables(spark, data.path), [MONDAY], expected_hours=10
    )
    report = DailyClose(ingest, rate=0.25, retry_after_seconds=0).run()

    assert (
        written_tables.count(warehouse.shifts)
        == written_tables.count(warehouse.daily_tips)
        == 1
    )
    assert ingest.written == {"shifts": 2, "daily_tips": 2, "audit_log": 2}
    assert row_multiset(warehouse.audit_log.read(), "employee_name") == {
        ("Ana",): 1,
        ("Ben",): 1,
    }
    assert {outcome.rule for outcome in report.failed} == {"unique", "reconciles"}
    assert row_multiset(
        read_stored_payouts(warehouse), "employee_name", "total_payout"
    ) == {
        ("Ana", 25.0): 2,
        ("Ben", 75.0): 2,
        ("Cy", 25.0): 1,
        ("Di", 25.0): 1,
    }
    assert [spark.table(view).count() for view in VIEWS] == [4, 4, 2, 4, 4]


def test_daily_close_raises_after_second_failure(warehouse, monkeypatch):
    attempts = []

    def raise_connection_error(_ingest):
        attempts.append(1)
        raise ConnectionError

    monkeypatch.setattr(Ingest, "read_sources", raise_connection_error)
    with pytest.raises(ConnectionError):
        DailyClose(Ingest(warehouse, sources=None), retry_after_seconds=0).run()
    assert len(attempts) == 2
    assert not warehouse.shifts.exists()


def test_backfill_reports_each_date_and_matches_daily_runs(spark, data):
    warehouse, daily_warehouse = (
        create_scratch_warehouse(spark, data.path, ["shifts"]) for _ in range(2)
    )
    sources = Sources.from_tables(spark, data.path)
    for day in (MONDAY, TUESDAY):
        Ingest(daily_warehouse, sources, [day]).run()
    report = Ingest(warehouse, sources, [TUESDAY, MONDAY]).backfill()
    assert row_multiset(compute_control_totals(warehouse)) == row_multiset(
        compute_control_totals(daily_warehouse)
    )
    assert report == {
        MONDAY: {"shifts": 2, "daily_tips": 2, "audit_log": 1},
        TUESDAY: {"shifts": 0, "daily_tips": 0, "audit_log": 0},
    }
    assert row_multiset(warehouse.shifts.read(), "shift_date") == {
        (MONDAY,): 2,
        (WEDNESDAY,): 1,
    }


@pytest.mark.parametrize(
    "name, upsert",
    [
        ("shifts", Corrections.upsert_shifts),
        ("daily_tips", Corrections.upsert_tips),
        ("employees", Corrections.upsert_roster),
    ],
)
def test_upsert_is_idempotent(spark, data, name, upsert):
    warehouse = create_scratch_warehouse(spark, data.path, [name])
    first_run, second_run = (
        Corrections(warehouse, Sources.from_tables(spark, data.path)) for _ in "12"
    )
    before = row_multiset(warehouse.raw_table(name).read())
    after_first_run = row_multiset(upsert(first_run).table.read())
    assert row_multiset(upsert(second_run).table.read()) == after_first_run != before


def test_payroll_export_clears_week_partitions_without_payouts(spark, tmp_path):
    weeks = [MONDAY + timedelta(weeks=offset) for offset in range(3)]

    def export(paid_dates, target_weeks=None):
        shifts = create_df(spark, SHIFTS, [shift("Ana", day=day) for day in paid_dates])
        tips = create_df(
            spark, DAILY_TIPS, [daily_tips_row(100.0, day=day) for day in paid_dates]
        )
        exported = export_payroll(
            split_pools(shifts, tips), str(tmp_path), target_weeks
        )
        return set(row_multiset(exported, "week_start"))

    export(weeks)
    untouched_files = sorted((tmp_path / f"week_start={weeks[2]}").iterdir())
    assert export(weeks[:1], target_weeks=[weeks[1]]) == {(weeks[0],), (weeks[2],)}
    assert sorted((tmp_path / f"week_start={weeks[2]}").iterdir()) == untouched_files
    assert export(weeks[:1]) == {(weeks[0],)}


def test_check_failure_counts_match_failing_rows(spark):
    shifts = [shift(None), shift("Ana", start=None, hours=8.0), shift("Ben")]
    shifts += [(1, None, *shift("Cy")[2:])]
    tips = [
        daily_tips_row(100.0),
        daily_tips_row(100.0),
        daily_tips_row(100.0, day=None),
        daily_tips_row(100.0, day=None),
    ]
    audit_ids = ["a", "a", None, None]
    audit_rows = [
        (audit_id, 1, "Ana", MONDAY, None, None, None, 1.0, "", None)
        for audit_id in audit_ids
    ]
    models = derive_models(
        create_df(spark, SHIFTS, shifts),
        create_df(spark, DAILY_TIPS, tips),
        create_df(spark, AUDIT_LOG, audit_rows),
    )
    measures = ["hours_worked", "hours_share_pct", "total_payout"]
    null_overrides = {
        name: expr(f"if(employee_name = 'Ben', NULL, {name})") for name in measures
    }
    models = replace(
        models, daily_payouts=models.daily_payouts.withColumns(null_overrides)
    )
    report = check_models(models)
    failures = {".".join(outcome[:3]): outcome.failures for outcome in report.failed}
    assert len(report.outcomes) == len(CHECKS) == 15
    assert failures == {
        "staged_shifts.not_null.shift_date": 1,
        "staged_shifts.not_null.employee_name": 1,
        "staged_shifts.not_null.clock_in": 1,
        "daily_tip_pool.not_null.shift_date": 2,
        "daily_tip_pool.unique.venue_id,shift_date": 1,
        "staged_audit_log.not_null.audit_id": 2,
        "staged_audit_log.unique.audit_id": 1,
        "daily_payouts.not_null.employee_name": 2,
        "daily_payouts.not_null.hours_worked": 2,
        "daily_payouts.not_null.hours_share_pct": 2,
        "daily_payouts.not_null.total_payout": 2,
        "daily_payouts.unique.venue_id,shift_date,employee_name": 2,
        "daily_payouts.reconciles.total_payout": 1,
    }
    for check in CHECKS:
        assert len(find_failing_rows(models, check).collect()) == failures.get(
            check.name, 0
        )
