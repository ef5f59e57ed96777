"""Tests queries with exact results against reference SQL, on generated data plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from uuid import UUID

import pytest

from tests.support import row_multiset
from tippool import queries
from tippool.plans.trials import RUN_DATE
from tippool.settings import utc_now
from tippool.statements import load_statement

# Queries whose reference SQL statement has a different name.
SQL_NAME_OVERRIDES = {
    "payout_dashboard_rollup": "payout_summary",
    "publish_warehouse": "published_totals",
    "refresh_after_reload": "daily_close",
    "stream_file_ingest": "delivered_shifts",
    "stream_hourly_punches": "hourly_punches",
    "stream_missed_clockouts": "missed_clockouts",
    "stream_payouts": "daily_payouts",
    "stream_punch_intake": "validated_punches",
    "stream_punch_shifts": "punched_shifts",
    "weekly_payroll_export": "weekly_payroll",
}
QUERIES_WITH_RANDOM_IDS = {"capture_audit_snapshots", "stream_clockout_audit"}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data):
    """Run the selected comparisons concurrently, since query planning dominates on small data."""

    def compare(name):
        result_df = getattr(queries, name)(spark, odd_data.path)
        odd_data.assert_gives(
            load_statement(SQL_NAME_OVERRIDES.get(name, name)), result_df
        )

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in selected]
    executor = ThreadPoolExecutor(4)
    yield {name: executor.submit(compare, name) for name in names}
    executor.shutdown(cancel_futures=True)


def test_capture_appends_run_date_snapshots_and_preserves_existing_log(spark, odd_data):
    audit_df = queries.capture_audit_snapshots(spark, odd_data.path)
    is_new = "snapshot_timestamp = TIMESTAMP_NTZ '2026-04-13 09:00:00'"
    odd_data.assert_gives("FROM audit_log", audit_df.filter(f"NOT {is_new}"))
    odd_data.assert_gives(
        load_statement("run_date_snapshots"), audit_df.filter(is_new).drop("audit_id")
    )
    assert_distinct_uuids(audit_df.filter(is_new).collect())


def test_live_audit_captures_every_early_clockout(spark, odd_data):
    started_at = utc_now()
    audit_df = queries.stream_clockout_audit(spark, odd_data.path)
    deterministic_df = audit_df.drop("audit_id", "snapshot_timestamp", "loaded_at")
    odd_data.assert_gives(load_statement("live_snapshots"), deterministic_df)
    rows = audit_df.collect()
    assert_distinct_uuids(rows)
    assert {row.event_type for row in rows} == {"mid_shift_clockout"}
    assert all(
        started_at < row.snapshot_timestamp == row.loaded_at < utc_now() for row in rows
    )
    assert len({row.snapshot_timestamp for row in rows}) == 3


def test_compaction_preserves_snapshots_and_merges_only_earlier_dates(spark, odd_data):
    audit_df = queries.compact_audit_log(spark, odd_data.path)
    odd_data.assert_gives(
        "FROM audit_log", audit_df.drop("files_before", "files_after")
    )
    file_counts = row_multiset(audit_df, "shift_date", "files_before", "files_after")
    assert all(
        after == (1 if day < RUN_DATE else before) for day, before, after in file_counts
    )
    assert {(3, 1), (3, 3)} <= {(before, after) for _, before, after in file_counts}


def assert_distinct_uuids(rows):
    ids = [row.audit_id for row in rows]
    assert len(set(ids)) == len(ids) > 0
    assert all(str(UUID(audit_id)) == audit_id for audit_id in ids)
