"""Public query API. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from tippool.operators.audit.clockouts import (
    clockout_returns,
    early_clockout_rates,
    early_clockouts,
)
from tippool.operators.audit.log import (
    audit_coverage,
    latest_audit_snapshots,
    staged_audit_log,
)
from tippool.operators.estimates.clockout_risk import early_clockout_risk
from tippool.operators.estimates.open_shifts import open_shift_hours_estimate
from tippool.operators.estimates.pool_forecast import tip_pool_forecast
from tippool.operators.estimates.work_patterns import work_pattern_clusters
from tippool.operators.names.identities import employee_identities
from tippool.operators.names.variants import name_variants
from tippool.operators.pay.carry_forward import leftover_carry_forward
from tippool.operators.pay.exact_cents import exact_cent_payouts
from tippool.operators.pay.hours import (
    daily_staff_hours,
    employee_daily_hours,
    staged_shifts,
)
from tippool.operators.pay.pools import daily_tip_pool, extract_time_pool, staged_tips
from tippool.operators.pay.rates import gratuity_rate_comparison
from tippool.operators.pay.role_weights import role_weighted_payouts
from tippool.operators.quality.checks import (
    data_checks,
    duplicate_keys,
    payout_reconciliation,
)
from tippool.operators.quality.drift import payout_restatement, source_drift
from tippool.operators.quality.entries import hours_clock_mismatch, tip_entry_outliers
from tippool.operators.quality.loads import (
    load_lateness,
    missing_load_days,
    null_profile,
    unmatched_days,
)
from tippool.operators.quality.roster import roster_exceptions
from tippool.operators.reports.trends import (
    distinct_staff_estimate,
    hourly_tip_quantiles,
    venue_tip_trend,
)
from tippool.operators.timeclock.overlaps import double_counted_time, overlapping_shifts
from tippool.operators.timeclock.punches import punch_timesheet_gaps
from tippool.operators.timeclock.staffing import hourly_staffing
from tippool.plans.trials import (
    backfill_dates,
    bootstrap_raw_tables,
    capture_audit_snapshots,
    compact_audit_log,
    daily_close,
    daily_payouts,
    extract_daily_tips,
    extract_shifts,
    full_ingest,
    incremental_payout_refresh,
    ingest_restart,
    load_raw_tables,
    payout_dashboard_rollup,
    publish_warehouse,
    refresh_after_reload,
    rejected_rows,
    replace_venue_days,
    roster_upsert,
    scheduled_extract,
    shift_upsert,
    strict_read_gate,
    tips_upsert,
    weekly_payroll_export,
)
from tippool.sources.csv_files import csv_roster, csv_shifts, csv_tips
from tippool.sources.sheets import sheet_records, sheet_shifts, sheet_tips
from tippool.streaming.audit import stream_clockout_audit
from tippool.streaming.files import stream_file_ingest
from tippool.streaming.payouts import stream_payouts
from tippool.streaming.timeclock import (
    stream_hourly_punches,
    stream_missed_clockouts,
    stream_punch_intake,
    stream_punch_shifts,
)

__all__ = [
    "audit_coverage",
    "backfill_dates",
    "bootstrap_raw_tables",
    "capture_audit_snapshots",
    "clockout_returns",
    "compact_audit_log",
    "csv_roster",
    "csv_shifts",
    "csv_tips",
    "daily_close",
    "daily_payouts",
    "daily_staff_hours",
    "daily_tip_pool",
    "data_checks",
    "distinct_staff_estimate",
    "double_counted_time",
    "duplicate_keys",
    "early_clockout_rates",
    "early_clockout_risk",
    "early_clockouts",
    "employee_daily_hours",
    "employee_identities",
    "exact_cent_payouts",
    "extract_daily_tips",
    "extract_shifts",
    "extract_time_pool",
    "full_ingest",
    "gratuity_rate_comparison",
    "hourly_staffing",
    "hourly_tip_quantiles",
    "hours_clock_mismatch",
    "incremental_payout_refresh",
    "ingest_restart",
    "latest_audit_snapshots",
    "leftover_carry_forward",
    "load_lateness",
    "load_raw_tables",
    "missing_load_days",
    "name_variants",
    "null_profile",
    "open_shift_hours_estimate",
    "overlapping_shifts",
    "payout_dashboard_rollup",
    "payout_reconciliation",
    "payout_restatement",
    "publish_warehouse",
    "punch_timesheet_gaps",
    "refresh_after_reload",
    "rejected_rows",
    "replace_venue_days",
    "role_weighted_payouts",
    "roster_exceptions",
    "roster_upsert",
    "scheduled_extract",
    "sheet_records",
    "sheet_shifts",
    "sheet_tips",
    "shift_upsert",
    "source_drift",
    "staged_audit_log",
    "staged_shifts",
    "staged_tips",
    "stream_clockout_audit",
    "stream_file_ingest",
    "stream_hourly_punches",
    "stream_missed_clockouts",
    "stream_payouts",
    "stream_punch_intake",
    "stream_punch_shifts",
    "strict_read_gate",
    "tip_entry_outliers",
    "tip_pool_forecast",
    "tips_upsert",
    "unmatched_days",
    "venue_tip_trend",
    "weekly_payroll_export",
    "work_pattern_clusters",
]
