"""Detect early clock-outs and create their audit snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    when,
)

from tippool.functions.numbers import finite_or_null, round_half_even
from tippool.functions.times import timestamp_diff, micros_to_seconds, to_ticks
from tippool.operators.pay.hours import stage_shifts, strip_names
from tippool.operators.skew.joins import skew_join
from tippool.operators.skew.scans import SlicedWindow
from tippool.schemas import AUDIT_LOG, EMPLOYEE_KEY, EMPLOYEE_DAY_KEY, SHIFT_KEY
from tippool.settings import EXPECTED_HOURS
from tippool.sources.tables import read_table

EVENT_TYPE = "mid_shift_clockout"


def classify_shifts(
    shifts: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Add ``hours_at_snapshot`` and the early clock-out ``reason``: flagged, short or null.

    The audit uses second precision while pay truncates to whole minutes, so 7:59:50 is paid as
    7.98 hours but still counts as a full shift here.
    """
    clocked_hours = (
        micros_to_seconds(
            timestamp_diff(col("clock_in"), col("clock_out"), "MICROSECOND")
        )
        / 3600
    )
    resolved_hours = coalesce(
        finite_or_null(col("hours_worked")), round_half_even(clocked_hours), lit(0.0)
    )
    hours = col("hours_at_snapshot")
    is_short = isnotnull("clock_out") & (hours > 0) & (hours < expected_hours)
    reason = when(col("is_mid_shift_clockout"), "flagged").when(is_short, "short")
    return shifts.withColumn("hours_at_snapshot", resolved_hours).withColumn(
        "reason", reason
    )


def find_early_clockouts(
    shifts: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Filter raw shifts to early clock-outs, including unpaid shifts, and trim employee names."""
    return strip_names(
        classify_shifts(shifts, expected_hours).filter("reason IS NOT NULL")
    )


def create_audit_snapshots(
    early_shifts: DataFrame, snapshot_ts: Column, audit_id: Column
) -> DataFrame:
    """Convert early clock-outs to audit log rows."""
    audit_columns = {
        "audit_id": audit_id,
        "event_type": lit(EVENT_TYPE),
        "snapshot_timestamp": snapshot_ts,
        "loaded_at": snapshot_ts,
    }
    return early_shifts.withColumns(audit_columns).select(*AUDIT_LOG)


def find_next_clockins(
    shifts: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """For each distinct early clock-out, find the employee's next paid clock-in that business day.

    Clock-outs and clock-ins are unioned and scanned in descending time order with a running
    minimum of the clock-in time, which avoids a self-join.
    """
    clockouts = (
        find_early_clockouts(shifts, expected_hours)
        .filter("clock_out IS NOT NULL")
        .selectExpr(
            *SHIFT_KEY,
            "clock_out",
            "greatest(clock_out, clock_in + INTERVAL 1 MICROSECOND) AS moment"
        )
    )
    clockins = stage_shifts(shifts).selectExpr(
        *EMPLOYEE_DAY_KEY, "clock_in AS moment", "clock_in AS arrival"
    )
    desc_window, events = SlicedWindow(
        group=EMPLOYEE_DAY_KEY,
        order=[desc("moment"), desc_nulls_last("arrival")],
        slice_by=-to_ticks(col("moment"), "MINUTE"),
    ).adapt_to(clockouts.unionByName(clockins, allowMissingColumns=True))
    break_minutes = timestamp_diff(col("clock_out"), col("returned_at"), "MINUTE")
    return (
        desc_window.with_preceding(
            events.distinct(), "returned_at", F.min, col("arrival")
        )
        .filter("arrival IS NULL")
        .select(
            *SHIFT_KEY, "clock_out", "returned_at", break_minutes.alias("break_minutes")
        )
    )


def compute_early_clockout_rates(
    shifts: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Compute each employee's early clock-out rate over raw shifts, alongside the venue's rate."""
    employee_counts = (
        strip_names(classify_shifts(shifts, expected_hours))
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            expr("count(*) AS shift_rows"),
            expr("count_if(reason = 'flagged') AS flagged_rows"),
            expr("count_if(reason = 'short') AS short_rows"),
        )
    )
    venue_rates = employee_counts.groupBy("venue_id").agg(
        expr("sum(flagged_rows + short_rows) / sum(shift_rows) AS venue_early_rate")
    )
    employee_rates = employee_counts.withColumn(
        "early_rate", expr("(flagged_rows + short_rows) / shift_rows")
    )
    return skew_join(employee_rates, venue_rates, ["venue_id"])


def early_clockouts(
    spark: SparkSession, data_dir: str, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Return all raw shifts that ended early, based on their flag or duration."""
    early_shifts = find_early_clockouts(
        read_table(spark, data_dir, "shifts"), expected_hours
    )
    return early_shifts.select(*SHIFT_KEY, "clock_out", "hours_at_snapshot", "reason")


def clockout_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon employees who clocked out early returned that business day."""
    return find_next_clockins(read_table(spark, data_dir, "shifts"))


def early_clockout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's early clock-out rate alongside their venue's rate."""
    return compute_early_clockout_rates(read_table(spark, data_dir, "shifts"))
