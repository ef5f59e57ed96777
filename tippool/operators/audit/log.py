"""Query the append-only audit log, which stores every snapshot of a shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tippool.functions.numbers import hours_diff
from tippool.operators.audit.clockouts import find_early_clockouts
from tippool.operators.pay.hours import strip_names
from tippool.schemas import SHIFT_KEY
from tippool.sources.tables import read_table


def get_latest_snapshots(audit_log: DataFrame) -> DataFrame:
    """Return the latest snapshot of each logged shift, with a summary of its capture history."""
    return (
        strip_names(audit_log)
        .groupBy(*SHIFT_KEY)
        .agg(
            expr(
                "max((snapshot_timestamp, audit_id, clock_out, hours_at_snapshot)) AS latest"
            ),
            expr("count(DISTINCT audit_id) AS captures"),
            expr("min(snapshot_timestamp) AS first_captured_at"),
            expr("min(hours_at_snapshot) <> max(hours_at_snapshot) AS hours_changed"),
        )
        .select(
            *SHIFT_KEY,
            "latest.audit_id",
            "latest.snapshot_timestamp",
            "latest.clock_out",
            "latest.hours_at_snapshot",
            "captures",
            "first_captured_at",
            "hours_changed",
        )
    )


def compare_with_log(early_shifts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Reconcile early clock-outs with the audit log as matched, changed, missing or orphan."""
    expected = early_shifts.groupBy(*SHIFT_KEY).agg(
        F.max("hours_at_snapshot").alias("shift_hours")
    )
    logged = get_latest_snapshots(audit_log).selectExpr(
        *SHIFT_KEY, "hours_at_snapshot AS logged_hours"
    )
    shift_hours = col("shift_hours")
    logged_hours = col("logged_hours")
    hours_match = (shift_hours == logged_hours) | (
        hours_diff(shift_hours, logged_hours) == 0
    )
    status = (
        when(logged_hours.isNull(), "missing")
        .when(shift_hours.isNull(), "orphan")
        .when(hours_match, "matched")
        .otherwise("changed")
    )
    return expected.join(logged, list(SHIFT_KEY), "full").withColumn("status", status)


def staged_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with trimmed names and register the ``staged_audit_log`` temp view."""
    staged = strip_names(read_table(spark, data_dir, "audit_log"))
    staged.createOrReplaceTempView("staged_audit_log")
    return staged


def latest_audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot and capture count for each shift in the audit log."""
    return get_latest_snapshots(read_table(spark, data_dir, "audit_log"))


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unlogged early clock-outs, orphan snapshots and hours changed since capture."""
    early_shifts = find_early_clockouts(read_table(spark, data_dir, "shifts"))
    return compare_with_log(early_shifts, read_table(spark, data_dir, "audit_log"))
