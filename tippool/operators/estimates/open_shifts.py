"""Estimate hours for open shifts, which were never clocked out and earn no tips as recorded."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    percentile,
    when,
)

from tippool.functions.numbers import finite_or_null
from tippool.functions.times import timestamp_diff
from tippool.operators.estimates.holdout import CUTOFF, compute_error_metrics
from tippool.operators.pay.hours import resolve_hours
from tippool.operators.skew.balance import repartition_if_balanced
from tippool.operators.skew.joins import skew_join
from tippool.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY, SHIFT_KEY
from tippool.settings import EXPECTED_HOURS, MAX_SHIFT_HOURS
from tippool.sources.tables import read_table
from tippool.storage.scratch import materialize

log = logging.getLogger(__name__)

# A clock-in more than this long after the employee's median start counts as a return from a break.
_RETURN_AFTER_MINUTES = 120


def suggest_hours(shifts: DataFrame, cutoff: date) -> DataFrame:
    """Estimate hours for all open shifts, and for holdout shifts on or after ``cutoff``.

    The estimate is the employee's median hours before the cutoff for their first shift of the day
    or, if the shift starts unusually late, for their last shift on multi-shift days. Employees
    with no history fall back to ``baseline_hours``, the global median.
    """
    is_open = isnull("clock_out") & finite_or_null(col("hours_worked")).isNull()
    midnight = col("shift_date").cast("timestamp_ntz")
    resolved_shifts = resolve_hours(shifts.withColumn("is_open", is_open)).withColumn(
        "start_minute", timestamp_diff(midnight, col("clock_in"), "MINUTE")
    )
    is_before_cutoff = col("shift_date") < cutoff
    hours = expr(
        f"least(greatest(rint(hours_worked * 100), 1) / 100, {MAX_SHIFT_HOURS})"
    )
    is_history = is_before_cutoff & (col("hours_worked") > 0)
    # The rounded, clamped hours have at most 2,400 distinct values, bounding the histogram size.
    median = coalesce(percentile("hours", 0.5, col("count")), lit(EXPECTED_HOURS))
    baseline = (
        resolved_shifts.filter(is_history)
        .groupBy(hours.alias("hours"))
        .count()
        .agg(median)
    )

    partitioned_shifts = repartition_if_balanced(resolved_shifts, EMPLOYEE_KEY)
    history = partitioned_shifts.filter(is_history).withColumn("hours", hours)
    examples = (
        partitioned_shifts.groupBy(*SHIFT_KEY, "start_minute")
        .agg(
            expr("max(if(hours_worked > 0, hours_worked, NULL)) AS actual_hours"),
            bool_or("is_open").alias("is_open"),
        )
        .filter(
            when(isnull("actual_hours"), col("is_open")).otherwise(~is_before_cutoff)
        )
    )
    is_return = f"start_minute > usual_start + {_RETURN_AFTER_MINUTES}"
    return (
        skew_join(examples, _compute_employee_medians(history), EMPLOYEE_KEY, "left")
        .withColumn("baseline_hours", baseline.scalar())
        .selectExpr(
            *SHIFT_KEY,
            "actual_hours",
            f"coalesce(if({is_return}, return_hours, NULL), usual_hours, baseline_hours)"
            " AS estimated_hours",
            "baseline_hours",
        )
    )


def _compute_employee_medians(history: DataFrame) -> DataFrame:
    """Compute per-employee medians, pre-aggregating to one row per date to bound group size."""
    return (
        history.groupBy(*EMPLOYEE_DAY_KEY, "start_minute")
        .agg(F.max("hours").alias("hours"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            expr("min(start_minute) AS first_start"),
            expr("min_by(hours, start_minute) AS first_hours"),
            expr("if(count(*) > 1, max_by(hours, start_minute), NULL) AS later_hours"),
        )
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            F.median("first_start").alias("usual_start"),
            F.median("first_hours").alias("usual_hours"),
            F.median("later_hours").alias("return_hours"),
        )
    )


def open_shift_hours_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate hours for open shifts from employee history, without modifying the source data."""
    shifts = read_table(spark, data_dir, "shifts")
    estimates = materialize(suggest_hours(shifts, cutoff), "suggestions")
    metrics = compute_error_metrics(
        estimates, "actual_hours", "estimated_hours", "baseline_hours"
    )
    log.info("Suggested hours from %s: %s", cutoff, metrics)
    return estimates.drop("baseline_hours")
