"""Hourly staffing levels per venue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tippool.functions.times import MICROS_PER_HOUR, from_ticks, micros_to_seconds
from tippool.operators.pay.hours import read_staged_shifts
from tippool.operators.skew.balance import repartition_if_balanced
from tippool.operators.timeclock.overlaps import get_clocked_intervals
from tippool.schemas import EMPLOYEE_KEY
from tippool.settings import MAX_SHIFT_HOURS


def aggregate_staffing_by_hour(staged_shifts: DataFrame) -> DataFrame:
    """Compute the distinct employee count and clocked time per venue and clock hour.

    Exploding to one row per shift and hour would grow the table about eightfold before the shuffle.
    Instead, each day's hours are pivoted into 24 columns, summed per employee and then per venue,
    and unpivoted at the end.
    """
    hour, day = MICROS_PER_HOUR, 24 * MICROS_PER_HOUR
    daily_intervals = (
        get_clocked_intervals(staged_shifts)
        .filter(f"stop - start <= {MAX_SHIFT_HOURS * hour}")
        .selectExpr(
            "*", f"explode(sequence(start div {day}, (stop - 1) div {day})) AS day"
        )
        .selectExpr(
            *EMPLOYEE_KEY,
            "day",
            f"start - day * {day} AS start",
            f"stop - day * {day} AS stop",
        )
    )
    # Doubles avoid overflow and sum microseconds exactly for up to millions of employees per hour.
    employee_aggs = [
        f"sum(greatest(least(stop, {(h + 1) * hour}) - greatest(start, {h * hour}), 0D)) AS in_{h}"
        for h in range(24)
    ]
    venue_aggs = ", ".join(
        f"(day * 24 + {h} AS hour, count_if(in_{h} > 0) AS staff_count, sum(in_{h}) AS micros)"
        for h in range(24)
    )
    return (
        repartition_if_balanced(daily_intervals, ["venue_id", "day"])
        .groupBy(*EMPLOYEE_KEY, "day")
        .agg(*map(expr, employee_aggs))
        .groupBy("venue_id", "day")
        .agg(expr(f"array({venue_aggs}) AS hours"))
        .selectExpr("venue_id", "inline(hours)")
        .filter("staff_count > 0")
        .select(
            "venue_id",
            from_ticks(col("hour"), "HOUR").alias("hour_start"),
            "staff_count",
            micros_to_seconds(col("micros")).alias("clocked_seconds"),
        )
    )


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headcount and total clocked time for each venue and hour."""
    return aggregate_staffing_by_hour(read_staged_shifts(spark, data_dir))
