"""Trends in tips per hour and headcount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    try_divide,
    unix_date,
    xxhash64,
)

from tippool.functions.numbers import sum_hours, sum_money
from tippool.functions.times import week_start
from tippool.operators.pay.hours import aggregate_hours_by_day, read_staged_shifts
from tippool.operators.pay.payouts import read_payouts
from tippool.operators.pay.pools import aggregate_pools_by_day, read_pools
from tippool.schemas import VENUE_DAY_KEY, EMPLOYEE_KEY

PERCENTILES = (10, 25, 50, 75, 90, 99)
STAFF_WINDOW_DAYS = (1, 7, 28)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_tips_per_hour_trend(
    staged_shifts: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute daily, trailing 7-day and week-ago tips per hour for each paid venue-day."""
    venue_window = Window.partitionBy("venue_id").orderBy("day_no")

    def tips_per_hour(start_offset: int, end_offset: int) -> Column:
        frame = venue_window.rangeBetween(start_offset, end_offset)
        tips = sum_money("total_tip_pool", frame)
        return try_divide(tips, sum_hours("total_hours_all_staff", frame))

    return (
        aggregate_pools_by_day(pools)
        .join(aggregate_hours_by_day(staged_shifts), list(VENUE_DAY_KEY))
        .withColumn("day_no", unix_date("shift_date"))
        .select(
            *VENUE_DAY_KEY,
            "total_tip_pool",
            "total_hours_all_staff",
            tips_per_hour(0, 0).alias("tips_per_hour"),
            tips_per_hour(-6, 0).alias("trailing_tips_per_hour"),
            tips_per_hour(-7, -7).alias("week_ago_tips_per_hour"),
        )
    )


def estimate_quantiles(
    payouts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate weekly percentiles of tips per hour over all payouts, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        payouts.filter("hours_worked > 0")
        .withColumn("hourly", expr("total_payout / hours_worked"))
        .groupBy(week_start("shift_date").alias("week_start"))
        .agg(
            count("hourly").alias("value_count"),
            percentile_approx("hourly", fractions, _PERCENTILE_ACCURACY).alias(
                "tips_per_hour"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "week_start",
            "value_count",
            inline(arrays_zip("percentile", "tips_per_hour")),
        )
        .select("week_start", "percentile", "value_count", "tips_per_hour")
    )


def estimate_distinct_staff(
    staged_shifts: DataFrame, window_days: Sequence[int] = STAFF_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct employees in the trailing windows of each date, as ``staff_<days>d``.

    Each date is aggregated to one fixed-size HyperLogLog sketch, which is then merged into every
    window that includes that date.
    """

    def estimate_headcount(days: int) -> Column:
        merged_sketch = hll_union_agg(expr(f"if(age < {days}, people, NULL)"))
        return hll_sketch_estimate(merged_sketch).alias(f"staff_{days}d")

    return (
        staged_shifts.groupBy("shift_date")
        .agg(
            count("*").alias("shifts"),
            hll_sketch_agg(xxhash64(*EMPLOYEE_KEY), _SKETCH_BITS).alias("people"),
        )
        .selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(expr("shift_date + age AS shift_date"))
        .agg(
            expr("max(if(age = 0, shifts, NULL)) AS shift_count"),
            *map(estimate_headcount, window_days),
        )
        .filter("shift_count IS NOT NULL")
    )


def venue_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each venue's daily, trailing 7-day and week-ago tips per worked hour."""
    return compute_tips_per_hour_trend(
        read_staged_shifts(spark, data_dir), read_pools(spark, data_dir)
    )


def hourly_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly percentiles of tips per worked hour across all venues, as a benchmark."""
    return estimate_quantiles(read_payouts(spark, data_dir))


def distinct_staff_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct employee counts per date and over the trailing 7 and 28 days."""
    return estimate_distinct_staff(read_staged_shifts(spark, data_dir))
