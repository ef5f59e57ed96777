"""Compute payable hours per shift, per employee-day and per venue-day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint

from tippool.functions.numbers import finite_or_null, sum_hours
from tippool.functions.text import strip
from tippool.functions.times import timestamp_diff
from tippool.schemas import VENUE_DAY_KEY
from tippool.sources.tables import read_table


def clock_hours() -> Column:
    """Convert a shift's whole clocked minutes to hours (two decimals); null for open shifts."""
    minutes = timestamp_diff(col("clock_in"), col("clock_out"), "MINUTE")
    # Multiples of 1/60 never fall halfway between two hundredths, so rounding ties cannot occur.
    return rint(minutes * 100 / 60) / 100


def strip_names(df: DataFrame) -> DataFrame:
    """Trim ``employee_name`` for use as a key, preserving case."""
    return df.withColumn("employee_name", strip("employee_name"))


def resolve_hours(shifts_df: DataFrame) -> DataFrame:
    """Clean raw shifts and resolve ``hours_worked`` without dropping rows.

    Manually entered hours override clock times, even when they are zero or the shift is open. Open
    shifts without entered hours get zero. Overnight shifts count fully toward their business date.
    """
    return shifts_df.withColumns(
        {
            "employee_name": strip("employee_name"),
            "hours_worked": coalesce(
                finite_or_null(col("hours_worked")), clock_hours(), lit(0.0)
            ),
            "is_mid_shift_clockout": coalesce("is_mid_shift_clockout", lit(False)),
        }
    )


def stage_shifts(shifts_df: DataFrame) -> DataFrame:
    """Return tip-eligible shifts (positive resolved hours) without deduplicating."""
    return resolve_hours(shifts_df).filter("hours_worked > 0")


def aggregate_hours_by_employee(
    staged_df: DataFrame, day_key: Sequence[str] = VENUE_DAY_KEY
) -> DataFrame:
    """Sum hours and count shifts per employee and business day, as identified by ``day_key``."""
    return staged_df.groupBy(*day_key, "employee_name").agg(
        sum_hours().alias("hours_worked"), count("*").alias("shift_count")
    )


def aggregate_hours_by_day(staged_df: DataFrame) -> DataFrame:
    """Sum hours per venue-day. Names are not needed, which keeps the scan and shuffle small."""
    return staged_df.groupBy(*VENUE_DAY_KEY).agg(
        sum_hours().alias("total_hours_all_staff")
    )


def aggregate_staffing_by_day(staged_df: DataFrame) -> DataFrame:
    """Return total hours, staff count and shift count per venue-day."""
    return (
        aggregate_hours_by_employee(staged_df)
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            sum_hours().alias("total_hours_all_staff"),
            count("*").alias("staff_count"),
            F.sum("shift_count").alias("shift_count"),
        )
    )


def read_staged_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the shifts in ``data_dir``."""
    return stage_shifts(read_table(spark, data_dir, "shifts"))


def staged_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned shifts with payable hours and register the ``staged_shifts`` temp view."""
    staged_df = read_staged_shifts(spark, data_dir)
    staged_df.createOrReplaceTempView("staged_shifts")
    return staged_df


def employee_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per employee and venue-day and register the ``employee_daily_hours`` temp view."""
    hours_df = aggregate_hours_by_employee(read_staged_shifts(spark, data_dir))
    hours_df.createOrReplaceTempView("employee_daily_hours")
    return hours_df


def daily_staff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total hours (the share denominator), staff count and shift count per venue-day."""
    return aggregate_staffing_by_day(read_staged_shifts(spark, data_dir))
