"""Completeness and timeliness checks for raw table loads."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
)

from tippool.functions.numbers import is_finite
from tippool.functions.text import strip
from tippool.operators.pay.hours import read_staged_shifts, aggregate_staffing_by_day
from tippool.operators.pay.pools import aggregate_pools_by_day, read_pools
from tippool.schemas import VENUE_DAY_KEY, RAW_TABLES
from tippool.sources.tables import read_table

_DAILY_TABLES = ("shifts", "daily_tips")


def profile_missing_values(table: DataFrame) -> DataFrame:
    """Count null and unusable (blank or non-finite) values per date and column in one pass."""

    def profile_column(col_name: str, dtype: str) -> Column:
        if dtype == "double":
            unusable_count = count_if(~is_finite(col_name))
        elif dtype == "string":
            unusable_count = count_if(strip(col_name) == "")
        else:
            unusable_count = lit(0)
        return struct(
            lit(col_name).alias("column_name"),
            expr("count(*) AS row_count"),
            count_if(isnull(col_name)).alias("null_count"),
            unusable_count.cast("bigint").alias("unusable_count"),
        )

    profiles = array(
        *(profile_column(col_name, dtype) for col_name, dtype in table.dtypes)
    )
    daily_profiles = table.groupBy("shift_date").agg(profiles.alias("profiles"))
    return daily_profiles.select("shift_date", inline("profiles"))


def find_gaps(table: DataFrame) -> DataFrame:
    """Return the missing date ranges between each venue's first and last loaded dates."""
    venue_window = Window.partitionBy("venue_id").orderBy("shift_date")
    return (
        table.select(*VENUE_DAY_KEY)
        .distinct()
        .withColumn("previous", lag("shift_date").over(venue_window))
        .selectExpr(
            "venue_id",
            "previous + 1 AS first_missing",
            "shift_date - 1 AS last_missing",
            "datediff(shift_date, previous) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def measure_lateness(table: DataFrame) -> DataFrame:
    """Count the venues with late-arriving data for each date.

    A venue is late if its latest load came after the following day, when the daily run is due.
    """
    return (
        table.groupBy(*VENUE_DAY_KEY)
        .agg(expr("datediff(CAST(max(loaded_at) AS date), shift_date) - 1 AS delay"))
        .groupBy("shift_date")
        .agg(
            expr("count(*) AS venue_count"),
            expr("count_if(delay > 0) AS late_venues"),
            expr("count_if(delay IS NULL) AS unknown_venues"),
            expr("max(if(delay < 0, 0, delay)) AS max_delay_days"),
        )
    )


def find_unmatched_days(staged_shifts: DataFrame, pools: DataFrame) -> DataFrame:
    """Return venue-days that have a pool or worked hours but not both, and so have no payouts."""
    return (
        aggregate_pools_by_day(pools)
        .withColumn("has_pool", lit(True))
        .join(aggregate_staffing_by_day(staged_shifts), list(VENUE_DAY_KEY), "full")
        .filter("has_pool IS NULL OR staff_count IS NULL")
        .select(
            *VENUE_DAY_KEY,
            expr("if(has_pool, 'no_staff', 'no_pool') AS problem"),
            col("total_tip_pool").alias("unpaid_pool"),
            expr("coalesce(total_hours_all_staff, 0) AS unpaid_hours"),
            expr("coalesce(staff_count, 0) AS staff_count"),
        )
    )


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    check_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = [
        check_fn(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, results)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per raw table column and business date, to detect broken loads."""
    return _for_each_table(spark, data_dir, RAW_TABLES, profile_missing_values)


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges missing from each venue's shifts and tips, as backfill candidates."""
    return _for_each_table(spark, data_dir, _DAILY_TABLES, find_gaps)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many venues' shifts and tips were loaded late, per business date."""
    return _for_each_table(spark, data_dir, _DAILY_TABLES, measure_lateness)


def unmatched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report venue-days with a pool but no staff, or with worked hours but no pool."""
    return find_unmatched_days(
        read_staged_shifts(spark, data_dir), read_pools(spark, data_dir)
    )
