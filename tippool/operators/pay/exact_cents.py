"""Allocate pools with the largest remainder method so that payouts sum exactly to the pool."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, try_multiply, when

from tippool.functions.numbers import as_decimal
from tippool.operators.pay.hours import aggregate_hours_by_employee, read_staged_shifts
from tippool.operators.pay.payouts import join_pools
from tippool.operators.pay.pools import aggregate_pools_by_day, read_pools
from tippool.operators.skew.joins import broadcast_if_small, skew_join
from tippool.operators.skew.numbering import number_rows
from tippool.schemas import VENUE_DAY_KEY, EMPLOYEE_DAY_KEY
from tippool.storage.scratch import materialize

# Maximum shifts per venue-day for which employees are ranked in a single task.
RANK_LIMIT = 200_000


def split_by_largest_remainder(
    staged_df: DataFrame, pools_df: DataFrame, rank_limit: int = RANK_LIMIT
) -> DataFrame:
    """Allocate the whole cents of each quota, then assign leftover cents by largest remainder.

    Quotas are exact fractions, and ties are broken by ascending employee name. Payouts are null for
    days where the pool in cents overflows bigint or cents times hours exceeds 32 digits.
    """
    pool_cents = (as_decimal(col("total_tip_pool"), 2) * 100).try_cast("bigint")
    employee_hours = as_decimal(col("hours_worked"), 6)
    total_hours = as_decimal(col("total_hours_all_staff"), 6)
    abs_pool_cents = F.abs(col("pool_cents").cast("decimal(19, 0)"))
    numerator = when(
        try_multiply(abs_pool_cents, col("day_hours")).isNotNull(),
        abs_pool_cents * employee_hours,
    )
    quotas_df = (
        join_pools(
            aggregate_hours_by_employee(staged_df), aggregate_pools_by_day(pools_df)
        )
        .withColumns({"pool_cents": pool_cents, "day_hours": total_hours})
        .filter("total_hours_all_staff > 0")
        .withColumn("numerator", numerator)
        .selectExpr(
            *EMPLOYEE_DAY_KEY,
            "hours_worked",
            "pool_cents",
            "numerator div day_hours AS whole_cents",
            "numerator % day_hours AS remainder",
        )
    )
    skewed_days_df = (
        staged_df.groupBy(*VENUE_DAY_KEY)
        .count()
        .filter(col("count") > rank_limit)
        .select(*VENUE_DAY_KEY)
    )
    return _mark_extra_cents(
        quotas_df, materialize(skewed_days_df, "large-days")
    ).selectExpr(
        *EMPLOYEE_DAY_KEY,
        "hours_worked",
        "pool_cents",
        "if(pool_cents < 0, -1, 1) * (whole_cents + if(extra_cent, 1, 0)) AS payout_cents",
        "extra_cent",
    )


def _mark_extra_cents(quotas_df: DataFrame, skewed_days_df: DataFrame) -> DataFrame:
    if skewed_days_df.isEmpty():
        return _rank_with_window(quotas_df)
    skewed_days_df, quotas_df = broadcast_if_small(skewed_days_df), materialize(
        quotas_df, "quotas"
    )
    non_skewed_df, skewed_df = (
        quotas_df.join(skewed_days_df, list(VENUE_DAY_KEY), how)
        for how in ("anti", "semi")
    )
    return _rank_with_window(non_skewed_df).union(_rank_with_range_sort(skewed_df))


def _rank_with_window(quotas_df: DataFrame) -> DataFrame:
    day_window = Window.partitionBy(*VENUE_DAY_KEY)
    rank = row_number().over(day_window.orderBy(desc("remainder"), "employee_name"))
    remaining_cents = F.abs("pool_cents") - F.sum("whole_cents").over(day_window)
    return quotas_df.withColumn("extra_cent", rank <= remaining_cents)


def _rank_with_range_sort(quotas_df: DataFrame) -> DataFrame:
    """Flag extra cents using one range-partitioned sort, for days too large for a single task."""
    numbered_df = number_rows(
        quotas_df, [*VENUE_DAY_KEY, desc("remainder"), "employee_name"], "place"
    )
    cutoffs_df = numbered_df.groupBy(*VENUE_DAY_KEY).agg(
        expr("min(place) + abs(max(pool_cents)) - sum(whole_cents) AS first_without")
    )
    ranked_df = skew_join(numbered_df, cutoffs_df, VENUE_DAY_KEY)
    return ranked_df.selectExpr(
        *quotas_df.columns, "place < first_without AS extra_cent"
    )


def exact_cent_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts in whole cents that sum exactly to each day's pool."""
    return split_by_largest_remainder(
        read_staged_shifts(spark, data_dir), read_pools(spark, data_dir)
    )
