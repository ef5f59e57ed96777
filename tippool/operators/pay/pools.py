"""Compute the daily tip pool: automatic gratuity on sales, plus cash and card tips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tippool.functions.numbers import (
    to_cents,
    finite_or_null,
    is_finite,
    round_half_even,
    round_money,
    sum_money,
)
from tippool.schemas import VENUE_DAY_KEY
from tippool.settings import GRATUITY_RATE
from tippool.sources.tables import read_table


def pool_amount(rate: float) -> Column:
    """Return tips plus the unrounded gratuity at ``rate``, rounding only the total."""
    return round_money(
        col("gross_sales") * rate + col("cash_tips") + col("credit_tips")
    )


def stage_tips(daily_tips_df: DataFrame, rate: float = GRATUITY_RATE) -> DataFrame:
    """Keep rows with finite sales, default missing tips to zero, and add gratuity and pool amounts."""
    tip_cols = {
        name: coalesce(finite_or_null(col(name)), lit(0.0))
        for name in ("cash_tips", "credit_tips")
    }
    amount_cols = {
        "auto_gratuity_amount": round_money(col("gross_sales") * rate),
        "total_tip_pool": pool_amount(rate),
    }
    return (
        daily_tips_df.filter(is_finite("gross_sales"))
        .withColumns(tip_cols)
        .withColumns(amount_cols)
    )


def build_pools(daily_tips_df: DataFrame, rate: float = GRATUITY_RATE) -> DataFrame:
    """Build one pool per staged tips record, so a date entered twice produces two pools."""
    return stage_tips(daily_tips_df, rate).drop("loaded_at")


def aggregate_pools_by_day(pools_df: DataFrame) -> DataFrame:
    """Sum the pools for each venue-day."""
    return pools_df.groupBy(*VENUE_DAY_KEY).agg(
        sum_money("total_tip_pool").alias("total_tip_pool")
    )


def compare_with_extract_time(
    pools_df: DataFrame, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Compare each pool with the extract-time calculation, which rounds the gratuity first."""
    extract_pool = round_half_even(expr("extract_gratuity + cash_tips + credit_tips"))
    diff_cents = to_cents(expr("extract_pool - total_tip_pool")).try_cast("bigint")
    return (
        pools_df.withColumn(
            "extract_gratuity", round_half_even(col("gross_sales") * rate)
        )
        .withColumn("extract_pool", extract_pool)
        .select(
            *VENUE_DAY_KEY,
            "extract_gratuity",
            "extract_pool",
            "total_tip_pool",
            diff_cents.alias("gap_cents")
        )
    )


def read_pools(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Read the daily tips in ``data_dir`` and build their pools."""
    return build_pools(read_table(spark, data_dir, "daily_tips"), rate)


def staged_tips(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Return cleaned tips with pool and load time, and register the ``staged_tips`` temp view."""
    staged_df = stage_tips(read_table(spark, data_dir, "daily_tips"), rate)
    staged_df.createOrReplaceTempView("staged_tips")
    return staged_df


def daily_tip_pool(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Return daily pools and register the ``daily_tip_pool`` and ``staged_tips`` temp views."""
    pools_df = staged_tips(spark, data_dir, rate).drop("loaded_at")
    pools_df.createOrReplaceTempView("daily_tip_pool")
    return pools_df


def extract_time_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rounding the gratuity first, as is done at extract time, changes each pool."""
    return compare_with_extract_time(read_pools(spark, data_dir))
