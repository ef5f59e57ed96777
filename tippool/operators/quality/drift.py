"""Detect source changes to previously loaded days and compute their impact on payouts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tippool.functions.numbers import finite_or_null, round_money, sum_money
from tippool.functions.times import is_in_dates
from tippool.operators.pay.hours import strip_names
from tippool.operators.pay.payouts import split_pools
from tippool.operators.skew.joins import skew_join
from tippool.schemas import VENUE_DAY_KEY, EMPLOYEE_DAY_KEY, SHIFT_KEY
from tippool.session import run_concurrently
from tippool.settings import GRATUITY_RATE
from tippool.sources.extract import DAILY_DATASETS, Sources
from tippool.sources.tables import read_table
from tippool.storage.scratch import materialize
from tippool.storage.table import collect_distinct_dates

_COMPARED_COLUMNS = (*SHIFT_KEY, "clock_out", "hours_worked", "is_mid_shift_clockout")


def find_drift(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return shifts whose stored and source row counts differ, for venue-days present in both."""
    stored_df = strip_names(
        stored_df.filter(is_in_dates(collect_distinct_dates(source_df)))
    ).withColumns(
        {
            "hours_worked": finite_or_null(col("hours_worked")),
            "is_mid_shift_clockout": expr("is_mid_shift_clockout IS TRUE"),
        }
    )
    combined_df = stored_df.selectExpr(*_COMPARED_COLUMNS, "true AS is_stored").union(
        source_df.selectExpr(*_COMPARED_COLUMNS, "false")
    )
    counts = [
        expr("count_if(is_stored) AS stored_rows"),
        expr("count_if(NOT is_stored) AS source_rows"),
    ]
    mismatched_df = (
        combined_df.groupBy(*_COMPARED_COLUMNS)
        .agg(*counts)
        .filter("stored_rows <> source_rows")
    )
    shared_days_df = (
        combined_df.groupBy(*VENUE_DAY_KEY)
        .agg(*counts)
        .filter("stored_rows > 0 AND source_rows > 0")
    )
    return skew_join(mismatched_df, shared_days_df, VENUE_DAY_KEY, "semi")


def restate_payouts(
    shifts_df: DataFrame,
    daily_tips_df: DataFrame,
    source_shifts_df: DataFrame,
    source_tips_df: DataFrame,
    rate: float = GRATUITY_RATE,
) -> DataFrame:
    """Return employee-days whose payout changes when source venue-days replace the stored ones.

    Old and new payouts are computed only for venue-days present in the source.
    """
    affected_days_df = (
        source_shifts_df.select(*VENUE_DAY_KEY)
        .union(source_tips_df.select(*VENUE_DAY_KEY))
        .distinct()
    )
    is_affected_date = is_in_dates(collect_distinct_dates(affected_days_df))

    def build_snapshots(
        stored_df: DataFrame, source_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        before_df = skew_join(
            stored_df.filter(is_affected_date), affected_days_df, VENUE_DAY_KEY, "semi"
        ).drop("loaded_at")
        unchanged_df = skew_join(
            before_df,
            source_df.select(*VENUE_DAY_KEY).distinct(),
            VENUE_DAY_KEY,
            "anti",
        )
        return before_df, unchanged_df.unionByName(
            source_df.select(*unchanged_df.columns)
        )

    old_shifts_df, new_shifts_df = build_snapshots(shifts_df, source_shifts_df)
    old_tips_df, new_tips_df = build_snapshots(daily_tips_df, source_tips_df)
    old_payouts_df = split_pools(old_shifts_df, old_tips_df, rate).selectExpr(
        *EMPLOYEE_DAY_KEY, "total_payout AS old"
    )
    new_payouts_df = split_pools(new_shifts_df, new_tips_df, rate).selectExpr(
        *EMPLOYEE_DAY_KEY, "total_payout AS new"
    )
    return (
        old_payouts_df.unionByName(new_payouts_df, allowMissingColumns=True)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(sum_money("old").alias("old"), sum_money("new").alias("new"))
        .select(
            *EMPLOYEE_DAY_KEY,
            col("old").alias("old_payout"),
            col("new").alias("new_payout"),
            round_money(expr("coalesce(new, 0) - coalesce(old, 0)")).alias(
                "adjustment"
            ),
        )
        .filter("adjustment <> 0")
    )


def _read_source_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return materialize(Sources.from_tables(spark, data_dir).rows(dataset), dataset)


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts inserted, updated or deleted in the source after their day was loaded."""
    return find_drift(
        read_table(spark, data_dir, "shifts"),
        _read_source_rows(spark, data_dir, "shifts"),
    )


def payout_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout adjustments per employee-day caused by late-arriving or corrected source rows."""
    stored_dfs = [read_table(spark, data_dir, name) for name in DAILY_DATASETS]
    readers = [
        partial(_read_source_rows, spark, data_dir, name) for name in DAILY_DATASETS
    ]
    return restate_payouts(*stored_dfs, *run_concurrently(spark, *readers))
