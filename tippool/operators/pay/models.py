"""Staging and intermediate models between the raw tables and the payout table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tippool.operators.pay.hours import (
    aggregate_hours_by_employee,
    stage_shifts,
    strip_names,
)
from tippool.operators.pay.payouts import split_pools
from tippool.operators.pay.pools import stage_tips
from tippool.schemas import RAW_TABLES
from tippool.settings import GRATUITY_RATE
from tippool.sources.tables import read_table

VIEWS = (
    "staged_shifts",
    "staged_tips",
    "staged_audit_log",
    "daily_tip_pool",
    "employee_daily_hours",
)


@dataclass(frozen=True)
class Models:
    """Five views over the raw tables, plus the payouts (date-partitioned if ``by_date`` is set)."""

    staged_shifts: DataFrame
    staged_tips: DataFrame
    staged_audit_log: DataFrame | None
    daily_tip_pool: DataFrame
    employee_daily_hours: DataFrame
    daily_payouts: DataFrame
    by_date: bool = False

    def publish_views(self) -> None:
        """Register each available view as a Spark SQL temp view of the same name."""
        for name in VIEWS:
            if (view_df := getattr(self, name)) is not None:
                view_df.createOrReplaceTempView(name)


def derive_models(
    shifts: DataFrame,
    daily_tips: DataFrame,
    audit_log: DataFrame | None = None,
    rate: float = GRATUITY_RATE,
    by_date: bool = False,
) -> Models:
    """Define the models over the raw tables. ``audit_log`` is only needed for data quality checks.

    ``by_date`` partitions the payouts by date for writing, as in ``split_pools``.
    """
    staged_shifts_df = stage_shifts(shifts)
    staged_tips_df = stage_tips(daily_tips, rate)
    return Models(
        staged_shifts=staged_shifts_df,
        staged_tips=staged_tips_df,
        staged_audit_log=None if audit_log is None else strip_names(audit_log),
        daily_tip_pool=staged_tips_df.drop("loaded_at"),
        employee_daily_hours=aggregate_hours_by_employee(staged_shifts_df),
        daily_payouts=split_pools(shifts, daily_tips, rate, by_date=by_date),
        by_date=by_date,
    )


def read_models(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> Models:
    """Read the raw tables in ``data_dir`` and derive the models from them."""
    return derive_models(
        *(read_table(spark, data_dir, name) for name in RAW_TABLES), rate
    )
