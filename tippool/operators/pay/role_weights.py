"""Split pools in proportion to hours weighted by each employee's role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, rint, try_divide

from tippool.functions.numbers import (
    MILLIONTHS_PER_UNIT,
    is_finite,
    round_half_away,
    round_money,
)
from tippool.functions.text import strip
from tippool.operators.pay.hours import (
    aggregate_hours_by_employee,
    read_staged_shifts,
    strip_names,
)
from tippool.operators.pay.payouts import join_pools
from tippool.operators.pay.pools import read_pools
from tippool.operators.skew.joins import skew_join
from tippool.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from tippool.settings import DEFAULT_ROLE
from tippool.sources.tables import read_table


def apply_role_weights(
    hours_df: DataFrame, roster_df: DataFrame, role_weights_df: DataFrame
) -> DataFrame:
    """Add ``weight`` and ``weighted_hours`` to each employee-day.

    Employees with multiple roster entries get the highest weight. Those with no role or roster
    entry default to the server role, and roles without a valid weight default to 1.
    """
    valid_weights_df = role_weights_df.filter(is_finite("weight")).filter("weight >= 0")
    role_weight = coalesce("weight", lit(1.0))
    employee_weights_df = (
        strip_names(roster_df)
        .withColumn("role", coalesce(lower(strip("role")), lit(DEFAULT_ROLE)))
        .join(valid_weights_df, "role", "left")
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.max(role_weight).alias("weight"))
    )
    default_weight = (
        valid_weights_df.filter(col("role") == DEFAULT_ROLE)
        .agg(F.max("weight"))
        .scalar()
    )
    scaled_hours = rint(col("hours_worked") * MILLIONTHS_PER_UNIT)
    weighted_hours = round_half_away(scaled_hours * col("weight")) / MILLIONTHS_PER_UNIT
    return (
        skew_join(hours_df, employee_weights_df, EMPLOYEE_KEY, "left")
        .withColumn("weight", coalesce("weight", default_weight, lit(1.0)))
        .withColumn("weighted_hours", weighted_hours)
    )


def split_by_weight(weighted_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Compute one payout per employee-day and pool; null if the day's weighted hours sum to zero."""
    return (
        join_pools(weighted_df, pools_df, "weighted_hours")
        .withColumn(
            "weighted_share", try_divide("weighted_hours", "total_hours_all_staff")
        )
        .select(
            *EMPLOYEE_DAY_KEY,
            "hours_worked",
            "weight",
            "weighted_hours",
            "weighted_share",
            "total_tip_pool",
            round_money(expr("weighted_share * total_tip_pool")).alias("total_payout"),
        )
    )


def role_weighted_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts weighted by role, e.g. so a bartender's hour counts more than a host's."""
    weighted_df = apply_role_weights(
        aggregate_hours_by_employee(read_staged_shifts(spark, data_dir)),
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "role_weights"),
    )
    return split_by_weight(weighted_df, read_pools(spark, data_dir))
