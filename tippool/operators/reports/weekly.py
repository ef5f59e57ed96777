"""Weekly totals for payroll and for a dashboard."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from tippool.functions.numbers import sum_hours, sum_money
from tippool.functions.times import week_start
from tippool.operators.pay.payouts import SHARES
from tippool.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY


def aggregate_by_week(payouts: DataFrame) -> DataFrame:
    """Aggregate ``paid_days``, ``hours_worked`` and each share per employee and week.

    A day with two pools is paid from both, but its hours are counted only once.
    """
    return (
        payouts.groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            F.max("hours_worked").alias("hours_worked"),
            *[sum_money(share).alias(share) for share in SHARES],
        )
        .groupBy(*EMPLOYEE_KEY, week_start("shift_date").alias("week_start"))
        .agg(
            count("*").alias("paid_days"),
            sum_hours().alias("hours_worked"),
            *[sum_money(share).alias(share) for share in SHARES],
        )
    )


def weekly_payroll(payouts: DataFrame) -> DataFrame:
    """Compute each employee's weekly hours and tips by type, with a running payout total."""
    return aggregate_by_week(payouts).withColumn(
        "payout_to_date", sum_money(over=_employee_week_window())
    )


def summarise_payouts(payouts: DataFrame, venues: DataFrame) -> DataFrame:
    """Roll up weekly headcount, hours and payouts by venue, chain and overall, with a grand total.

    Each employee belongs to one venue, so headcounts are additive within a week. The grand total
    counts each employee in their first week only, so no level needs a distinct count.
    """
    weekly_venue_totals = (
        aggregate_by_week(payouts)
        .withColumn("is_first_week", row_number().over(_employee_week_window()) == 1)
        .groupBy("venue_id", "week_start")
        .agg(
            expr("count(*) AS people"),
            expr("count_if(is_first_week) AS newcomers"),
            sum_hours().alias("hours_worked"),
            sum_money().alias("total_payout"),
        )
    )
    return (
        weekly_venue_totals.join(venues, "venue_id", "left")
        .rollup("week_start", "chain_name", "venue_id")
        .agg(
            expr(
                "array('venue', 'chain', 'week', 'total')[bit_count(grouping_id())] AS level"
            ),
            expr(
                "if(grouping(week_start) = 1, sum(newcomers), sum(people)) AS employee_count"
            ),
            sum_hours().alias("hours_worked"),
            sum_money().alias("total_payout"),
        )
        .selectExpr(
            "level",
            "week_start",
            "chain_name",
            "venue_id",
            "employee_count",
            "hours_worked",
            "total_payout",
            "try_divide(total_payout, hours_worked) AS tips_per_hour",
        )
    )


def _employee_week_window() -> WindowSpec:
    return Window.partitionBy(*EMPLOYEE_KEY).orderBy("week_start")
