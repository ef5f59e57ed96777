"""Reconciliation of payouts against the roster, which the payout calculation does not use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tippool.functions.numbers import sum_money
from tippool.operators.pay.hours import strip_names
from tippool.operators.pay.payouts import read_payouts
from tippool.schemas import EMPLOYEE_KEY
from tippool.sources.tables import read_table


def find_roster_exceptions(payouts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return paid employees with no roster entry (``unknown``) or only ``inactive`` entries."""
    roster_status = (
        strip_names(roster)
        .groupBy(*EMPLOYEE_KEY)
        .agg(expr("bool_or(is_active IS NOT FALSE) AS is_active"))
    )
    payout_totals = payouts.groupBy(*EMPLOYEE_KEY).agg(
        count_distinct("shift_date").alias("paid_days"),
        F.max("shift_date").alias("last_paid_date"),
        sum_money().alias("total_payout"),
    )
    return (
        payout_totals.join(roster_status, list(EMPLOYEE_KEY), "left")
        .filter("is_active IS NOT TRUE")
        .selectExpr(
            *EMPLOYEE_KEY,
            "if(is_active IS NULL, 'unknown', 'inactive') AS status",
            "paid_days",
            "last_paid_date",
            "total_payout",
        )
    )


def roster_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees who received payouts but are missing from the roster or marked inactive."""
    roster = read_table(spark, data_dir, "employees")
    return find_roster_exceptions(read_payouts(spark, data_dir), roster)
