"""What-if analysis of employee payouts under different automatic gratuity rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tippool.functions.numbers import round_money, sum_money
from tippool.operators.pay.payouts import read_payouts
from tippool.operators.pay.pools import pool_amount
from tippool.schemas import EMPLOYEE_KEY

RATE_PERCENTAGES = (15, 18, 19, 20, 22)


def compare_rates(
    payouts_df: DataFrame, percentages: Sequence[int] = RATE_PERCENTAGES
) -> DataFrame:
    """Return each employee's total payout at each rate and its change from ``payouts_df``.

    Hours shares don't depend on the rate, so all rates are aggregated in a single pass.
    """

    def sum_payouts_at_rate(pct: int) -> Column:
        payout = round_money(expr(f"hours_share_pct * pool_at_{pct}"))
        return sum_money(payout).alias(str(pct))

    pool_cols = {f"pool_at_{pct}": pool_amount(pct / 100) for pct in percentages}
    return (
        payouts_df.withColumns(pool_cols)
        .groupBy(*EMPLOYEE_KEY)
        .agg(sum_money().alias("paid"), *map(sum_payouts_at_rate, percentages))
        .unpivot([*EMPLOYEE_KEY, "paid"], None, "rate_pct", "total_payout")
        .select(
            *EMPLOYEE_KEY,
            col("rate_pct").cast("int"),
            "total_payout",
            round_money(expr("total_payout - paid")).alias("payout_change"),
        )
    )


def gratuity_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's total payout under alternative automatic gratuity rates."""
    return compare_rates(read_payouts(spark, data_dir))
