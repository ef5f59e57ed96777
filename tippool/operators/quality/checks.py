"""Data quality checks run after each build. A check fails if any rows violate its rule."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tippool.functions.numbers import to_cents, round_money, sum_money
from tippool.operators.pay.models import Models, read_models
from tippool.operators.pay.payouts import read_payouts
from tippool.operators.pay.pools import read_pools
from tippool.schemas import VENUE_DAY_KEY, EMPLOYEE_DAY_KEY, SHIFT_KEY
from tippool.settings import TOLERANCE_CENTS

# The expected unique key of each model.
GRAINS = {
    "staged_shifts": SHIFT_KEY,
    "daily_tip_pool": VENUE_DAY_KEY,
    "staged_audit_log": ("audit_id",),
    "daily_payouts": EMPLOYEE_DAY_KEY,
}


@dataclass(frozen=True)
class Check:
    """A rule (``not_null``, ``unique`` or ``reconciles``) applied to columns of a model."""

    model: str
    rule: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.model}.{self.rule}.{','.join(self.columns)}"


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [Check(model, "not_null", (column,)) for column in columns]


def _unique_check(model: str) -> Check:
    return Check(model, "unique", GRAINS[model])


RECONCILIATION_CHECK = Check("daily_payouts", "reconciles", ("total_payout",))
CHECKS = (
    *_not_null_checks("staged_shifts", "shift_date", "employee_name", "clock_in"),
    *_not_null_checks("daily_tip_pool", "shift_date", "gross_sales"),
    _unique_check("daily_tip_pool"),
    *_not_null_checks("staged_audit_log", "audit_id"),
    _unique_check("staged_audit_log"),
    *_not_null_checks("daily_payouts", "shift_date", "employee_name"),
    *_not_null_checks(
        "daily_payouts", "hours_worked", "hours_share_pct", "total_payout"
    ),
    _unique_check("daily_payouts"),
    RECONCILIATION_CHECK,
)
# Maps each check to the column that holds its failure count.
_FAILURE_COUNT_COLUMNS = {
    check: f"failures_{index}" for index, check in enumerate(CHECKS)
}


def count_duplicate_keys(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain nulls."""
    counts_df = (
        df.dropna(subset=key_cols).groupBy(*key_cols).agg(count("*").alias("row_count"))
    )
    return counts_df.filter("row_count > 1")


def reconcile(
    pools_df: DataFrame, payouts_df: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Return pools that differ from their day's total payouts by more than the tolerance.

    The day's payouts are counted once per copy of a pool, so a tips record entered twice shows as
    four times the pool. Both sides are aggregated before the join, then the payout total is
    multiplied by the number of copies.
    """
    daily_paid_df = payouts_df.groupBy(*VENUE_DAY_KEY).agg(sum_money().alias("paid"))
    compared_df = _with_payout_diff(
        _count_pool_copies(pools_df).join(daily_paid_df, list(VENUE_DAY_KEY))
    )
    mismatched_df = compared_df.filter(_exceeds_tolerance(tolerance_cents))
    return mismatched_df.select(
        *VENUE_DAY_KEY, "total_tip_pool", "summed_payouts", "payout_diff"
    )


def _count_pool_copies(pools_df: DataFrame) -> DataFrame:
    return pools_df.groupBy(*VENUE_DAY_KEY, "total_tip_pool").agg(
        count("*").alias("copies")
    )


def _with_payout_diff(daily_totals_df: DataFrame) -> DataFrame:
    summed_df = daily_totals_df.withColumn(
        "summed_payouts", round_money(expr("copies * paid"))
    )
    difference = round_money(expr("abs(total_tip_pool - summed_payouts)"))
    return summed_df.withColumn("payout_diff", difference)


def _exceeds_tolerance(tolerance_cents: int) -> Column:
    return to_cents(col("payout_diff")) > tolerance_cents


def find_failing_rows(
    models: Models, check: Check, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Return one row for each failure of ``check``."""
    df = getattr(models, check.model)
    if check.rule == "not_null":
        return df.filter(isnull(*check.columns))
    if check.rule == "unique":
        return count_duplicate_keys(df, check.columns)
    return reconcile(models.daily_tip_pool, df, tolerance_cents)


def run_checks(models: Models, tolerance_cents: int = TOLERANCE_CENTS) -> DataFrame:
    """Return one row per check with its failure count, evaluating each model in a single pass."""
    count_dfs = [
        _count_failures_by_key(models, model)
        for model in GRAINS
        if model != RECONCILIATION_CHECK.model
    ]
    count_dfs.append(_count_payout_failures_by_day(models, tolerance_cents))
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    )
    results = (
        _check_result_struct(check, zeroifnull(F.sum(_FAILURE_COUNT_COLUMNS[check])))
        for check in CHECKS
    )
    report_df = combined_df.agg(array(*results).alias("outcomes")).select(
        inline("outcomes")
    )
    return report_df.withColumn("passed", expr("failures = 0"))


def _count_failures_by_key(
    models: Models, model: str, *extra_aggs: Column
) -> DataFrame:
    """Count not-null and uniqueness failures per key, or per row if there is no uniqueness check."""
    df = getattr(models, model)
    checks = [check for check in CHECKS if check.model == model]
    null_flags = {
        _FAILURE_COUNT_COLUMNS[check]: isnull(*check.columns)
        for check in checks
        if check.rule == "not_null"
    }
    if _unique_check(model) not in checks:
        return df.select(
            *(
                is_null.cast("bigint").alias(name)
                for name, is_null in null_flags.items()
            )
        )
    key_cols = GRAINS[model]
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    is_duplicate = expr(
        f"bigint(count(*) > 1 AND {key_not_null}) AS {_FAILURE_COUNT_COLUMNS[_unique_check(model)]}"
    )
    null_counts = (
        count_if(is_null).alias(name) for name, is_null in null_flags.items()
    )
    return df.groupBy(*key_cols).agg(is_duplicate, *null_counts, *extra_aggs)


def _count_payout_failures_by_day(models: Models, tolerance_cents: int) -> DataFrame:
    """Count the failures of all payout checks per venue-day.

    A day can match multiple pools, so it is exploded into two rows to avoid double counting: one
    joins to the pools for reconciliation, and the other stays unmatched and holds the not-null and
    uniqueness failure counts.
    """
    key_counts_df = _count_failures_by_key(
        models, RECONCILIATION_CHECK.model, sum_money().alias("paid")
    )
    failure_cols = [
        name
        for name in key_counts_df.columns
        if name in _FAILURE_COUNT_COLUMNS.values()
    ]
    daily_totals_df = key_counts_df.groupBy(*VENUE_DAY_KEY).agg(
        sum_money("paid").alias("paid"),
        *(F.sum(name).alias(name) for name in failure_cols),
    )
    pools_df = _count_pool_copies(models.daily_tip_pool).withColumn(
        "meets_pools", lit(True)
    )
    exploded_df = daily_totals_df.withColumn("meets_pools", explode(lit([False, True])))
    return _with_payout_diff(
        exploded_df.join(pools_df, [*VENUE_DAY_KEY, "meets_pools"], "left")
    ).select(
        _exceeds_tolerance(tolerance_cents)
        .cast("bigint")
        .alias(_FAILURE_COUNT_COLUMNS[RECONCILIATION_CHECK]),
        *(when(~col("meets_pools"), col(name)).alias(name) for name in failure_cols),
    )


def _check_result_struct(check: Check, failure_count: Column) -> Column:
    return struct(
        lit(check.model).alias("model"),
        lit(check.rule).alias("rule"),
        lit(",".join(check.columns)).alias("column_name"),
        failure_count.alias("failures"),
    )


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return the duplicate keys of all models; columns outside a model's key are null."""
    duplicate_dfs = [
        count_duplicate_keys(getattr(models, model), key_cols).withColumn(
            "model", lit(model)
        )
        for model, key_cols in GRAINS.items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), duplicate_dfs
    )
    return combined_df.select("model", *SHIFT_KEY, "audit_id", "row_count")


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15 post-build data quality checks and return their failure counts."""
    return run_checks(read_models(spark, data_dir))


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue-days whose payouts differ from the tip pool by more than two cents."""
    return reconcile(read_pools(spark, data_dir), read_payouts(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that violate the declared grain of shifts, pools, the audit log or payouts."""
    return find_duplicate_keys(read_models(spark, data_dir))
