"""Carry unpaid pools and rounding remainders forward into a venue's next pool.

Each day's carry-out depends on its carry-in, so a venue's days are processed in date order.
Employees with equal hours get equal payouts, which reduces a day to a few entries: its pool, and a
headcount per distinct hours value. Venues with few enough entries are folded in a single array
aggregate expression. Larger venues are processed iteratively, one distributed step per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tippool.functions.numbers import as_decimal, round_half_away, sum_hours
from tippool.operators.pay.hours import aggregate_hours_by_employee, read_staged_shifts
from tippool.operators.pay.pools import aggregate_pools_by_day, read_pools
from tippool.operators.skew.joins import skew_join
from tippool.schemas import VENUE_DAY_KEY, to_ddl
from tippool.sources.tables import create_empty_df
from tippool.storage.scratch import materialize, create_scratch_folder
from tippool.storage.table import Table, collect_distinct_dates

# Maximum entries per venue that a single task folds in memory (about 30 MB).
FOLD_LIMIT = 1_000_000

_CENTS_TYPE = "decimal(38, 0)"
_LEDGER_SCHEMA = {
    "venue_id": "bigint",
    "shift_date": "date",
    "pool_cents": _CENTS_TYPE,
    "carried_out_cents": _CENTS_TYPE,
}


def carry_forward_remainders(
    staged_df: DataFrame, pools_df: DataFrame, fold_limit: int = FOLD_LIMIT
) -> DataFrame:
    """Return the cents carried in, paid and carried out for each venue-day that has a pool.

    Amounts that overflow bigint are returned as null without affecting later days. After a pool of
    more than 26 digits, the carried balance is unknown and is also null.
    """
    grouped_by_hours = aggregate_hours_by_employee(staged_df).groupBy(
        *VENUE_DAY_KEY, "hours_worked"
    )
    headcounts_df = grouped_by_hours.agg(
        count("*").alias("heads"), sum_hours().alias("hours_together")
    )
    pool_cents = (as_decimal(col("total_tip_pool"), 2) * 100).cast(_CENTS_TYPE)
    daily_pools_df = aggregate_pools_by_day(pools_df).select(
        *VENUE_DAY_KEY, pool_cents.alias("pool_cents")
    )
    entries_df = materialize(
        headcounts_df.unionByName(daily_pools_df, allowMissingColumns=True), "entries"
    )
    large_venues_df = (
        entries_df.groupBy("venue_id").count().filter(col("count") > fold_limit)
    )
    if large_venues_df.isEmpty():
        ledger_df = _build_ledger_by_fold(entries_df)
    else:
        ledger_df = _build_ledger_by_fold(
            skew_join(entries_df, large_venues_df, ["venue_id"], "anti")
        ).unionByName(
            _build_ledger_iteratively(
                skew_join(entries_df, large_venues_df, ["venue_id"], "semi")
            )
        )
    venue_window = Window.partitionBy("venue_id").orderBy("shift_date")
    carried_in = lag("carried_out_cents", 1, 0).over(venue_window)
    amounts = {
        "pool_cents": col("pool_cents"),
        "carried_in_cents": carried_in,
        "paid_cents": col("pool_cents") + carried_in - col("carried_out_cents"),
        "carried_out_cents": col("carried_out_cents"),
    }
    columns = (
        amount.try_cast("bigint").alias(name) for name, amount in amounts.items()
    )
    return ledger_df.select(*VENUE_DAY_KEY, *columns)


def _daily_aggregates() -> list[Column]:
    has_pool = bool_or(isnull("heads")).alias("has_pool")
    total_hours = sum_hours("hours_together").alias("hours")
    return [has_pool, F.max("pool_cents").alias("pool_cents"), total_hours]


def _payout_cents(
    group: Column, total_hours: Column, available_cents: Column
) -> Column:
    """Return the total cents paid to ``group``, a struct of ``hours_worked`` and ``heads``."""
    per_employee = round_half_away(
        try_divide(group.hours_worked, total_hours) * available_cents
    )
    whole_cents = coalesce(
        per_employee.try_cast("bigint"), per_employee.try_cast(_CENTS_TYPE)
    )
    return coalesce(group.heads * whole_cents, lit(0)).cast(_CENTS_TYPE)


def _build_ledger_by_fold(entries_df: DataFrame) -> DataFrame:
    def append_balance(balances: Column, day: Column) -> Column:
        available_cents = day.pool_cents + element_at(balances, -1)
        remaining_cents = aggregate(
            day.staff,
            available_cents,
            lambda acc, group: acc - _payout_cents(group, day.hours, available_cents),
        )
        return concat(balances, array(remaining_cents))

    initial_balances = array(lit(0)).cast(f"array<{_CENTS_TYPE}>")
    day_struct = struct("shift_date", "pool_cents", "hours", "staff")
    return (
        entries_df.repartition("venue_id")
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            *_daily_aggregates(),
            collect_list(struct("hours_worked", "heads")).alias("staff"),
        )
        .filter("has_pool")
        .groupBy("venue_id")
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .withColumn("carried", aggregate("days", initial_balances, append_balance))
        .selectExpr(
            "venue_id",
            "inline(arrays_zip(days.shift_date, days.pool_cents, slice(carried, 2, size(days))))"
            " AS (shift_date, pool_cents, carried_out_cents)",
        )
    )


def _build_ledger_iteratively(entries_df: DataFrame) -> DataFrame:
    spark = entries_df.sparkSession
    scratch_dir = create_scratch_folder(spark, "ledger")
    entries_table = Table(spark, f"{scratch_dir}/entries", dict(entries_df.dtypes))
    entries_table.append(entries_df)
    paid_cents = F.sum(
        _payout_cents(struct("hours_worked", "heads"), col("hours"), col("available"))
    )

    # Each step writes a snapshot of the latest ledger row for every venue seen so far.
    latest_df = create_empty_df(spark, _LEDGER_SCHEMA)
    for day in collect_distinct_dates(entries_df.filter("heads IS NULL")):
        day_entries_df = entries_table.read([day])
        day_pools_df = (
            day_entries_df.groupBy(*VENUE_DAY_KEY)
            .agg(*_daily_aggregates())
            .filter("has_pool")
            .join(latest_df.select("venue_id", "carried_out_cents"), "venue_id", "left")
            .withColumn(
                "available", expr("pool_cents + coalesce(carried_out_cents, 0)")
            )
        )
        day_ledger_df = (
            skew_join(day_entries_df.drop("pool_cents"), day_pools_df, VENUE_DAY_KEY)
            .groupBy(*VENUE_DAY_KEY, "pool_cents")
            .agg((F.max("available") - paid_cents).alias("carried_out_cents"))
        )
        step_path = f"{scratch_dir}/steps/step={day}"
        day_ledger_df.unionByName(
            latest_df.join(day_pools_df, "venue_id", "anti")
        ).write.parquet(step_path)
        latest_df = spark.read.schema(to_ddl(_LEDGER_SCHEMA)).parquet(step_path)
    steps_df = spark.read.schema(f"{to_ddl(_LEDGER_SCHEMA)}, step date").parquet(
        f"{scratch_dir}/steps"
    )
    return steps_df.filter("shift_date = step").drop("step")


def leftover_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger that carries each venue's unpaid pools and leftover cents to its next pool."""
    return carry_forward_remainders(
        read_staged_shifts(spark, data_dir), read_pools(spark, data_dir)
    )
