"""Build the payout table by splitting each pool among the day's staff, pro rata by hours worked."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, try_divide

from tippool.functions.numbers import round_money, sum_hours
from tippool.operators.pay.hours import aggregate_hours_by_employee, stage_shifts
from tippool.operators.pay.pools import build_pools
from tippool.operators.skew.days import PARTITIONED_DAY_KEY, DayLayout
from tippool.operators.skew.joins import skew_join, bloom_prefilter
from tippool.schemas import VENUE_DAY_KEY, PAYOUTS
from tippool.settings import GRATUITY_RATE
from tippool.sources.tables import read_table

# Maps each payout column to the daily amount it is allocated from.
SHARES = {
    "auto_gratuity_share": "auto_gratuity_amount",
    "cash_share": "cash_tips",
    "credit_share": "credit_tips",
    "total_payout": "total_tip_pool",
}

# Target number of shifts per salt bucket ("lane") for skewed days in the payout join.
SHIFTS_PER_LANE = 30_000
_MAX_SALT_BUCKETS = 100_000
_MAX_SKEWED_VENUES = 100


def split_pools(
    shifts_df: DataFrame,
    daily_tips_df: DataFrame,
    rate: float = GRATUITY_RATE,
    venue_days: DataFrame | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Compute one payout per employee-day and pool from raw shifts and daily tips.

    Amounts are rounded independently, so the sum of the three shares can differ from
    ``total_payout`` by a cent, and leftover cents stay unallocated. Days without shifts or a tips
    record produce no rows, and duplicate tips records are paid twice; the data quality checks
    report such days.

    ``venue_days`` restricts the payouts to the given days and must be distinct. ``by_date`` returns
    the same payouts partitioned for writing, with a few dates per task, and shuffles far less. It
    eagerly counts all rows, so avoid it when the payouts will be filtered downstream.
    """
    if venue_days is not None:
        shifts_df = bloom_prefilter(shifts_df, venue_days, VENUE_DAY_KEY)
    join_fn = _join_pools_by_date if by_date else _join_pools_salted
    hours_share = col("hours_share_pct")
    share_cols = {
        share: round_money(hours_share * col(amount))
        for share, amount in SHARES.items()
    }
    return (
        join_fn(stage_shifts(shifts_df), build_pools(daily_tips_df, rate), venue_days)
        .withColumn(
            "hours_share_pct", try_divide("hours_worked", "total_hours_all_staff")
        )
        .withColumns(share_cols)
        .select(*PAYOUTS)
    )


def _join_pools_salted(
    staged: DataFrame, pools: DataFrame, venue_days: DataFrame | None
) -> DataFrame:
    """Run the salted join. It drops days without a pool, so only pools need an exact day filter."""
    if venue_days is not None:
        pools = skew_join(pools, venue_days, VENUE_DAY_KEY, "semi")
    return join_pools(aggregate_hours_by_employee(staged), pools)


def _join_pools_by_date(
    staged: DataFrame, pools: DataFrame, venue_days: DataFrame | None
) -> DataFrame:
    """Co-partition shifts and pools to join them with one shuffle each, salting only skewed days."""
    layout = DayLayout.of(
        staged.select(*VENUE_DAY_KEY).union(pools.select(*VENUE_DAY_KEY)),
        SHIFTS_PER_LANE,
    )
    day_key = list(PARTITIONED_DAY_KEY)
    hours_df = aggregate_hours_by_employee(layout.gather(staged), day_key)
    if venue_days is not None:
        hours_df = hours_df.join(layout.gather(venue_days).hint("merge"), day_key)
    total_hours = sum_hours(over=Window.partitionBy(*day_key))
    non_skewed_df = (
        hours_df.withColumn("total_hours_all_staff", total_hours)
        .join(layout.gather(pools).hint("merge"), day_key)
        .drop("task")
    )
    if not layout.has_crowds:
        return non_skewed_df
    skewed_days_df = None if venue_days is None else layout.crowded(venue_days)
    skewed_df = _join_pools_salted(
        layout.crowded(staged), layout.crowded(pools), skewed_days_df
    )
    return non_skewed_df.unionByName(skewed_df.hint("rebalance", "shift_date"))


def join_pools(
    hours_df: DataFrame, pools: DataFrame, hours_col: str = "hours_worked"
) -> DataFrame:
    """Join each employee-day to every pool for its venue-day and add ``total_hours_all_staff``.

    All staff at a large venue share one join key, so the join is salted: employees on a skewed day
    are hashed by name into salt buckets (``lane``), and the day's pools are replicated to each
    bucket. Non-skewed days use a single bucket. Only the 100 most skewed venues per date are
    broadcast; the rest stay in bucket 0, where adaptive query execution splits them.
    """
    # Spark reuses a subplan only if all its consumers have the same filters and columns. That is
    # why the joins' null filters are explicit here, and why the salt depends on the shift count.
    hours_df = hours_df.filter("venue_id IS NOT NULL AND shift_date IS NOT NULL")
    daily_totals_df = hours_df.groupBy(*VENUE_DAY_KEY).agg(
        sum_hours(hours_col).alias("total_hours_all_staff"),
        expr(
            f"least(sum(shift_count) div {SHIFTS_PER_LANE} + 1, {_MAX_SALT_BUCKETS}) AS lanes"
        ),
        col("shift_date").alias("date_worked"),
    )
    skew_rank_window = Window.partitionBy("shift_date").orderBy(desc("lanes"))
    skewed_days_df = (
        daily_totals_df.filter("lanes > 1 AND total_hours_all_staff IS NOT NULL")
        .withColumn("place", row_number().over(skew_rank_window))
        .filter(col("place") <= _MAX_SKEWED_VENUES)
        .select(*VENUE_DAY_KEY, "lanes")
    )
    salted_hours_df = hours_df.join(
        broadcast(skewed_days_df), list(VENUE_DAY_KEY), "left"
    ).withColumn(
        "lane", expr("coalesce(pmod(xxhash64(employee_name, shift_count), lanes), 0)")
    )
    replicated_pools_df = pools.join(daily_totals_df, list(VENUE_DAY_KEY)).withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    return (
        skew_join(salted_hours_df, replicated_pools_df, [*VENUE_DAY_KEY, "lane"])
        # Logically redundant, but needed to push a caller's date filter down to the daily totals.
        .filter("shift_date = date_worked").drop("lane", "lanes", "date_worked")
    )


def read_payouts(
    spark: SparkSession, data_dir: str, rate: float = GRATUITY_RATE
) -> DataFrame:
    """Compute payouts from the raw tables in ``data_dir`` without storing them."""
    shifts_df = read_table(spark, data_dir, "shifts")
    return split_pools(shifts_df, read_table(spark, data_dir, "daily_tips"), rate)
