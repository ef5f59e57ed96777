"""Data quality checks for manually entered hours and tip amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median

from tippool.functions.numbers import from_cents, hours_diff, is_finite
from tippool.operators.pay.hours import clock_hours, strip_names
from tippool.operators.pay.pools import read_pools
from tippool.operators.skew.balance import spreads_evenly, choose_partition_count
from tippool.operators.skew.joins import skew_join
from tippool.operators.skew.medians import exact_median
from tippool.schemas import VENUE_DAY_KEY, SHIFT_KEY
from tippool.sources.tables import read_table


def find_mismatched_hours(
    shifts: DataFrame, tolerance_hours: float = 0.25
) -> DataFrame:
    """Return closed shifts whose entered and clocked hours differ by more than the tolerance."""
    gap = hours_diff(col("clock_hours"), col("hours_worked"))
    return (
        strip_names(
            shifts.filter(is_finite("hours_worked")).filter("clock_out IS NOT NULL")
        )
        .select(
            *SHIFT_KEY, "clock_out", "hours_worked", clock_hours().alias("clock_hours")
        )
        .withColumn("gap_hours", gap)
        .filter(F.abs("gap_hours") > tolerance_hours)
    )


def find_outlier_pools(pools: DataFrame, mad_threshold: float = 6) -> DataFrame:
    """Return pools more than ``mad_threshold`` median absolute deviations from the venue median.

    Amounts are converted to cents, so medians are multiples of 0.25 and exact as doubles.
    """
    venue_key = ["venue_id"]
    num_partitions = choose_partition_count(pools.sparkSession, pools.count())
    if is_balanced := spreads_evenly(pools, venue_key, num_partitions):
        pools = pools.repartition(num_partitions, *venue_key)

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        if is_balanced:
            return df.withColumn(
                output_col, median(value_col).over(Window.partitionBy(*venue_key))
            )
        return skew_join(
            df, exact_median(df, venue_key, value_col, output_col), venue_key
        )

    return (
        pools.select(
            *VENUE_DAY_KEY,
            "total_tip_pool",
            expr("rint(total_tip_pool * 100) AS amount"),
        )
        .transform(with_median, "amount", "middle")
        .withColumn("distance", expr("abs(amount - middle)"))
        .transform(with_median, "distance", "spread")
        .filter("spread > 0")
        .filter(col("distance") > col("spread") * mad_threshold)
        .select(
            *VENUE_DAY_KEY,
            "total_tip_pool",
            from_cents(col("middle")).alias("median_pool"),
            from_cents(col("spread")).alias("median_deviation"),
            expr("(amount - middle) / spread AS score"),
        )
    )


def hours_clock_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shifts whose entered hours, which determine pay, do not match their clock times."""
    return find_mismatched_hours(read_table(spark, data_dir, "shifts"))


def tip_entry_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pools that are outliers for their venue, e.g. from a missing decimal point."""
    return find_outlier_pools(read_pools(spark, data_dir))
