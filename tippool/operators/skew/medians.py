"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, log1p, signum

from tippool.operators.skew.joins import skew_join

# Bins are logarithmic, with a relative width of about 0.1 percent.
_BINS_PER_E_FOLD = 1024


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of a finite column, averaging the middle pair for even counts.

    The built-in ``median`` holds all of a group's distinct values in the memory of one task.
    This uses a histogram to find the one or two bins that contain the median, then ranks only
    the distinct values in those bins.
    """
    bin_index = floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_E_FOLD)
    value_counts = df.groupBy(*keys, value_col).count()
    # A non-nullable bin stops the join adding a null filter, so both branches reuse one aggregate.
    value_counts = value_counts.withColumn("bin", coalesce(bin_index, lit(0)))
    group_window = Window.partitionBy(*keys)
    contains_median = "2 * below <= total AND 2 * (below + count) >= total"

    median_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "below": F.sum("count").over(group_window.orderBy("bin"))
                - col("count"),
                "total": F.sum("count").over(group_window),
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    preceding_count = F.sum("count").over(group_window.orderBy(value_col)) - col(
        "count"
    )
    return (
        skew_join(value_counts, median_bins, [*keys, "bin"])
        .withColumn("below", F.min("below").over(group_window) + preceding_count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
