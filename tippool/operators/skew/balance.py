"""Skew detection, to avoid the extra shuffles of skew handling when there are no hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Partitions are balanced if the largest is within this factor of the mean, or has few rows.
_MAX_SKEW_RATIO = 1.5
_SMALL_ROW_COUNT = 1000

# Operators that share a shuffle run in one task, and each keeps its own table of the task's rows.
ROWS_PER_TASK = 400_000


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the configured shuffle partition count, increased if needed to cap rows per task."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // ROWS_PER_TASK + 1,
    )


def spreads_evenly(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> bool:
    """Return whether a shuffle by ``keys`` would produce balanced partitions.

    This triggers one pass over the keys, in which each task reports a count per shuffle partition.
    """
    shuffle_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_counts = df.groupBy(pmod(F.hash(*keys), shuffle_partitions)).count()
    sizes = [size for _, size in row_counts.collect()]
    return max(sizes, default=0) <= max(
        _SMALL_ROW_COUNT, _MAX_SKEW_RATIO * sum(sizes) / shuffle_partitions
    )


def repartition_if_balanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` unless that would produce skewed partitions.

    Downstream steps that group by these keys or a superset then reuse that shuffle. Skewed input
    is returned unchanged, and each step pre-aggregates and shuffles by its own, finer-grained key.
    The result is the same either way. The partition count grows with the input to bound task size.
    """
    num_partitions = choose_partition_count(df.sparkSession, df.count())
    return (
        df.repartition(num_partitions, *keys)
        if spreads_evenly(df, keys, num_partitions)
        else df
    )
