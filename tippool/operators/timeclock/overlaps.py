"""Detection of time that is double-counted because of duplicate or overlapping shifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tippool.functions.times import (
    MICROS_PER_SECOND,
    from_ticks,
    micros_to_seconds,
    to_ticks,
)
from tippool.operators.pay.hours import read_staged_shifts
from tippool.operators.skew.scans import SlicedWindow
from tippool.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY

# Time bins are 2**bits microseconds wide, from a quarter second to more than any date range.
_FINEST_BITS = 18
_COARSEST_BITS = 60
_BITS_STEP = 3


def get_clocked_intervals(staged_shifts: DataFrame) -> DataFrame:
    """Return shifts with a positive clocked duration, as ``start`` and ``stop`` in microseconds."""
    return staged_shifts.filter("clock_out > clock_in").select(
        *EMPLOYEE_DAY_KEY,
        to_ticks(col("clock_in"), "MICROSECOND").alias("start"),
        to_ticks(col("clock_out"), "MICROSECOND").alias("stop"),
    )


def find_overlaps(staged_shifts: DataFrame) -> DataFrame:
    """Return each pair of an employee's distinct shifts that overlap, with the earlier one first.

    A window scan finds the few shifts that start during another, and a binned range join pairs
    them up. Each shift is assigned to the one or two time bins (``cell``) it covers, sized to about
    its own duration, and matched with the shifts starting in those bins. The cost scales with the
    number of overlaps, not quadratically with an employee's shifts, regardless of shift duration.
    """
    window, intervals = _timeline_window(EMPLOYEE_KEY, slice_seconds=3600).adapt_to(
        get_clocked_intervals(staged_shifts)
    )
    intervals = intervals.drop("shift_date").distinct()
    overlapping_intervals = (
        window.with_preceding(intervals, "reach", F.max, col("stop"))
        .filter("start < reach")
        .selectExpr(
            *EMPLOYEE_KEY,
            "start AS second_in",
            "stop AS second_out",
            f"explode(sequence({_FINEST_BITS}, {_COARSEST_BITS}, {_BITS_STEP})) AS bits",
        )
        .withColumn("cell", expr("shiftright(second_in, bits)"))
    )
    bin_bits_sql = (
        f"CAST(ceil(log2(stop - start) / {_BITS_STEP}) AS int) * {_BITS_STEP}"
    )
    binned_intervals = intervals.selectExpr(
        *EMPLOYEE_KEY,
        "start AS first_in",
        "stop AS first_out",
        f"greatest({bin_bits_sql}, {_FINEST_BITS}) AS bits",
    ).selectExpr(
        "*",
        "explode(sequence(shiftright(first_in, bits), shiftright(first_out, bits))) AS cell",
    )
    endpoint_cols = ("first_in", "first_out", "second_in", "second_out")
    return (
        binned_intervals.join(overlapping_intervals, [*EMPLOYEE_KEY, "bits", "cell"])
        .filter("second_in < first_out")
        .filter(
            "first_in < second_in OR first_in = second_in AND first_out < second_out"
        )
        .select(
            *EMPLOYEE_KEY,
            *[
                from_ticks(col(name), "MICROSECOND").alias(name)
                for name in endpoint_cols
            ],
            micros_to_seconds(expr("least(first_out, second_out) - second_in")).alias(
                "overlap_seconds"
            ),
        )
    )


def measure_double_counting(staged_shifts: DataFrame) -> DataFrame:
    """Return employee-days whose total shift duration exceeds the union of their shift intervals.

    In start order, each shift adds coverage only after the latest end of the preceding shifts.
    """
    window, intervals = _timeline_window(EMPLOYEE_DAY_KEY, slice_seconds=60).adapt_to(
        get_clocked_intervals(staged_shifts)
    )
    intervals_by_start = intervals.groupBy(*EMPLOYEE_DAY_KEY, "start").agg(
        expr("count(*) AS shifts"),
        expr("sum(CAST(stop - start AS decimal(18, 0))) AS clocked"),
        expr("max(stop) AS stop"),
    )
    return (
        window.with_preceding(intervals_by_start, "reach", F.max, col("stop"))
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(
            expr("sum(shifts) AS shift_count"),
            expr("sum(clocked) AS clocked"),
            expr("sum(greatest(stop - greatest(start, reach), 0)) AS covered"),
        )
        .filter("clocked > covered")
        .select(
            *EMPLOYEE_DAY_KEY,
            "shift_count",
            micros_to_seconds(expr("double(clocked)")).alias("clocked_seconds"),
            micros_to_seconds(col("covered")).alias("covered_seconds"),
            micros_to_seconds(expr("double(clocked - covered)")).alias(
                "excess_seconds"
            ),
        )
    )


def _timeline_window(keys: Sequence[str], slice_seconds: int) -> SlicedWindow:
    slice_by = expr(f"start div {slice_seconds * MICROS_PER_SECOND}")
    return SlicedWindow(keys, order=["start", "stop"], slice_by=slice_by)


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of an employee's paid shifts whose clock times overlap."""
    return find_overlaps(read_staged_shifts(spark, data_dir))


def double_counted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the double-counted clocked time for each employee-day."""
    return measure_double_counting(read_staged_shifts(spark, data_dir))
