"""Time-clock punches: validating them, pairing them into shifts and finding missing clock-outs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
)

from tippool.functions.numbers import hours_diff, sum_hours
from tippool.functions.text import strip
from tippool.functions.times import (
    MICROS_PER_HOUR,
    timestamp_diff,
    from_ticks,
    interval,
    micros_to_seconds,
    to_ticks,
)
from tippool.operators.audit.clockouts import classify_shifts
from tippool.operators.pay.hours import stage_shifts
from tippool.operators.skew.joins import skew_join
from tippool.operators.skew.scans import SlicedWindow
from tippool.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from tippool.settings import EXPECTED_HOURS, MAX_SHIFT_HOURS
from tippool.sources.tables import read_table
from tippool.storage.scratch import materialize


def validate_punches(raw_punches: DataFrame) -> DataFrame:
    """Clean webhook deliveries, adding ``delay_seconds``, ``bad_column`` and ``punch_date``."""
    bad_column = expr(
        "CASE WHEN coalesce(employee_name, '') = '' THEN 'employee_name'"
        " WHEN coalesce(punch_type, '') NOT IN ('clock_in', 'clock_out') THEN 'punch_type' END"
    )
    cleaned_cols = {
        "employee_name": strip("employee_name"),
        "punch_type": lower(strip("punch_type")),
        "is_mid_shift_clockout": expr("is_mid_shift_clockout IS TRUE"),
        "delay_seconds": micros_to_seconds(
            timestamp_diff(col("punched_at"), col("sent_at"), "MICROSECOND")
        ),
        "punch_date": col("punched_at").cast("date"),
    }
    return (
        raw_punches.withColumns(cleaned_cols)
        .withColumn("bad_column", bad_column)
        .drop("sent_at")
    )


def assemble_shifts(
    punches: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Build one shift per clock-in.

    A shift is closed only if the employee's next punch is a clock-out within ``MAX_SHIFT_HOURS``.
    """
    window = SlicedWindow(
        EMPLOYEE_KEY,
        order=["punched_at", "punch_id"],
        slice_by=to_ticks(col("punched_at"), "MINUTE"),
    )
    punch = struct("punch_type", "punched_at", "is_mid_shift_clockout")
    closes_shift = (
        "next.punch_type = 'clock_out'"
        f" AND next.punched_at <= punched_at + INTERVAL {MAX_SHIFT_HOURS} HOURS"
    )
    shifts = (
        window.with_next(punches, "next", punch)
        .filter("punch_type = 'clock_in'")
        .selectExpr(
            "punch_id",
            "punch_date",
            *EMPLOYEE_KEY,
            "coalesce(shift_date, punch_date) AS shift_date",
            "punched_at AS clock_in",
            f"if({closes_shift}, next.punched_at, NULL) AS clock_out",
            f"if({closes_shift}, next.is_mid_shift_clockout, false) AS is_mid_shift_clockout",
            "CAST(NULL AS double) AS hours_worked",
        )
    )
    classified = classify_shifts(shifts, expected_hours)
    return classified.withColumn("is_early", isnotnull("reason")).drop("reason")


def find_missing_clockouts(
    punches: DataFrame, expected_hours: float = EXPECTED_HOURS
) -> DataFrame:
    """Return clock-ins not followed by a clock-out by ``due_at``, twice ``expected_hours`` later.

    Punches are binned into periods as long as that timeout. Checking the last clock-out in the same
    period and the first in the next is enough, so only two timestamps per employee and period are
    needed.
    """
    timeout_micros = round(2 * expected_hours * MICROS_PER_HOUR)
    punch_micros = to_ticks(col("punched_at"), "MICROSECOND")
    binned_punches = punches.withColumn(
        "period", call_function("div", punch_micros, lit(timeout_micros))
    )
    clockout_bounds = (
        binned_punches.filter("punch_type = 'clock_out'")
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(*EMPLOYEE_KEY, expr("period - ahead AS period"))
        .agg(
            expr("max(if(ahead = 0, punched_at, NULL)) AS last_of_own"),
            expr("min(if(ahead = 1, punched_at, NULL)) AS first_of_next"),
        )
    )
    return (
        skew_join(
            binned_punches.filter("punch_type = 'clock_in'"),
            clockout_bounds,
            [*EMPLOYEE_KEY, "period"],
            "left",
        )
        .withColumn(
            "due_at", col("punched_at") + interval(timeout_micros, "MICROSECOND")
        )
        .filter("(last_of_own >= punched_at OR first_of_next <= due_at) IS NOT TRUE")
        .selectExpr(
            "punch_id", "punch_date", *EMPLOYEE_KEY, "punched_at AS clock_in", "due_at"
        )
    )


def count_by_hour(punches: DataFrame) -> DataFrame:
    """Count clock-ins, clock-outs and mid-shift clock-outs per venue and clock hour."""
    hour_start = from_ticks(to_ticks(col("punched_at"), "HOUR"), "HOUR")
    is_clock_out = expr("punch_type = 'clock_out'")
    return punches.groupBy(
        "venue_id", "punch_date", hour_start.alias("hour_start")
    ).agg(
        count_if(~is_clock_out).alias("clock_ins"),
        count_if(is_clock_out).alias("clock_outs"),
        count_if(is_clock_out & col("is_mid_shift_clockout")).alias(
            "mid_shift_clockouts"
        ),
    )


def compare_with_timesheets(
    punched_shifts: DataFrame, shifts: DataFrame, tolerance_hours: float = 0.25
) -> DataFrame:
    """Return employee-days whose punched hours exceed their paid hours by more than the tolerance.

    The ``status`` is ``underpaid`` if the venue-day has stored shifts, and ``day_skipped`` if it
    has none but a later date for that venue does. Dates after the venue's latest stored shift are
    excluded because they have no timesheet yet.
    """
    (first_date,) = punched_shifts.agg(F.min("shift_date")).first()
    shifts = shifts.filter(col("shift_date") >= lit(first_date))
    punched_hours, paid_hours = (
        stage_shifts(df).groupBy(*EMPLOYEE_DAY_KEY).agg(sum_hours().alias(output_col))
        for df, output_col in (
            (punched_shifts, "punched_hours"),
            (shifts, "paid_hours"),
        )
    )
    gaps = (
        punched_hours.join(paid_hours, list(EMPLOYEE_DAY_KEY), "left")
        .fillna({"paid_hours": 0.0})
        .withColumn("unpaid_hours", hours_diff(col("paid_hours"), col("punched_hours")))
        .filter(col("unpaid_hours") > tolerance_hours)
    )
    loaded_dates = shifts.groupBy("venue_id").agg(
        collect_set("shift_date").alias("loaded_dates")
    )
    status_sql = "if(array_contains(loaded_dates, shift_date), 'underpaid', 'day_skipped') AS status"
    reportable_gaps = skew_join(gaps, loaded_dates, ["venue_id"]).filter(
        "shift_date <= array_max(loaded_dates)"
    )
    return reportable_gaps.selectExpr(*gaps.columns, status_sql)


def punch_timesheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours recorded by the time clocks but missing from the stored shifts used for pay."""
    punches = validate_punches(read_table(spark, data_dir, "clock_punches"))
    punched_shifts = materialize(
        assemble_shifts(punches.filter("bad_column IS NULL").distinct()), "shifts"
    )
    return compare_with_timesheets(
        punched_shifts, read_table(spark, data_dir, "shifts")
    )
