"""Predict at clock-in whether a shift will be flagged as an early clock-out."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tippool.operators.estimates.holdout import CUTOFF, compute_ranking_metrics
from tippool.operators.pay.hours import strip_names
from tippool.operators.skew.joins import skew_join
from tippool.schemas import EMPLOYEE_KEY, SHIFT_KEY
from tippool.sources.tables import read_table
from tippool.storage.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-counts, in shifts, used to smooth each rate toward the base rate.
_PERSON_PRIOR = 10
_SLOT_PRIOR = 100
_DEFAULT_BASE_RATE = 0.1


def predict_risk(shifts: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``risk`` for each distinct shift on or after ``cutoff``, training on earlier shifts.

    Two smoothed flag rates are combined as in naive Bayes: one per employee and one per slot
    (hour of the week). Employees with no history fall back to the slot rate.
    """
    examples = (
        strip_names(shifts)
        .groupBy(*SHIFT_KEY)
        .agg(expr("bool_or(is_mid_shift_clockout IS TRUE) AS flagged"))
        .withColumn("slot", expr("weekday(shift_date) * 24 + hour(clock_in)"))
    )
    counts = materialize(
        examples.filter(col("shift_date") < cutoff)
        .groupingSets([list(EMPLOYEE_KEY), ["slot"]], *EMPLOYEE_KEY, "slot")
        .agg(expr("(count_if(flagged) AS flags, count(*) AS shifts) AS tally")),
        "tallies",
    )
    employee_counts = counts.filter("slot IS NULL").selectExpr(
        *EMPLOYEE_KEY, "tally AS own"
    )
    slot_counts = counts.filter("slot IS NOT NULL").selectExpr(
        "slot", "tally AS of_slot"
    )
    total_flagged, total_shifts = slot_counts.agg(
        F.sum("of_slot.flags"), F.sum("of_slot.shifts")
    ).first()
    base_rate = ((total_flagged or 0) + _DEFAULT_BASE_RATE) / ((total_shifts or 0) + 1)

    def compute_odds(counts_col: str, prior_weight: int) -> Column:
        smoothed_flags = (
            expr(f"coalesce({counts_col}.flags, 0)") + prior_weight * base_rate
        )
        return smoothed_flags / (
            expr(f"coalesce({counts_col}.shifts, 0)") + prior_weight - smoothed_flags
        )

    odds = (
        compute_odds("own", _PERSON_PRIOR)
        * compute_odds("of_slot", _SLOT_PRIOR)
        * (1 / base_rate - 1)
    )
    return (
        skew_join(
            examples.filter(col("shift_date") >= cutoff),
            employee_counts,
            EMPLOYEE_KEY,
            "left",
        )
        # Safe to broadcast: a week has only 168 hourly slots.
        .join(broadcast(slot_counts), "slot", "left").select(
            *SHIFT_KEY, "flagged", F.round(odds / (odds + 1), 4).alias("risk")
        )
    )


def early_clockout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the probability of a flagged mid-shift clock-out per shift on or after ``cutoff``."""
    risks = materialize(
        predict_risk(read_table(spark, data_dir, "shifts"), cutoff), "risks"
    )
    log.info(
        "Clock-out risk from %s: %s",
        cutoff,
        compute_ranking_metrics(risks, "flagged", "risk"),
    )
    return risks
