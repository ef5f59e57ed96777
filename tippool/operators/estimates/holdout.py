"""Evaluate predictions on a time-based holdout set."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx

# Default start date of the holdout period.
CUTOFF = date(2026, 3, 23)


@dataclass(frozen=True)
class ErrorMetrics:
    """Mean and median absolute errors of a model and its baseline; None if the holdout is empty."""

    rows: int
    mean: float | None
    baseline_mean: float | None
    median: float | None
    baseline_median: float | None


@dataclass(frozen=True)
class RankingMetrics:
    """Ranking and calibration metrics for risk scores; None where a metric is undefined."""

    rows: int
    area_under_roc: float | None
    mean_risk: float | None
    observed_share: float | None


def compute_error_metrics(
    df: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> ErrorMetrics:
    """Compute model and baseline absolute errors over rows with a non-null actual value."""
    errors = [
        F.abs(col(actual_col) - col(name)) for name in (prediction_col, baseline_col)
    ]
    medians = [percentile_approx(error, 0.5) for error in errors]
    return ErrorMetrics(*df.agg(count(actual_col), *map(avg, errors), *medians).first())


def compute_ranking_metrics(
    df: DataFrame, label_col: str, risk_col: str
) -> RankingMetrics:
    """Evaluate probabilities from a histogram, capped at 10,001 bins by rounding to 4 decimals."""
    histogram = df.groupBy(F.round(risk_col, 4)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives = negatives = concordant_pairs = risk_sum = 0
    for score, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        risk_sum += score * (bin_positives + bin_negatives)
        positives += bin_positives
        negatives += bin_negatives
    total = positives + negatives
    if not total:
        return RankingMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return RankingMetrics(total, auc, risk_sum / total, positives / total)
