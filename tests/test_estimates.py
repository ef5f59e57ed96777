"""Test approximate aggregates against exact results and evaluate models on holdout dates."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import DataFolder, row_multiset, create_df, shift, daily_tips_row
from tippool import queries
from tippool.operators.estimates.clockout_risk import predict_risk
from tippool.operators.estimates.holdout import CUTOFF, compute_ranking_metrics
from tippool.operators.estimates.open_shifts import suggest_hours
from tippool.operators.estimates.pool_forecast import forecast_pools
from tippool.operators.estimates.work_patterns import FEATURE_COLUMNS, cluster_workers
from tippool.operators.pay.pools import build_pools
from tippool.schemas import DAILY_TIPS, EMPLOYEE_KEY, SHIFT_KEY
from tippool.sources.tables import read_table
from tippool.statements import load_statement


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_data):
    tips_by_week = dict(
        zip(*medium_data.sql(load_statement("weekly_hourly_tips")).to_pydict().values())
    )
    estimates = queries.hourly_tip_quantiles(spark, medium_data.path).collect()
    assert len(estimates) == 6 * len(tips_by_week)
    for week, percentile, size, estimate in estimates:
        values = tips_by_week[week]
        min_rank = max(math.floor((percentile / 100 - 0.005) * size), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * size), size)
        assert size == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_staff_estimates_are_within_five_percent(spark, medium_data):
    staged = medium_data.sql(load_statement("staged_shifts")).to_pandas()
    estimates = queries.distinct_staff_estimate(spark, medium_data.path).collect()
    assert {row.shift_date: row.shift_count for row in estimates} == Counter(
        staged.shift_date
    )
    for row in estimates:
        for days in (1, 7, 28):
            window_start = row.shift_date - timedelta(days - 1)
            in_window = staged.shift_date.between(window_start, row.shift_date)
            exact_count = len(staged[in_window].drop_duplicates(list(EMPLOYEE_KEY)))
            assert row[f"staff_{days}d"] == pytest.approx(exact_count, rel=0.05, abs=3)


def test_pool_forecast_beats_median_baseline(spark, medium_data):
    forecast = queries.tip_pool_forecast(spark, medium_data.path)
    medium_data.assert_gives(
        load_statement("pool_baselines"), forecast.drop("predicted_pool")
    )
    pdf = forecast.toPandas()
    assert np.isfinite(pdf.predicted_pool).all()
    errors = (
        pdf[["predicted_pool", "baseline_pool"]]
        .sub(pdf.actual_pool, axis=0)
        .abs()
        .median()
    )
    assert errors.predicted_pool <= 0.8 * errors.baseline_pool


def test_forecast_handles_sparse_history_without_data_leakage(spark):
    tips = [
        daily_tips_row(100.0),
        daily_tips_row(0.0, venue=2),
        daily_tips_row(-100.0, venue=3),
    ]
    tips += [
        daily_tips_row(5000.0, day=CUTOFF),
        daily_tips_row(5000.0, day=CUTOFF, venue=4),
    ]
    forecast = forecast_pools(build_pools(create_df(spark, DAILY_TIPS, tips)), CUTOFF)
    assert row_multiset(forecast, "venue_id", "predicted_pool") == {
        (1, 19): 7,
        (2, 0): 7,
        (3, -19): 7,
    }


def test_risk_scores_meet_auc_threshold_and_match_base_rate(spark, medium_data):
    risks = queries.early_clockout_risk(spark, medium_data.path)
    medium_data.assert_gives(load_statement("held_out_flags"), risks.drop("risk"))
    pdf = risks.toPandas()
    pairwise_diffs = (
        pdf.risk[pdf.flagged].to_numpy()[:, None] - pdf.risk[~pdf.flagged].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert pdf.risk.between(0, 1).all()
    assert auc >= 0.65
    assert pdf.risk.mean() == pytest.approx(pdf.flagged.mean(), abs=0.03)
    assert compute_ranking_metrics(
        risks, "flagged", "risk"
    ).area_under_roc == pytest.approx(auc)


def test_suggested_hours_beat_median_baseline(spark, medium_data):
    suggestions = queries.open_shift_hours_estimate(spark, medium_data.path)
    medium_data.assert_gives(
        load_statement("shifts_to_estimate"), suggestions.drop("estimated_hours")
    )
    shifts = medium_data.sql(load_statement("distinct_shifts")).to_pandas()
    baseline = shifts.actual_hours[shifts.shift_date < CUTOFF].median()
    pdf = suggestions.toPandas()
    assert pdf.estimated_hours.between(0, 24, inclusive="right").all()
    mae = (pdf.estimated_hours - pdf.actual_hours).abs().mean()
    assert mae <= 0.75 * (baseline - pdf.actual_hours).abs().mean()


@pytest.mark.parametrize(
    "model, estimate", [(predict_risk, "risk"), (suggest_hours, "estimated_hours")]
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, odd_data, model, estimate
):
    shifts = read_table(spark, odd_data.path, "shifts")
    is_holdout = col("shift_date") >= CUTOFF
    label_overrides = {"hours_worked": lit(1.0), "is_mid_shift_clockout": lit(True)}
    altered = (
        shifts.where(is_holdout)
        .withColumns(label_overrides)
        .union(shifts.where(~is_holdout))
    )
    original = row_multiset(model(shifts, CUTOFF), *SHIFT_KEY, estimate)
    assert original and original <= row_multiset(
        model(altered.repartition(3), CUTOFF), *SHIFT_KEY, estimate
    )


def test_models_predict_without_training_data(spark, tmp_path):
    data = DataFolder.write(tmp_path, shifts=[shift("Ana", end=None, day=CUTOFF)])
    assert 0 < queries.early_clockout_risk(spark, data.path).first().risk < 1
    assert (
        queries.open_shift_hours_estimate(spark, data.path).first().estimated_hours == 8
    )


def test_clusters_explain_half_the_variance_and_are_deterministic(spark, medium_data):
    workers = queries.work_pattern_clusters(spark, medium_data.path)
    medium_data.assert_gives(load_statement("worker_traits"), workers.drop("pattern"))
    pdf = workers.toPandas()
    scaled = pdf[list(FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    residuals = scaled - scaled.groupby(pdf.pattern).transform(pd.Series.mean)
    assert set(pdf.pattern) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (scaled**2).to_numpy().sum() / 2
    assert row_multiset(
        cluster_workers(workers.drop("pattern").repartition(3))
    ) == row_multiset(workers)


def test_workers_with_identical_features_share_a_cluster(spark, tmp_path):
    data = DataFolder.write(
        tmp_path, shifts=[shift("Ana"), shift("Ben")] * 5 + [shift("Cy")]
    )
    assert row_multiset(queries.work_pattern_clusters(spark, data.path), "pattern") == {
        (0,): 2
    }
