"""Task count scales with row count, so per-task memory stays bounded as tables grow."""

import pytest

from tests.support import DataFolder, shift, get_planned_shuffles, daily_tips_row
from tippool import queries
from tippool.operators.estimates.holdout import CUTOFF
from tippool.operators.estimates.open_shifts import suggest_hours
from tippool.operators.estimates.work_patterns import build_worker_features
from tippool.operators.pay.hours import read_staged_shifts
from tippool.sources.tables import read_table

NUM_TASKS = 21


@pytest.fixture
def data(tmp_path, monkeypatch):
    """Write tables sized for ``NUM_TASKS`` tasks, more than the session's shuffle partitions."""
    monkeypatch.setattr("tippool.operators.skew.balance.ROWS_PER_TASK", 10)
    shifts = [shift(f"Person {n}") for n in range(205)]
    tips = [daily_tips_row(100.0, venue=n) for n in range(205)]
    return DataFolder.write(tmp_path, shifts=shifts, daily_tips=tips).path


def test_suggest_hours_has_bounded_task_size(spark, data):
    shuffles = get_planned_shuffles(
        suggest_hours(read_table(spark, data, "shifts"), CUTOFF)
    )
    assert [
        num_tasks for num_tasks, columns in shuffles if "hours_worked" in columns
    ] == [NUM_TASKS, NUM_TASKS]


def test_median_queries_have_bounded_task_size(spark, data):
    features_df = build_worker_features(read_staged_shifts(spark, data))
    for df in (features_df, queries.tip_entry_outliers(spark, data)):
        assert [num_tasks for num_tasks, _ in get_planned_shuffles(df)] == [NUM_TASKS]


def test_double_counted_time_has_bounded_task_size(spark, data):
    assert [
        num_tasks
        for num_tasks, _ in get_planned_shuffles(
            queries.double_counted_time(spark, data)
        )
    ] == [NUM_TASKS]
