"""Test that very large input values are aggregated normally and do not affect other venues."""

import pytest

from tests.support import (
    MONDAY,
    TUESDAY,
    DataFolder,
    row_multiset,
    configured,
    shift,
    daily_tips_row,
)
from tippool import queries
from tippool.plans.trials import compute_control_totals, create_scratch_warehouse


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    shifts = [shift("Ana"), shift("Ana", hours=1e13), shift("Ben", hours=1e30)]
    shifts += [shift(name, hours=5e12, venue=2) for name in ("Cy", "Di")]
    shifts += [shift("Eve", venue=3), shift("Eve", venue=3, day=TUESDAY)]
    tips = [
        daily_tips_row(100.0),
        daily_tips_row(1000.0, venue=2),
        daily_tips_row(100.0, venue=3, day=TUESDAY),
    ]
    tips += [daily_tips_row(1e18, venue=3)] * 2
    return DataFolder.write(
        tmp_path_factory.mktemp("huge"), shifts=shifts, daily_tips=tips
    ).path


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_huge_hours_are_summed_and_paid(spark, data, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        payouts = queries.daily_payouts(spark, data).filter("venue_id < 3")
        assert set(
            row_multiset(payouts, "employee_name", "hours_worked", "total_payout")
        ) == {
            ("Ana", 10_000_000_000_008, 0),
            ("Ben", 1e30, 19),
            ("Cy", 5e12, 95),
            ("Di", 5e12, 95),
        }


def test_bigint_overflow_yields_null_cents_without_dropping_days(spark, data):
    ledger = (
        queries.leftover_carry_forward(spark, data)
        .filter("venue_id = 3")
        .drop("venue_id")
    )
    assert set(row_multiset(ledger)) == {
        (MONDAY, None, 0, None, 0),
        (TUESDAY, 1900, 0, 1900, 0),
    }
    exact_payouts = queries.exact_cent_payouts(spark, data).filter("venue_id > 1")
    expected = {("Cy", 9500), ("Di", 9500), ("Eve", None), ("Eve", 1900)}
    assert set(row_multiset(exact_payouts, "employee_name", "payout_cents")) == expected


def test_control_totals_include_huge_values(spark, data):
    totals = compute_control_totals(
        create_scratch_warehouse(spark, data, ["shifts"])
    ).filter("venue_id = 1")
    assert row_multiset(totals, "supplied_hours") == {(1e30,): 1}
