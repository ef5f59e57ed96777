"""Test pay and audit rules on individual cases, and the invariants of payout tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rand

from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    row_multiset,
    create_df,
    shift,
    daily_tips_row,
)
from tippool.operators.audit.clockouts import find_early_clockouts
from tippool.operators.pay.carry_forward import carry_forward_remainders
from tippool.operators.pay.exact_cents import split_by_largest_remainder
from tippool.operators.pay.hours import aggregate_hours_by_employee, stage_shifts
from tippool.operators.pay.payouts import read_payouts, split_pools
from tippool.operators.pay.pools import build_pools
from tippool.operators.pay.role_weights import split_by_weight, apply_role_weights
from tippool.operators.quality.checks import reconcile
from tippool.schemas import DAILY_TIPS, VENUE_DAY_KEY, EMPLOYEES, ROLE_WEIGHTS, SHIFTS
from tippool.sources.tables import read_table

# ((clock-in, clock-out, entered hours, flag), paid hours, audited hours); an expected None means no row.
SHIFT_CASES = {
    "hours from the clock": (("10", "16:20", None, False), 6.33, 6.33),
    "typed hours win": (("10", "12", 8.0, False), 8.0, None),
    "typed zero wins": (("10", "14", 0.0, False), None, None),
    "open": (("10", None, None, False), None, None),
    "open with hours": (("10", None, 5.0, False), 5.0, None),
    "open and flagged": (("10", None, None, True), None, 0.0),
    "long and flagged": (("10", "19", None, True), 9.0, 9.0),
    "reversed clocks": (("14", "10", None, False), None, None),
    "ten seconds short": (("10", "17:59:50", None, False), 7.98, None),
    "under a minute": (("10", "10:00:40", None, False), None, 0.01),
    "exact tie": (("10", "10:07:30", None, False), 0.12, 0.12),
    "overnight": (("22", "26", None, None), 4.0, 4.0),
}


@pytest.fixture(scope="module")
def seven_equals(spark):
    """Shifts for seven employees with equal hours on Monday and Wednesday."""
    rows = [shift(name, day=day) for name in "ABCDEFG" for day in (MONDAY, WEDNESDAY)]
    return create_df(spark, SHIFTS, rows)


def create_cash_tips_df(spark, *days):
    return create_df(
        spark, DAILY_TIPS, [daily_tips_row(0.0, 100.0, day=day) for day in days]
    )


def test_computes_paid_and_audited_hours(spark):
    shifts = create_df(
        spark, SHIFTS, [shift(name, *case[0]) for name, case in SHIFT_CASES.items()]
    )
    paid_hours = {
        row.employee_name: row.hours_worked for row in stage_shifts(shifts).collect()
    }
    early_clockouts = find_early_clockouts(shifts).collect()
    audited_hours = {
        row.employee_name: row.hours_at_snapshot for row in early_clockouts
    }
    for name, (_, *expected) in SHIFT_CASES.items():
        assert [paid_hours.get(name), audited_hours.get(name)] == expected, name


def test_employee_names_are_trimmed_and_case_sensitive(spark):
    staged = stage_shifts(
        create_df(spark, SHIFTS, [shift(" Ana\t"), shift("Ana"), shift("ana")])
    )
    hours = aggregate_hours_by_employee(staged).select("employee_name", "hours_worked")
    assert dict(hours.collect()) == {"Ana": 16, "ana": 8}


def test_reconciliation_flags_rounding_error_and_ignores_unmatched_days(
    spark, seven_equals
):
    tips = create_cash_tips_df(spark, MONDAY, TUESDAY)
    payouts = split_pools(seven_equals, tips)
    assert row_multiset(payouts, "shift_date", "total_payout") == {(MONDAY, 14.29): 7}
    assert [*row_multiset(reconcile(build_pools(tips), payouts))] == [
        (1, MONDAY, 100.0, 100.03, 0.03)
    ]
    assert reconcile(build_pools(tips), payouts, tolerance_cents=3).isEmpty()


def test_largest_remainder_breaks_ties_by_name(spark, seven_equals):
    payouts = split_by_largest_remainder(
        stage_shifts(seven_equals), build_pools(create_cash_tips_df(spark, MONDAY))
    )
    cents = dict(payouts.select("employee_name", "payout_cents").collect())
    assert cents == {**dict.fromkeys("ABCD", 1429), **dict.fromkeys("EFG", 1428)}


def test_overpaid_and_unpaid_pool_balances_carry_forward(spark, seven_equals):
    pools = build_pools(create_cash_tips_df(spark, MONDAY, TUESDAY, WEDNESDAY))
    assert sorted(
        row_multiset(carry_forward_remainders(stage_shifts(seven_equals), pools))
    ) == [
        (1, MONDAY, 10_000, 0, 10_003, -3),
        (1, TUESDAY, 10_000, -3, 0, 9_997),
        (1, WEDNESDAY, 10_000, 9_997, 19_999, -2),
    ]


def test_employees_missing_from_roster_default_to_server_weight(spark):
    hours = aggregate_hours_by_employee(
        stage_shifts(create_df(spark, SHIFTS, [shift("Ana"), shift("Ben")]))
    )
    roster = create_df(spark, EMPLOYEES, [(1, "Ana", "unlisted", True)])
    weighted = apply_role_weights(
        hours, roster, create_df(spark, ROLE_WEIGHTS, [("server", 3.0)])
    )
    payouts = split_by_weight(weighted, build_pools(create_cash_tips_df(spark, MONDAY)))
    assert dict(payouts.select("employee_name", "total_payout").collect()) == {
        "Ana": 25,
        "Ben": 75,
    }


def test_shares_sum_to_one_and_payouts_match_pool_within_half_a_cent_each(
    spark, medium_data
):
    shifts = read_table(spark, medium_data.path, "shifts")
    tips = read_table(spark, medium_data.path, "daily_tips").dropDuplicates(
        list(VENUE_DAY_KEY)
    )
    grouped = split_pools(shifts, tips).groupBy(*VENUE_DAY_KEY, "total_tip_pool")
    totals = grouped.agg(
        count("*"), F.sum("hours_share_pct"), F.sum("total_payout")
    ).collect()
    assert totals
    for *_, pool, employee_count, total_share, total_paid in totals:
        assert total_share == pytest.approx(1)
        assert abs(total_paid - pool) <= 0.005 * employee_count + 1e-6


def test_payouts_do_not_depend_on_row_order(spark, odd_data):
    raw_dfs = (
        read_table(spark, odd_data.path, name) for name in ("shifts", "daily_tips")
    )
    shuffled_dfs = [df.repartition(7).sortWithinPartitions(rand(1)) for df in raw_dfs]
    assert row_multiset(split_pools(*shuffled_dfs)) == row_multiset(
        read_payouts(spark, odd_data.path)
    )
