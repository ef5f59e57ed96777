"""Test that partitioning payouts by date and using Bloom filter joins do not change results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    TUESDAY,
    WEDNESDAY,
    row_multiset,
    create_df,
    shift,
    daily_tips_row,
)
from tippool.operators.pay.payouts import split_pools
from tippool.operators.skew.joins import bloom_anti_join, bloom_prefilter
from tippool.schemas import DAILY_TIPS, VENUE_DAY_KEY, PAYOUTS, SHIFTS


@pytest.fixture(scope="module")
def raw(spark):
    """Skewed shifts and tips: many busy venues on Monday, one on Tuesday, only edge cases on Wednesday."""
    shifts = [shift(name, venue=n, hours=n / 7) for n in range(120) for name in "ABCDA"]
    shifts += [shift(name, day=TUESDAY, venue=n) for n in range(9) for name in "AB"]
    shifts += [shift(name, day=TUESDAY, hours=1e30) for name in "CDEF"]
    shifts += [shift(None, day=WEDNESDAY, venue=n) for n in (1, 1, 200, None)]
    tips = [daily_tips_row(100.0 + n, venue=n) for n in range(120)]
    tips += [
        daily_tips_row(50.0, day=day, venue=n)
        for day in (TUESDAY, WEDNESDAY)
        for n in (1, 2, 2, 3)
    ]
    tips += [
        daily_tips_row(50.0, day=WEDNESDAY, venue=None),
        daily_tips_row(50.0, day=None),
    ]
    return create_df(spark, SHIFTS, shifts), create_df(spark, DAILY_TIPS, tips)


@pytest.mark.parametrize("shifts_per_lane", [5, 1000])
def test_date_partitioned_payouts_match_default_payouts(
    raw, monkeypatch, shifts_per_lane
):
    monkeypatch.setattr(
        "tippool.operators.pay.payouts.SHIFTS_PER_LANE", shifts_per_lane
    )
    expected = split_pools(*raw)
    is_odd_venue = "venue_id % 2 = 1"
    assert row_multiset(split_pools(*raw, by_date=True)) == row_multiset(expected)
    venue_days = raw[0].filter(is_odd_venue).select(*VENUE_DAY_KEY).distinct()
    assert row_multiset(
        split_pools(*raw, venue_days=venue_days, by_date=True)
    ) == row_multiset(expected.filter(is_odd_venue))


def test_partitions_are_ordered_by_date_and_split_skewed_dates(raw):
    partition_date_counts = row_multiset(
        split_pools(*raw, by_date=True), spark_partition_id(), "shift_date"
    )
    dates = [day for _, day in sorted(partition_date_counts)]
    assert dates == sorted(dates)
    assert max(partition_date_counts.values()) < partition_date_counts.total() / 4


def test_empty_input_writes_no_payouts(spark, warehouse):
    payouts = split_pools(
        create_df(spark, SHIFTS, []), create_df(spark, DAILY_TIPS, []), by_date=True
    )
    assert (
        warehouse.table("mart/payouts", PAYOUTS).as_laid_out().replace_all(payouts).rows
        == 0
    )


@pytest.mark.parametrize("words, most_likely", [(1, 5000), (64, 200)])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, words, most_likely
):
    df = spark.range(5000).selectExpr("nullif(id div 2, 7) AS key", "id")
    excluded_keys = spark.range(0, 2500, 50).selectExpr("nullif(id, 0) AS key")
    assert row_multiset(
        bloom_anti_join(df, excluded_keys, ["key"], words)
    ) == row_multiset(df.join(excluded_keys, "key", "anti"))
    assert bloom_prefilter(df, excluded_keys, ["key"], words).count() <= most_likely
