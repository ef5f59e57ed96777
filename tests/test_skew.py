"""Skew-handling operators match the standard results and keep partitions balanced."""

import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lead,
    spark_partition_id,
)

from tests.odd_rows import DINER, SILENT
from tests.support import (
    DataFolder,
    row_multiset,
    configured,
    create_df,
    shift,
    daily_tips_row,
)
from tippool import queries
from tippool.operators.estimates.work_patterns import build_worker_features
from tippool.operators.pay.carry_forward import carry_forward_remainders
from tippool.operators.pay.exact_cents import split_by_largest_remainder
from tippool.operators.pay.hours import read_staged_shifts
from tippool.operators.pay.payouts import read_payouts, split_pools
from tippool.operators.pay.pools import read_pools
from tippool.operators.skew.balance import spreads_evenly
from tippool.operators.skew.components import connected_components
from tippool.operators.skew.joins import skew_join, bloom_semi_join
from tippool.operators.skew.medians import exact_median
from tippool.operators.skew.numbering import number_rows
from tippool.operators.skew.scans import SlicedWindow
from tippool.schemas import EMPLOYEE_DAY_KEY
from tippool.statements import load_statement

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows in group 0 and many duplicate values."""
    rng = random.Random(3)
    values = [None, 0.0, -0.0, 8.0, 8.0, -1e300, 1e-300]
    rows = [
        (
            n,
            rng.choice([0, rng.randrange(200)]),
            rng.choice([*values, rng.gauss(8, 0.01)]),
        )
        for n in rng.sample(range(-5000, 5000), 2000)
    ]
    return create_df(
        spark, {"n": "bigint", "group": "bigint", "value": "double"}, rows
    ).repartition(5)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slice_width", [100, None])
def test_sliced_window_matches_standard_window(skewed, slice_width):
    sliced_window = SlicedWindow(
        ["group"], ["n"], slice_width and floor(col("n") / slice_width)
    )
    actual_df = sliced_window.with_next(skewed, "next", col("n"))
    actual_df = sliced_window.with_preceding(
        actual_df, "least", F.min, expr("value * n")
    )
    actual_df = sliced_window.with_preceding(
        actual_df, "most", F.max, expr("value + n")
    )
    window = Window.partitionBy("group").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        lead("n").over(window),
        F.min(expr("value * n")).over(preceding_window),
        F.max(expr("value + n")).over(preceding_window),
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


@pytest.fixture(scope="module")
def hot_data(odd_data, tmp_path_factory):
    """Skew the edge-case data so one duplicated shift and one venue's tips are over a third of it."""
    duplicate_shifts = [shift("Busy", "9", "13", venue=DINER)] * 3000
    tips = [daily_tips_row(float(n % 700 or n * n), venue=SILENT) for n in range(1500)]
    data_dir = tmp_path_factory.mktemp("hot")
    return DataFolder.write(
        data_dir, base=odd_data, shifts=duplicate_shifts, daily_tips=tips
    )


def test_detects_skewed_keys(spark, odd_data, hot_data):
    assert spreads_evenly(read_staged_shifts(spark, odd_data.path), EMPLOYEE_DAY_KEY)
    assert not spreads_evenly(
        read_staged_shifts(spark, hot_data.path), EMPLOYEE_DAY_KEY
    )
    assert not spreads_evenly(read_pools(spark, hot_data.path), ["venue_id"])


@pytest.mark.parametrize(
    "name",
    [
        "clockout_returns",
        "double_counted_time",
        "exact_cent_payouts",
        "hourly_staffing",
        "overlapping_shifts",
        "tip_entry_outliers",
    ],
)
def test_queries_match_reference_sql_on_skewed_data(spark, hot_data, name):
    hot_data.assert_gives(
        load_statement(name), getattr(queries, name)(spark, hot_data.path)
    )


def test_remainder_allocation_is_unchanged_above_rank_limit(spark, odd_data):
    staged_df = read_staged_shifts(spark, odd_data.path)
    pools_df = read_pools(spark, odd_data.path)
    payouts_df = split_by_largest_remainder(staged_df, pools_df, rank_limit=5)
    odd_data.assert_gives(load_statement("exact_cent_payouts"), payouts_df)


def test_skew_handling_preserves_suggested_hours(spark, hot_data, monkeypatch):
    skew_handled_rows = row_multiset(
        queries.open_shift_hours_estimate(spark, hot_data.path)
    )
    monkeypatch.setattr(
        "tippool.operators.skew.balance.spreads_evenly", lambda *_: True
    )
    assert (
        row_multiset(queries.open_shift_hours_estimate(spark, hot_data.path))
        == skew_handled_rows
    )


def test_bloom_semi_join_drops_unmatched_rows_before_shuffle(spark):
    df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS text")
    keys_df = spark.range(0, 20_000, 100)
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        matched_df = bloom_semi_join(df, keys_df, "id", words=32)
        assert sorted(row.id for row in matched_df.collect()) == [
            *range(0, 20_000, 100)
        ]
    node = matched_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert "text" in node.schema().fieldNames()
    assert node.metrics().apply("shuffleRecordsWritten").value() < 1000


def test_worker_features_are_exact_for_hot_key(spark, hot_data):
    features_df = build_worker_features(read_staged_shifts(spark, hot_data.path))
    hot_data.assert_gives(load_statement("worker_traits"), features_df)


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark, skewed):
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(skewed.select("group"), [desc("group")], "line")
    groups = sorted((row.group for row in skewed.collect()), reverse=True)
    assert (
        max(row_multiset(numbered_df, spark_partition_id()).values()) < len(groups) / 4
    )
    assert [(row.line, row.group) for row in numbered_df.collect()] == list(
        enumerate(groups, 1)
    )


def test_median_is_exact(skewed):
    non_null_df = skewed.dropna()
    values_by_group = defaultdict(list)
    for row in non_null_df.collect():
        values_by_group[row.group].append(row.value)
    expected = {
        group: statistics.median(values) for group, values in values_by_group.items()
    }
    assert (
        dict(exact_median(non_null_df, ["group"], "value", "median").collect())
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1000, 1300)]
    edges_df = create_df(
        spark, {"a": "bigint", "b": "bigint"}, chain + star + [(-1, -2), (-2, -1)]
    )
    members = defaultdict(list)
    for row in connected_components(edges_df).collect():
        members[row.component].append(row.node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        [*range(201)],
        [*range(1000, 1300)],
    ]


def test_finds_long_name_variants_at_any_edit_position(spark, tmp_path):
    rng = random.Random(4)
    names = []
    for length in (63, 64, 128, 4300):
        name = "".join(rng.choices("abc", k=length))
        for position in (0, 62, 63, 64, 65, length - 1, length):
            prefix, suffix = name[:position], name[position:]
            names += [
                name,
                prefix + suffix[1:],
                prefix + "x" + suffix,
                prefix + "y" + suffix[1:],
            ]
    data = DataFolder.write(tmp_path, shifts=[shift(name) for name in names])
    data.assert_gives(
        load_statement("name_variants"), queries.name_variants(spark, data.path)
    )


def test_carry_forward_is_unchanged_above_fold_limit(spark, odd_data):
    date_filter = "shift_date BETWEEN '2026-03-02' AND '2026-03-04'"
    staged_df = read_staged_shifts(spark, odd_data.path)
    pools_df = read_pools(spark, odd_data.path).filter(date_filter)
    pools_df = pools_df.filter("venue_id <> 1 OR shift_date <> '2026-03-03'")
    assert row_multiset(
        carry_forward_remainders(staged_df, pools_df, fold_limit=5)
    ) == row_multiset(carry_forward_remainders(staged_df, pools_df))


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Lower the salting threshold to ten shifts per venue-day."""
    monkeypatch.setattr("tippool.operators.pay.payouts.SHIFTS_PER_LANE", 10)


@pytest.mark.parametrize("name", ["role_weighted_payouts", "exact_cent_payouts"])
def test_salting_preserves_payouts(spark, odd_data, narrow_lanes, name):
    odd_data.assert_gives(
        load_statement(name), getattr(queries, name)(spark, odd_data.path)
    )


def test_skewed_venue_day_is_split_across_partitions(spark, narrow_lanes):
    date_expr = "DATE '2026-03-02' AS shift_date"
    shifts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS venue_id",
        date_expr,
        "md5(string(id)) AS employee_name",
        "TIMESTAMP_NTZ '2026-03-02 09:00' AS clock_in",
        "TIMESTAMP_NTZ '2026-03-02 17:00' AS clock_out",
        "8D AS hours_worked",
        "false AS is_mid_shift_clockout",
    )
    amount_exprs = [
        f"100D AS {name}" for name in ("gross_sales", "cash_tips", "credit_tips")
    ]
    tips_df = spark.range(5000).selectExpr("id AS venue_id", date_expr, *amount_exprs)
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        rows_per_partition = row_multiset(
            split_pools(shifts_df, tips_df), spark_partition_id()
        )
    assert rows_per_partition.total() == 60_000
    assert max(rows_per_partition.values()) < 15_000


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "md5(string(id)) AS text"
    )
    cluster_like_conf = {
        **NO_COALESCE_CONF,
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, cluster_like_conf):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        per_key_df = joined_df.groupBy("key").agg(
            count("*").alias("rows"), F.max("text")
        )
        assert sum(row.rows for row in per_key_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(per_key_df)


def test_payouts_push_down_date_filter_and_prune_columns(spark, odd_data, narrow_lanes):
    """The date includes a skewed venue-day, which must be detected without an extra scan."""
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        payouts_df = read_payouts(spark, odd_data.path).filter(
            "shift_date = '2026-03-04'"
        )
        assert payouts_df.collect()
        plan, _ = get_executed_plan(payouts_df).split("== Initial Plan ==")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    assert "ReusedExchange" in plan
    assert all("EqualTo(shift_date,2026-03-04)" in scan for scan in scans)
    assert not any("loaded_at" in scan for scan in scans)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
