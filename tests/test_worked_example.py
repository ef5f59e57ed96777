"""End-to-end CLI tests on five days of one restaurant's data, from CSV files to payroll."""

import csv
from datetime import date

import pytest

from tests.support import SHIFTS_HEADER, TIPS_HEADER, timestamp_at, row_multiset
from tippool import queries
from tippool.cli import EXIT_BAD_RECORDS, EXIT_CHECKS_FAILED, main
from tippool.plans.build import read_stored_payouts
from tippool.storage.warehouse import Warehouse

# For each day of June 2025: sales, cash and card tips, then every shift's name, start and hours.
DAYS = {
    1: ((2500, 120, 180), [("Alex", 10, 8), ("Jordan", 11, 6), ("Sam", 12, 6)]),
    2: (
        (3100, 250, 90),
        [("Alex", 10, 4), ("Alex", 16, 6), ("Jordan", 11, 8), ("Sam", 12, 0)],
    ),
    3: ((2800, 80, 220), [("Alex", 10, 8), ("Jordan", 11, 6.5), ("Sam", 12, 8)]),
    4: ((1900, 60, 140), [("Alex", 10, 8), ("Jordan", 11, 8)]),
    5: ((3200, 300, 150), [("Alex", 10, 3), ("Jordan", 11, 8), ("Sam", 12, 8)]),
}
# Expected values, calculated by hand: day, name, gratuity, cash and card shares, total payout.
PAYOUTS = [
    (1, "Alex", 190.00, 48.00, 72.00, 310.00),
    (1, "Jordan", 142.50, 36.00, 54.00, 232.50),
    (1, "Sam", 142.50, 36.00, 54.00, 232.50),
    (2, "Alex", 327.22, 138.89, 50.00, 516.11),
    (2, "Jordan", 261.78, 111.11, 40.00, 412.89),
    (3, "Alex", 189.16, 28.44, 78.22, 295.82),
    (3, "Jordan", 153.69, 23.11, 63.56, 240.36),
    (3, "Sam", 189.16, 28.44, 78.22, 295.82),
    (4, "Alex", 180.50, 30.00, 70.00, 280.50),
    (4, "Jordan", 180.50, 30.00, 70.00, 280.50),
    (5, "Alex", 96.00, 47.37, 23.68, 167.05),
    (5, "Jordan", 256.00, 126.32, 63.16, 445.47),
    (5, "Sam", 256.00, 126.32, 63.16, 445.47),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    shift_lines = [SHIFTS_HEADER]
    tip_lines = [TIPS_HEADER]
    for day_of_month, (amounts, shifts) in DAYS.items():
        day = date(2025, 6, day_of_month)
        tip_lines.append(",".join(map(str, [day, *amounts])))
        for name, start, hours in shifts:
            clock_in = timestamp_at(str(start), day)
            clock_out = timestamp_at(str(start + hours), day)
            shift_lines.append(
                f"{day},{name},{clock_in},{clock_out},{hours},{0 < hours < 5}"
            )
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "shifts.csv").write_text(
        "\n".join([*shift_lines, "2025-06-09,,2025-06-09 10:00"])
    )
    (export_dir / "daily_tips.csv").write_text("\n".join(tip_lines))
    return ["--csv", str(export_dir), "--venue-id", "1"]


@pytest.fixture(scope="module")
def closed(spark, exports, tmp_path_factory):
    """Return a warehouse with four days backfilled, the fifth closed, and all checks passing."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert (
        run(warehouse, "backfill", "2025-06-01", "2025-06-02..2025-06-04", *exports)
        == 0
    )
    options = ["--date=2025-06-05", "--strict", "--retry-after=0"]
    assert run(warehouse, "close", *options, *exports) == 0
    return warehouse


def run(warehouse, *args) -> int:
    return main([*map(str, args), "--warehouse", warehouse.root])


def test_payouts(closed):
    amount_columns = [
        "auto_gratuity_share",
        "cash_share",
        "credit_share",
        "total_payout",
    ]
    payouts_df = read_stored_payouts(closed).selectExpr(
        "day(shift_date)", "employee_name", *amount_columns
    )
    assert sorted(row_multiset(payouts_df).elements()) == PAYOUTS


def test_audit_log(closed):
    columns = ["day(shift_date)", "employee_name", "hours_at_snapshot"]
    assert sorted(
        row_multiset(closed.audit_log.read().selectExpr(*columns)).elements()
    ) == [
        (1, "Jordan", 6.0),
        (1, "Sam", 6.0),
        (2, "Alex", 4.0),
        (2, "Alex", 6.0),
        (3, "Jordan", 6.5),
        (5, "Alex", 3.0),
    ]


def test_bad_record_is_quarantined_once_across_runs(closed):
    assert row_multiset(closed.quarantine.read(), "row_no", "bad_column") == {
        (17, "employee_name"): 1
    }


def test_rounding_difference_fails_reconciliation_at_zero_tolerance(
    spark, closed, tmp_path
):
    assert run(closed, "check", "--tolerance-cents=0") == EXIT_CHECKS_FAILED
    list_options = [
        "--list",
        "daily_payouts.reconciles.total_payout",
        "--output",
        tmp_path / "days",
    ]
    assert run(closed, "check", "--tolerance-cents=0", *list_options) == 0
    failing_days_df = spark.read.parquet(str(tmp_path / "days"))
    assert row_multiset(failing_days_df) == {
        (1, date(2025, 6, 5), 1058.0, 1057.99, 0.01): 1
    }


def test_reexporting_week_overwrites_only_its_partition(closed, tmp_path):
    assert run(closed, "payroll", tmp_path) == 0
    first_week_files = [*tmp_path.glob("week_start=2025-05-26/*.csv")]
    assert run(closed, "payroll", tmp_path, "--week=2025-06-02") == 0
    assert [*tmp_path.glob("week_start=2025-05-26/*.csv")] == first_week_files != []
    (second_week_file,) = tmp_path.glob("week_start=2025-06-02/*.csv")
    reader = csv.DictReader(second_week_file.read_text().splitlines())
    (alex_row,) = (row for row in reader if row["employee_name"] == "Alex")
    assert (alex_row["total_payout"], alex_row["payout_to_date"]) == (
        "1259.48",
        "1569.48",
    )


def test_strict_load_with_bad_records_writes_nothing(
    spark, exports, warehouse, tmp_path
):
    assert (
        run(warehouse, "load", "--date=2025-06-09", "--strict", *exports)
        == EXIT_BAD_RECORDS
    )
    assert [*tmp_path.iterdir()] == []
