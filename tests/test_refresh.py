"""Test that an incremental refresh always matches a full build and reads only changed partitions."""

import pytest

from tests.support import (
    MONDAY,
    SHIFTS_HEADER,
    TIPS_HEADER,
    TUESDAY,
    DataFolder,
    row_multiset,
    csv_file_row,
    create_df,
    shift,
    daily_tips_row,
)
from tippool.cli import EXIT_PARTIAL_WRITE, main
from tippool.plans.build import (
    build_warehouse,
    read_stored_payouts,
    read_warehouse_models,
)
from tippool.plans.corrections import Corrections
from tippool.plans.ingest import Ingest
from tippool.plans.refresh import refresh_payouts
from tippool.plans.trials import create_scratch_warehouse
from tippool.schemas import RAW_TABLES, SHIFTS
from tippool.sources.extract import Sources
from tippool.storage.table import Table


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Stored data for two venues on Monday. The source has only venue 1, with ten times the sales."""
    return DataFolder.write(
        tmp_path_factory.mktemp("refresh"),
        venues=[(1, "Bistro", None, None)],
        shifts=[shift("Ana"), shift("Cy", venue=2), shift("Di", day=TUESDAY)],
        daily_tips=[
            daily_tips_row(100.0),
            daily_tips_row(100.0, venue=2),
            daily_tips_row(100.0, day=TUESDAY),
        ],
        csv_files=[
            csv_file_row(
                1, "shifts.csv", SHIFTS_HEADER, "2026-03-02,Ana,2026-03-02 10:00,,8"
            ),
            csv_file_row(2, "daily_tips.csv", TIPS_HEADER, "2026-03-02,1000"),
        ],
    )


@pytest.fixture
def built(spark, data):
    warehouse = create_scratch_warehouse(spark, data.path, RAW_TABLES)
    refresh_payouts(warehouse)
    return warehouse


@pytest.fixture
def stop_mid_swap(monkeypatch):
    def clear_monday_partition_and_fail(table, *_):
        table._clear({MONDAY})
        raise ConnectionError

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "_replace", clear_monday_partition_and_fail)
            job()

    return run


def get_payouts_by_employee(warehouse):
    return dict(
        read_stored_payouts(warehouse).select("employee_name", "total_payout").collect()
    )


def test_refresh_reads_only_late_shift_partition_even_after_interruption(
    spark, built, stop_mid_swap, monkeypatch
):
    built.shifts.append(create_df(spark, SHIFTS, [shift("Ben")]))
    stop_mid_swap(lambda: refresh_payouts(built))
    assert (
        main(["payroll", f"{built.root}/payroll", "--warehouse", built.root])
        == EXIT_PARTIAL_WRITE
    )

    dates_read, original_read = [], Table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, dates: dates_read.append(dates)
            or original_read(table, dates),
        )
        refresh_payouts(built)
        refresh_payouts(built)
    assert dates_read == [{MONDAY}] * 3
    stored = row_multiset(
        built.daily_payouts.read(), "employee_name", "total_payout", "refreshed"
    )
    assert sorted(stored.elements()) == [
        ("Ana", 9.5, True),
        ("Ben", 9.5, True),
        ("Cy", 19.0, False),
        ("Di", 19.0, False),
    ]


def test_refresh_between_loads_picks_up_updates_and_deletes_from_both(
    spark, data, built
):
    ingest = Ingest(built, Sources.from_tables(spark, data.path), [MONDAY, TUESDAY])
    ingest.read_sources()
    ingest.load_shifts()
    refresh_payouts(built)
    assert get_payouts_by_employee(built) == {"Ana": 19}
    ingest.load_tips()
    refresh_payouts(built)
    assert get_payouts_by_employee(built) == {"Ana": 190}


def test_interrupted_upsert_blocks_commands_until_recovered(
    spark, data, built, stop_mid_swap
):
    stop_mid_swap(Corrections(built, Sources.from_tables(spark, data.path)).upsert_tips)
    for command in ("refresh", "build", "check"):
        assert main([command, "--warehouse", built.root]) == EXIT_PARTIAL_WRITE
    assert get_payouts_by_employee(built) == {"Ana": 19, "Cy": 19, "Di": 19}

    assert main(["recover", "--warehouse", built.root]) == 0
    refresh_payouts(built)
    assert get_payouts_by_employee(built) == {"Ana": 190, "Cy": 19, "Di": 19}
    assert row_multiset(read_stored_payouts(built)) == row_multiset(
        read_warehouse_models(built).daily_payouts
    )


def test_interrupted_build_or_rate_change_triggers_full_refresh(built, stop_mid_swap):
    stop_mid_swap(lambda: build_warehouse(built))
    refresh_payouts(built)
    assert get_payouts_by_employee(built) == {"Ana": 19, "Cy": 19, "Di": 19}
    refresh_payouts(built, rate=0.1)
    assert get_payouts_by_employee(built) == {"Ana": 10, "Cy": 10, "Di": 10}


def test_refreshing_whole_partitions_does_not_shuffle_payouts(
    spark, times_shuffled, built
):
    built.shifts.replace_dates(create_df(spark, SHIFTS, [shift("Ben")]), [MONDAY])
    refresh_payouts(built)
    assert get_payouts_by_employee(built) == {"Ben": 19, "Di": 19}
    assert times_shuffled("daily_payouts", "employee_name") == 2
    assert times_shuffled("daily_payouts", "total_payout") == 0


def test_full_build_shuffles_shifts_once(built, times_shuffled):
    build_warehouse(built)
    assert get_payouts_by_employee(built) == {"Ana": 19, "Cy": 19, "Di": 19}
    assert times_shuffled("daily_payouts", "employee_name") == 1
