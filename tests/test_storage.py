"""Table writes affect only the target partitions and are recoverable after any interruption."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import current_timestamp

from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_arrow_table,
    configured,
    create_df,
    shift,
    daily_tips_row,
)
from tippool.plans.bootstrap import bootstrap
from tippool.plans.compaction import compact_files
from tippool.schemas import DAILY_TIPS, VENUE_DAY_KEY, SHIFT_KEY, SHIFTS
from tippool.storage.files import Location
from tippool.storage.scratch import checkpoint, materialize
from tippool.storage.table import IncompleteWriteError, Table
from tippool.storage.warehouse import Warehouse

HISTORY = [shift("Ana"), shift("Ben", venue=2), shift("Cy", day=TUESDAY)]


@pytest.fixture
def table(spark, warehouse):
    warehouse.shifts.create(create_df(spark, SHIFTS, HISTORY))
    return warehouse.shifts


def names(df) -> list[str]:
    return sorted(row.employee_name for row in df.collect())


def test_replace_dates_leaves_other_partitions_untouched(spark, table):
    other_files = table.read([TUESDAY]).inputFiles()
    for _ in range(2):
        assert (
            table.replace_dates(
                create_df(spark, SHIFTS, [shift("Di")] * 2), [MONDAY]
            ).rows
            == 2
        )
    assert names(table.read()) == ["Cy", "Di", "Di"]
    assert (
        table.replace_dates(create_df(spark, SHIFTS, []), [MONDAY, WEDNESDAY]).rows == 0
    )
    assert names(table.read()) == ["Cy"]
    assert table.read([TUESDAY]).inputFiles() == other_files


@pytest.mark.parametrize(
    "row, complaint",
    [
        (shift(None), "employee_name is null"),
        (shift("Di", day=TUESDAY), "outside the dates"),
    ],
)
def test_rejected_load_leaves_table_unchanged(spark, table, row, complaint):
    with pytest.raises(PySparkException, match=complaint):
        table.replace_dates(
            create_df(spark, SHIFTS, [shift("Di"), row]).repartition(2), [MONDAY]
        )
    assert names(table.read()) == ["Ana", "Ben", "Cy"]


def test_replace_all_drops_stale_partitions(spark, table):
    table.replace_all(create_df(spark, SHIFTS, [shift("Di", day=WEDNESDAY)]))
    assert names(table.read()) == ["Di"]


def test_interrupted_swap_loses_no_rows(spark, table, monkeypatch):
    def clear_partition_and_fail(self, *_):
        self._clear({MONDAY})
        raise ConnectionError

    df = create_df(spark, SHIFTS, [shift("Di")])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap_in", clear_partition_and_fail)
        table.replace_groups(df, df.select(*VENUE_DAY_KEY), [MONDAY])
    with pytest.raises(IncompleteWriteError):
        table.read()

    table.replace_groups(df, df.select(*VENUE_DAY_KEY), [MONDAY])
    assert names(table.read()) == ["Ben", "Cy", "Di"]
    table.replace_dates(create_df(spark, SHIFTS, [shift("Eve")]), [MONDAY])
    table.recover()
    assert names(table.read()) == ["Cy", "Eve"]


@pytest.mark.parametrize("staff", [["Di"], []])
def test_partition_lost_in_interrupted_load_is_unreadable_until_reloaded(
    spark, table, monkeypatch, staff
):
    def delete_partition_dir_and_fail(self, *_):
        Location(spark, f"{self.path}/shift_date={MONDAY}").remove()
        raise ConnectionError

    df = create_df(spark, SHIFTS, map(shift, staff))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", delete_partition_dir_and_fail)
        table.replace_dates(df, [MONDAY])
    with pytest.raises(IncompleteWriteError, match=str(MONDAY)):
        table.read()
    assert names(table.read([TUESDAY])) == ["Cy"]
    table.replace_dates(df, [MONDAY])
    assert names(table.read()) == ["Cy", *staff]


def test_compaction_recovers_from_failure_and_leaves_other_partitions_untouched(
    spark, table, monkeypatch
):
    def clear_partition_and_fail(self, *_):
        self._clear({MONDAY})
        raise ConnectionError

    for _ in range(2):
        table.append(
            create_df(spark, SHIFTS, [shift("Ana"), shift("Di", day=WEDNESDAY)])
        )
    other_files = sorted(table.read([TUESDAY, WEDNESDAY]).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap_in", clear_partition_and_fail)
        compact_files(table, before=WEDNESDAY)
    compact_files(table, before=WEDNESDAY)
    assert names(table.read()) == ["Ana", "Ana", "Ana", "Ben", "Cy", "Di", "Di"]
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert sorted(table.read([TUESDAY, WEDNESDAY]).inputFiles()) == other_files
    assert compact_files(table, before=date.max, target_bytes=100) == []


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_1_0000_m_000009", f"shift_date={MONDAY}"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(SHIFTS, [shift("Di")]),
        orphaned_task_dir / "part-00009.parquet",
    )
    table.append_new(create_df(spark, SHIFTS, [shift("Ana"), shift("Di")]), SHIFT_KEY)
    assert names(table.read()) == ["Ana", "Ben", "Cy", "Di"]


def test_bootstrap_resumes_without_reloading_completed_tables(spark, warehouse):
    invalid_history = {
        "shifts": create_df(spark, SHIFTS, HISTORY),
        "daily_tips": create_df(
            spark, DAILY_TIPS, [daily_tips_row(5.0), daily_tips_row(None)]
        ),
    }
    with pytest.raises(PySparkException, match="gross_sales is null"):
        bootstrap(warehouse, invalid_history)
    with pytest.raises(RuntimeError, match="half filled"):
        bootstrap(warehouse)
    valid_history = {
        "shifts": create_df(spark, SHIFTS, [shift("Di")]),
        "daily_tips": create_df(spark, DAILY_TIPS, [daily_tips_row(5.0)]),
    }
    assert bootstrap(warehouse, valid_history) == ["daily_tips"]
    assert bootstrap(warehouse, valid_history) == []
    assert names(warehouse.shifts.read()) == ["Ana", "Ben", "Cy"]
    assert warehouse.daily_tips.read().count() == 1


def test_registered_tables_can_be_queried_in_sql(spark, warehouse, table):
    bootstrap(warehouse)
    Warehouse(spark, warehouse.root, "bistro").register()
    assert spark.table("bistro_raw.audit_log").isEmpty()
    table.append(create_df(spark, SHIFTS, [shift("Di", day=WEDNESDAY)]))
    assert names(spark.sql("SELECT * FROM bistro_raw.shifts")) == [
        "Ana",
        "Ben",
        "Cy",
        "Di",
    ]


def test_materialize_writes_stable_results_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_confs), configured(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        df = materialize(
            spark.range(3).select(current_timestamp().alias("now")), "times"
        )
    assert all(
        Path(urlparse(file).path).is_relative_to(tmp_path) for file in df.inputFiles()
    )
    assert df.collect() == df.collect()


def test_checkpoint_removes_only_its_own_directory_on_exit(spark, monkeypatch):
    cleanup_paths = []
    monkeypatch.setattr(
        Location,
        "remove_on_exit",
        lambda self: cleanup_paths.append(self.full_address()),
    )
    assert checkpoint(spark.range(3)).count() == 3
    (path,) = cleanup_paths
    assert path.startswith(f"{spark.sparkContext.getCheckpointDir()}/rdd-")


def test_tables_use_zstd_compression(table):
    footers = [
        pq.read_metadata(urlparse(file).path) for file in table.read().inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
