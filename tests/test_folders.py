"""Test that exports in a directory tree are parsed the same way as exports stored in tables."""

import csv
import io
import json
import random

import pytest

from tests.support import MONDAY, SHIFTS_HEADER, timestamp_at, row_multiset, create_df
from tippool.schemas import CSV_FILES, SHEET_TABS
from tippool.sources.csv_files import (
    read_roster_files,
    read_shift_files,
    read_tips_files,
)
from tippool.sources.extract import Sources
from tippool.sources.folders import read_csv_folder, read_sheet_folder


def put(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_folder_and_table_sources_yield_same_records(spark, odd_data, tmp_path):
    root = tmp_path / "día (1)"
    latest_by_path = {}
    for file in odd_data.sql("FROM csv_files").to_pylist():
        path = root / str(file["venue_id"]) / file["folder"] / file["file_name"]
        put(path, (file["content"] or "").encode())
        latest_by_path[path] = tuple(file.values())

    folder_df = read_csv_folder(spark, str(root))
    table_df = create_df(spark, CSV_FILES, latest_by_path.values())
    assert dict(folder_df.dtypes) == CSV_FILES
    for reader in (read_shift_files, read_tips_files, read_roster_files):
        actual, expected = (
            reader(df).drop("file_id", "received_at") for df in (folder_df, table_df)
        )
        assert row_multiset(actual) == row_multiset(expected)


def test_corrupt_file_does_not_affect_other_files(spark, tmp_path):
    # Synthetic bytes that are not valid UTF-8.
    put(tmp_path / "bar" / "shifts.csv", b'\xff\xfe"\x00\n"\xc3,\n')
    put(
        tmp_path / "shifts.csv",
        f"{SHIFTS_HEADER}\n2026-03-02,Ana,2026-03-02 9:00".encode(),
    )
    records = read_shift_files(read_csv_folder(spark, f"{tmp_path}/", venue_id=7))
    assert set(
        row_multiset(
            records, "venue_id", "folder", "row_no", "employee_name", "bad_column"
        )
    ) == {
        (7, "main", 2, "Ana", None),
        (7, "bar", 2, None, "shift_date"),
    }


def test_source_without_venue_folders_raises(spark, tmp_path):
    put(tmp_path / "archive" / "shifts.csv", SHIFTS_HEADER.encode())
    assert row_multiset(read_csv_folder(spark, str(tmp_path)), "venue_id") == {
        (None,): 1
    }
    with pytest.raises(FileNotFoundError):
        Sources.from_folder(spark, str(tmp_path))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_cells_round_trip_through_standard_csv_writer(spark, tmp_path, quoting):
    rng = random.Random(5)
    values = [
        "".join(rng.choices('""",, \t\\$aé', k=rng.randint(1, 6))) for _ in range(2000)
    ]
    employees = list(zip(values[::2], values[1::2]))
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows(
        [("employee_name", "role"), *employees]
    )
    put(tmp_path / "1" / "employees.csv", content.getvalue().encode())
    records = read_roster_files(read_csv_folder(spark, str(tmp_path))).orderBy("row_no")
    assert [(row.employee_name, row.role) for row in records.collect()] == employees


def test_reads_sheet_tabs_from_json_files(spark, tmp_path):
    sheet_rows = [
        SHIFTS_HEADER.split(","),
        ["2026-03-02", " Ana", "3/2/2026 9:00", "", 4.5, True],
    ]
    put(
        tmp_path / "7" / "Shifts.json",
        json.dumps({"values": sheet_rows}, indent=2).encode(),
    )
    assert dict(read_sheet_folder(spark, str(tmp_path)).dtypes) == SHEET_TABS
    shifts = (
        Sources.from_folder(spark, str(tmp_path), "sheets")
        .rows("shifts")
        .drop("export_id")
    )
    assert [*row_multiset(shifts)] == [
        ("sheets", 2, 7, MONDAY, "Ana", timestamp_at("9"), None, 4.5, True)
    ]
