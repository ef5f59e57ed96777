"""Edge-case rows for every input table. All names and corrupted text are synthetic."""

import random
from datetime import date, timedelta
from math import inf, nan

from tests.support import (
    MONDAY,
    SHIFTS_HEADER,
    TIPS_HEADER,
    TUESDAY,
    WEDNESDAY,
    timestamp_at,
    csv_file_row,
    punch_row,
    shift,
    daily_tips_row,
)

BISTRO, DINER, KIOSK, UNLISTED, SILENT = range(900_001, 900_006)
SATURDAY = date(2026, 3, 28)
DST_START_DATE = date(2026, 3, 8)
LONG_NAME = "Noor, " + "who covers the terrace when it rains; " * 9

NAMES = [
    *[
        "",
        " ",
        "\u3000Ana\t",
        "Ana",
        "ana",
        "ANA",
        "Anna",
        "Anan",
        "Aan",
        "A",
        "B",
        "Zoe",
        "a",
    ],
    *[
        "Zo\u00eb",
        "Zoe\u0308",
        "Jo  Li",
        "Jo\u00a0Li",
        "Jo Li",
        "JoLi",
        "\U0001f600",
        "\uff5e",
    ],
    *[
        'Al "Ace", Jr.',
        '"',
        "back\\slash",
        "two\nlines",
        "two\r\nlines",
        "null",
        "#1",
        "\x01x\x1f",
    ],
    *['"\x00', '\x00"x', "\ufeffAna", "one\rline", "=1+1"],
    *[
        LONG_NAME,
        LONG_NAME + "x",
        "x" + LONG_NAME,
        LONG_NAME[:64] + LONG_NAME[65:],
        LONG_NAME.replace("w", "v", 2),
    ],
    *["y" * 63, "y" * 64, "y" * 65, "y" * 63 + "z", "y" * 128, "y" * 129],
]
DATES = [
    "2026-03-28",
    "2026-3-9",
    " 3/28/2026\u00a0",
    "2026-02-30",
    "2024-2-29",
    "26-3-28",
    "2026",
]
DATES += [
    "0000-01-01",
    "2026-03-28 9:00",
    "13/1/2026",
    "\u0662026-03-28",
    "tbd",
    " ",
    "",
]
TIMES = [
    "2026-03-28 9:5",
    "2026-3-28T17:00:09",
    "3/28/2026 0:00",
    "3/28/2026 23:59:59",
    "",
    " ",
]
TIMES += [
    "3/28/2026T9:05",
    "2026-03-08 02:30",
    "2026-03-28 24:00",
    "2026-03-28 9:00:00.5",
]
TIMES += [
    "2026-03-28 9:00:60",
    "2026-03-28  9:00",
    "2026-03-28 9:00Z",
    "2026-03-28",
    "soon",
]
NUMBERS = [
    "8",
    "-.5",
    "+2e3",
    "7.",
    " 6.25\t",
    "0",
    "",
    " ",
    "NaN",
    " nan ",
    "-nan",
    "inf",
]
NUMBERS += ["1e999", "1d", "0x10", "1_0", "7,5", "$5", "(1)", ".", "1e"]
FLAGS = ["TRUE", " y ", "1", "Yes", "t", "on", "1.0", "", "off", "N", "0"]


def _generate_shifts():
    rng = random.Random(1)
    yield from (shift(name, venue=BISTRO) for name in NAMES)
    for hours in (
        None,
        nan,
        inf,
        -inf,
        0.0,
        -2.0,
        8.25,
        8.250001,
        7.1234565,
        1e-9,
        500.0,
    ):
        yield shift("Typed", hours=hours, flag=None, venue=BISTRO, day=TUESDAY)
        yield shift(
            "Open",
            end=None,
            hours=hours,
            flag=hours is None,
            venue=BISTRO,
            day=SATURDAY,
        )
    for end in (
        "9",
        "10",
        "10:00:40",
        "10:07:30",
        "17:59:50",
        "17:59:41.999999",
        "34",
        "9000",
    ):
        yield shift(
            "Clocked", end=end, flag=end in ("9", "10"), venue=BISTRO, day=WEDNESDAY
        )
    yield shift("Night", "1", "2:30", venue=BISTRO, day=DST_START_DATE)
    yield shift("Blink", hours=1e-9, venue=KIOSK)
    yield from (
        shift(name, hours=150_000.0, venue=KIOSK, day=WEDNESDAY) for name in NAMES[:12]
    )
    yield shift("Stranger", venue=UNLISTED, loaded=timestamp_at("0", date(2026, 3, 23)))
    yield from [shift("Copy", "9", "13", venue=DINER)] * 40
    for _ in range(150):
        start = rng.randrange(0, 48 * 60, 10) * 60 + rng.choice([0, 0, 0.25, 7])
        end = start + rng.choice([0.000001, 0.5, 30, 600, 600, 3600, 9 * 3600])
        day = rng.choice([MONDAY, TUESDAY])
        yield shift(
            "Busy", f"0:0:{start}", f"0:0:{end}", hours=1.5, venue=DINER, day=day
        )


def _generate_daily_tips():
    yield from [daily_tips_row(1000.0, 40.0, None, venue=BISTRO)] * 2
    yield daily_tips_row(13.25, nan, inf, venue=BISTRO, loaded=timestamp_at("40"))
    yield daily_tips_row(-777.77, -0.005, 1.005, venue=BISTRO, day=TUESDAY)
    yield daily_tips_row(0.0, venue=BISTRO, day=WEDNESDAY)
    yield daily_tips_row(nan, 5.0, venue=BISTRO, day=DST_START_DATE)
    yield daily_tips_row(inf, nan, venue=BISTRO, day=DST_START_DATE)
    yield daily_tips_row(nan, venue=SILENT)
    yield from (
        daily_tips_row(100.0, venue=venue) for venue in (KIOSK, UNLISTED, DINER)
    )
    yield from (
        daily_tips_row(100.0, venue=KIOSK, day=MONDAY + timedelta(days))
        for days in (1, 5, 400)
    )
    yield daily_tips_row(99_999.0, venue=KIOSK, day=WEDNESDAY)


def _generate_audit_log():
    def snapshot_row(audit_id, name, captured_at, end, hours):
        return (
            audit_id,
            DINER,
            name,
            MONDAY,
            timestamp_at(captured_at),
            timestamp_at("9"),
            timestamp_at(end),
            hours,
            "other",
            None,
        )

    yield from [snapshot_row("b", " Copy", "30", None, 4.0000001)] * 2
    yield snapshot_row("a", "Copy\u00a0", "30", "13", 3.0)
    yield snapshot_row("c", "Copy", "29", "13", 3.0)
    yield snapshot_row("d", "copy", "29", "13", -1.0)
    yield snapshot_row(" ", "", "29", "13", 0.0)


def _generate_shift_cells():
    valid_row = ["2026-03-28", "Ana", "2026-03-28 10:00", "2026-03-28 14:00", "", ""]
    one_line_names = [name for name in NAMES if not {"\r", "\n"} & set(name)]
    for column, values in enumerate(
        [DATES, one_line_names, TIMES, TIMES, NUMBERS, FLAGS]
    ):
        yield from (
            valid_row[:column] + [value] + valid_row[column + 1 :] for value in values
        )
    yield from (
        valid_row[:1],
        valid_row[:3],
        valid_row + ["surplus"],
        ["2026-03-27", "", "", ""],
    )


def _generate_tips_cells():
    valid_row = ["2026-03-28", "900", "10", "20"]
    for column, values in enumerate([DATES, NUMBERS, NUMBERS, NUMBERS]):
        yield from (
            valid_row[:column] + [value] + valid_row[column + 1 :] for value in values
        )
    yield valid_row[:2]


def _format_csv_lines(records, quote_all=False):
    def format_cell(text):
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return [",".join(map(format_cell, cells)) for cells in records]


def _generate_csv_files():
    def file_row(id_offset, name, *lines, venue=BISTRO, **options):
        return csv_file_row(900_000 + id_offset, name, *lines, venue=venue, **options)

    shift_line = "2026-03-28,Eli,2026-03-28 9:00"
    quoted = _format_csv_lines(
        [SHIFTS_HEADER.split(","), *_generate_shift_cells()], quote_all=True
    )
    yield file_row(
        1,
        "shifts.csv",
        SHIFTS_HEADER,
        "",
        " ",
        *_format_csv_lines(_generate_shift_cells()),
    )
    yield file_row(
        2, "shifts.csv", "\ufeff" + "\r\n".join(quoted) + "\r\n\r", folder="bar"
    )
    old_shift_line = "2026-03-01,Old,2026-03-01 9:00"
    yield file_row(
        3, "shifts.csv", SHIFTS_HEADER, shift_line, old_shift_line, received="7"
    )
    yield file_row(4, "shifts.csv", SHIFTS_HEADER, shift_line, venue=KIOSK)
    yield file_row(5, "shifts.csv", venue=KIOSK)
    yield file_row(6, "shifts.csv", SHIFTS_HEADER, shift_line, venue=UNLISTED)
    yield file_row(7, "shifts.csv", SHIFTS_HEADER, shift_line, venue=DINER)
    yield file_row(8, "shifts.csv", "", SHIFTS_HEADER, shift_line, folder="no header")
    yield file_row(
        9,
        "shifts.csv",
        "shift_date, employee_name,Clock_In",
        shift_line,
        folder="misnamed",
    )
    long_note = '"' + 'said ""hi"", ' * 20_000 + '"'
    header = "notes," * 60 + "clock_in,employee_name,employee_name,shift_date"
    line = long_note + "," * 60 + "2026-03-28 9:00,First,Second,3/28/2026"
    yield file_row(10, "shifts.csv", header, line, folder="wide")
    yield file_row(
        11, "daily_tips.csv", TIPS_HEADER, *_format_csv_lines(_generate_tips_cells())
    )
    yield (*file_row(12, "daily_tips.csv", venue=KIOSK)[:-1], None)
    yield file_row(
        13, "daily_tips.csv", TIPS_HEADER, "2026-03-27,,1,1", ",5", venue=SILENT
    )
    roster = [[f"Staff{flag}", "", flag] for flag in FLAGS]
    roster += [[""], [" "], [" Ana", " Host"], ["Ana"]]
    yield file_row(
        14,
        "employees.csv",
        "employee_name,role,is_active",
        ",host",
        *_format_csv_lines(roster),
    )
    yield file_row(15, "employees.csv", "employee_name", "Stranger", venue=UNLISTED)
    yield file_row(16, "Shifts.csv", SHIFTS_HEADER, shift_line)


def _generate_sheet_tabs():
    def tab_row(id_offset, name, grid, venue=DINER, fetched="8"):
        return (900_000 + id_offset, venue, name, timestamp_at(fetched), grid)

    padded_header = [f" {header}\u00a0" for header in SHIFTS_HEADER.split(",")]
    yield tab_row(
        1, "Shifts", [padded_header, [], None, [None] * 6, *_generate_shift_cells()]
    )
    yield tab_row(2, "DailyTips", [TIPS_HEADER.split(","), [], *_generate_tips_cells()])
    header_with_duplicates = [
        "shift_date",
        "gross_sales",
        None,
        "",
        "gross_sales ",
        *"x" * 21,
        "cash_tips",
    ]
    yield tab_row(
        3,
        "DailyTips",
        [header_with_duplicates, ["2026-3-28", *map(str, range(30))]],
        fetched="7",
    )
    grid_without_names = [["shift_date", "clock_in"], ["2026-03-28", "2026-03-28 9:00"]]
    for i, grid in enumerate(
        [None, [], [padded_header], [None, ["a"]], [[], ["a"]], grid_without_names]
    ):
        yield tab_row(4 + i, "Shifts", grid, fetched="7")
    yield tab_row(10, "Shifts", [padded_header, *_generate_shift_cells()], venue=BISTRO)
    yield tab_row(11, "shifts", grid_without_names)


def _generate_clock_punches():
    rng = random.Random(2)
    cases = [
        ("Full day", "clock_in", "9"),
        ("Full day ", " CLOCK_OUT\t", "33"),
        ("Too long", "clock_in", "9"),
        ("Too long", "clock_out", "33:00:00.000001"),
        ("Just due", "clock_in", "9"),
        ("Just due", "clock_out", "25"),
        ("At once", "clock_out", "9"),
        ("At once", "clock_in", "9"),
        (None, None, "9"),
        ("\u3000", "clock_in", "9000"),
        ("Ana", "break", "9"),
    ]
    punch_types = ["clock_in", "clock_in", "clock_out"]
    for _ in range(200):
        time_str = f"{rng.randrange(0, 120, 9)}:{rng.randrange(2)}:{rng.randrange(3)}"
        cases.append(("Busy", rng.choice(punch_types), time_str))
    for i, (name, punch_type, time_str) in enumerate(cases):
        row = punch_row(
            900_000 + i,
            name,
            punch_type,
            time_str,
            rng.choice([None, True]),
            venue=DINER,
        )
        yield from [row] * rng.choice([1, 1, 3])
    dst_gap_time = timestamp_at("2:30", DST_START_DATE)
    yield (
        999_999,
        DINER,
        "Night",
        None,
        "clock_in",
        dst_gap_time,
        None,
        dst_gap_time - timedelta(seconds=1.5),
    )


EDGE_CASE_ROWS = {
    "venues": [
        (BISTRO, "Bistro", "", " sheets"),
        (DINER, "Diner", None, "ShEeTs"),
        (KIOSK, "Kiosk", "Chain", None),
        (SILENT, "Silent", "Chain", "csv"),
    ],
    "shifts": [*_generate_shifts()],
    "daily_tips": [*_generate_daily_tips()],
    "audit_log": [*_generate_audit_log()],
    "employees": [
        (BISTRO, "Ana ", " Bartender", False),
        (BISTRO, "Ana", "host", None),
        (BISTRO, "ana", None, False),
        (BISTRO, "ana", None, False),
        (BISTRO, "Anna", "debtor", True),
        (BISTRO, "Zoe", "mystic", True),
        (BISTRO, "Typed", "manager", True),
    ],
    "role_weights": [("debtor", -1.0), ("mystic", nan)],
    "csv_files": [*_generate_csv_files()],
    "sheet_tabs": [*_generate_sheet_tabs()],
    "clock_punches": [*_generate_clock_punches()],
}
