"""Parse fetched spreadsheet tabs: ragged grids of strings with headers in the first row.

Validation is stricter than for CSV files: fewer date formats are accepted, an unparseable
clock-out invalidates the record, and whitespace-only cells do not count as blank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, transform, when

from tippool.functions.cells import (
    SHEET_DATE,
    SHEET_TIME,
    read_date,
    read_flag,
    read_number,
    read_time,
    is_nan_string,
)
from tippool.functions.text import strip
from tippool.sources.records import (
    ERROR_DETAIL_COLUMNS,
    Field,
    raw_cell,
    optional_field,
    required,
    spread_over_cores,
    text,
    validate,
)
from tippool.sources.tables import read_table

SHIFTS_TAB = "Shifts"
TIPS_TAB = "DailyTips"

# Only columns A to Z of a tab are read.
_MAX_COLUMNS = 26


def list_cells(tabs: DataFrame) -> DataFrame:
    """Explode tabs into one row per fetch, grid row and distinct header, with its cell value."""
    return (
        _explode_grid_rows(_with_headers(tabs))
        .selectExpr("*", "explode(headers) AS (header, position)")
        .selectExpr(
            "fetch_id",
            "row_no",
            "header",
            "venue_id",
            "tab_name",
            "coalesce(get(cells, position), '') AS cell",
        )
    )


def read_shift_tabs(tabs: DataFrame, tab_name: str = SHIFTS_TAB) -> DataFrame:
    """Parse and validate all fetched shifts tabs. Empty employee names are accepted."""
    clock_out = read_time(text("clock_out"), SHEET_TIME)
    fields = [
        required("shift_date", read_date(text("shift_date"), SHEET_DATE)),
        required("employee_name", text("employee_name")),
        required("clock_in", read_time(text("clock_in"), SHEET_TIME)),
        optional_field("clock_out", clock_out, _is_empty("clock_out")),
        optional_field(
            "hours_worked",
            read_number(text("hours_worked")),
            _is_empty_or_nan("hours_worked"),
        ),
        Field("is_mid_shift_clockout", read_flag(text("is_mid_shift_clockout"))),
    ]
    return _read_records(tabs, tab_name, fields)


def read_tips_tabs(tabs: DataFrame, tab_name: str = TIPS_TAB) -> DataFrame:
    """Parse and validate all fetched tips tabs. Empty tips default to zero; sales are required."""
    fields = [
        required("shift_date", read_date(text("shift_date"), SHEET_DATE)),
        required("gross_sales", read_number(text("gross_sales"))),
        *[
            required(
                name,
                when(_is_empty_or_nan(name), 0.0).otherwise(read_number(text(name))),
            )
            for name in ("cash_tips", "credit_tips")
        ],
    ]
    return _read_records(tabs, tab_name, fields)


def _with_headers(tabs: DataFrame) -> DataFrame:
    """Add ``headers``, a map from each trimmed header to the index of its last occurrence."""
    names = transform(
        F.slice(get("grid", 0), 1, _MAX_COLUMNS),
        lambda header: coalesce(strip(header), lit("")),
    )
    last_position = "int(size(names) - array_position(reverse(names), name))"
    headers = f"map_from_entries(transform(array_distinct(names), name -> (name, {last_position})))"
    return tabs.withColumn("names", names).withColumn("headers", expr(headers))


def _explode_grid_rows(tabs: DataFrame) -> DataFrame:
    return (
        tabs.selectExpr("*", "posexplode(grid) AS (row_index, cells)")
        .filter("row_index > 0")
        .withColumn("row_no", expr("row_index + 1"))
    )


def _read_records(tabs: DataFrame, tab_name: str, fields: Sequence[Field]) -> DataFrame:
    """Parse a tab's rows. A cell is null if its header is missing, or empty if the row is short."""
    names = [field.name for field in fields]
    indexed_tabs = _with_headers(tabs.filter(col("tab_name") == tab_name)).selectExpr(
        "*", *[f"headers['{name}'] AS {name}_at" for name in names]
    )
    cells = {
        name: expr(f"if({name}_at IS NULL, NULL, coalesce(get(cells, {name}_at), ''))")
        for name in names
    }
    rows = spread_over_cores(_explode_grid_rows(indexed_tabs), "fetch_id", "row_no")
    return validate(rows, ["fetch_id", "row_no", "venue_id"], cells, fields)


def _is_empty(name: str) -> Column:
    return coalesce(raw_cell(name), lit("")) == ""


def _is_empty_or_nan(name: str) -> Column:
    return _is_empty(name) | is_nan_string(text(name))


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all fetched tabs, each with its column header."""
    return list_cells(read_table(spark, data_dir, "sheet_tabs"))


def sheet_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records from all fetched shifts tabs, each with its first invalid column."""
    return read_shift_tabs(read_table(spark, data_dir, "sheet_tabs")).drop(
        *ERROR_DETAIL_COLUMNS
    )


def sheet_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records from all fetched tips tabs, each with its first invalid column."""
    return read_tips_tabs(read_table(spark, data_dir, "sheet_tabs")).drop(
        *ERROR_DETAIL_COLUMNS
    )
