"""Parse delivered CSV files, each with its own header and column order.

Spark's CSV source applies one header to all files and does not expose line numbers, so the content
is parsed with column expressions instead. Each record is one line, with RFC 4180 quoting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tippool.functions.cells import (
    CSV_DATE,
    CSV_TIME,
    parse_boolean,
    read_date,
    read_flag,
    read_number,
    read_time,
    is_nan_string,
)
from tippool.settings import DEFAULT_ROLE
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

SHIFTS_FILE = "shifts.csv"
TIPS_FILE = "daily_tips.csv"
ROSTER_FILE = "employees.csv"

_FILE_COLUMNS = ("venue_id", "folder", "received_at")
# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers prevent a stack
# overflow on long cells.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def read_shift_files(files: DataFrame) -> DataFrame:
    """Parse and validate all shift files. An unparseable clock-out leaves the shift open."""
    fields = [
        required("shift_date", read_date(text("shift_date"), CSV_DATE)),
        required("employee_name", _empty_to_null(text("employee_name"))),
        required("clock_in", read_time(text("clock_in"), CSV_TIME)),
        Field("clock_out", read_time(text("clock_out"), CSV_TIME)),
        optional_field(
            "hours_worked",
            read_number(text("hours_worked")),
            _is_empty_or_nan("hours_worked"),
        ),
        Field("is_mid_shift_clockout", read_flag(text("is_mid_shift_clockout"))),
    ]
    return _read_records(files, SHIFTS_FILE, fields)


def read_tips_files(files: DataFrame) -> DataFrame:
    """Parse and validate all daily tips files. Blank tips default to zero; sales are required."""
    fields = [
        required("shift_date", read_date(text("shift_date"), CSV_DATE)),
        required("gross_sales", read_number(text("gross_sales"))),
        *[
            required(
                name,
                when(_is_empty_or_nan(name), 0.0).otherwise(read_number(text(name))),
            )
            for name in ("cash_tips", "credit_tips")
        ],
    ]
    return _read_records(files, TIPS_FILE, fields)


def read_roster_files(files: DataFrame) -> DataFrame:
    """Parse and validate all roster files without trimming. Employees default to active servers."""
    active = raw_cell("is_active")
    fields = [
        required("employee_name", _empty_to_null(raw_cell("employee_name"))),
        Field("role", coalesce(_empty_to_null(raw_cell("role")), lit(DEFAULT_ROLE))),
        required(
            "is_active", when(active == "", True).otherwise(parse_boolean(active))
        ),
    ]
    return _read_records(files, ROSTER_FILE, fields)


def _read_records(
    files: DataFrame, file_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Resolve column positions once per file header, then parse each non-empty data line."""
    names = [field.name for field in fields]
    header_line = regexp_replace(get("lines", 0), r"\A\x{FEFF}", "")
    lines = (
        files.filter(col("file_name") == file_name)
        .withColumn("lines", split(replace("content", lit("\r\n"), lit("\n")), "\n"))
        .withColumn("header", transform(_split_cells(header_line), _unquote))
        .selectExpr(
            "*", *[f"int(array_position(header, '{n}')) - 1 AS {n}_at" for n in names]
        )
        .selectExpr("*", "posexplode_outer(lines) AS (line_index, line)")
        .filter("line_index > 0 AND line <> ''")
        .transform(spread_over_cores, "file_id", "line_index")
        .withColumns(
            {"row_no": expr("line_index + 1"), "cells": _split_cells(col("line"))}
        )
    )
    cells = {
        name: _unquote(expr(f"coalesce(get(cells, {name}_at), '')")) for name in names
    }
    return validate(lines, ["file_id", "row_no", *_FILE_COLUMNS], cells, fields)


def _split_cells(line: Column) -> Column:
    regex_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN))
    return when(line.contains('"'), regex_cells).otherwise(split(line, ","))


def _unquote(written: Column) -> Column:
    unquoted = regexp_replace(written, r'\A"|"\z|"(")', "$1")
    return when(written.startswith('"'), unquoted).otherwise(written)


def _empty_to_null(value: Column) -> Column:
    return when(value != "", value)


def _is_empty_or_nan(name: str) -> Column:
    return (text(name) == "") | is_nan_string(text(name))


def _drop_internal_columns(records: DataFrame) -> DataFrame:
    return records.drop("folder", "received_at", *ERROR_DETAIL_COLUMNS)


def csv_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records from all shift files, each with its first invalid column."""
    return _drop_internal_columns(
        read_shift_files(read_table(spark, data_dir, "csv_files"))
    )


def csv_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed records from all daily tips files, each with its first invalid column."""
    return _drop_internal_columns(
        read_tips_files(read_table(spark, data_dir, "csv_files"))
    )


def csv_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roster file records with defaults applied, each with its first invalid column."""
    return _drop_internal_columns(
        read_roster_files(read_table(spark, data_dir, "csv_files"))
    )
