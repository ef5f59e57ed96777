"""Helpers for building small test tables and comparing results with reference SQL."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from math import nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tippool.schemas import INPUT_TABLES

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
WEDNESDAY = date(2026, 3, 4)

SHIFTS_HEADER = (
    "shift_date,employee_name,clock_in,clock_out,hours_worked,is_mid_shift_clockout"
)
TIPS_HEADER = "shift_date,gross_sales,cash_tips,credit_tips"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def timestamp_at(time_str: str | None, day: date = MONDAY) -> datetime | None:
    """Combine ``day`` with a time like ``9:30`` or ``17:59:50.5``; hours past 24 roll into later days."""
    if time_str is None:
        return None
    parts = zip(("hours", "minutes", "seconds"), map(float, time_str.split(":")))
    return datetime.combine(day, time()) + timedelta(**dict(parts))


def shift(
    name, start="10", end="18", hours=None, flag=False, day=MONDAY, venue=1, loaded=None
):
    return (
        venue,
        day,
        name,
        timestamp_at(start, day),
        timestamp_at(end, day),
        hours,
        flag,
        loaded,
    )


def daily_tips_row(sales, cash=0.0, credit=0.0, day=MONDAY, venue=1, loaded=None):
    return (venue, day, sales, cash, credit, loaded)


def csv_file_row(file_id, name, *lines, venue=1, folder="main", received="8"):
    return (
        file_id,
        venue,
        folder,
        name,
        timestamp_at(received),
        "".join(f"{line}\n" for line in lines),
    )


def punch_row(punch_id, name, punch_type, time_str, flag=None, day=MONDAY, venue=1):
    return (
        punch_id,
        venue,
        name,
        day,
        punch_type,
        timestamp_at(time_str, day),
        flag,
        timestamp_at(time_str, day),
    )


def create_arrow_table(schema, rows) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def row_multiset(df, *columns) -> Counter:
    """Collect a DataFrame, or the selected columns, into a multiset of rows."""
    return _to_multiset((df.select(*columns) if columns else df).collect())


def _to_multiset(rows) -> Counter:
    """Count rows, replacing every NaN with one shared object because NaNs match only by identity."""
    return Counter(
        tuple(value if value == value else nan for value in row) for row in rows
    )


def get_planned_shuffles(df) -> list[tuple[int, set[str]]]:
    """Return the partition count and column names of each shuffle in the physical plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    node.outputPartitioning().numPartitions(),
                    {*node.schema().fieldNames()},
                )
            )
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return shuffles


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class DataFolder:
    """A folder with one Parquet file per input table."""

    folder: Path

    @classmethod
    def write(
        cls, folder: Path, base: "DataFolder | None" = None, **rows_by_table
    ) -> "DataFolder":
        """Write all input tables, appending the given rows to those from ``base``, if provided."""
        folder.mkdir(exist_ok=True)
        for name, schema in INPUT_TABLES.items():
            table = create_arrow_table(schema, rows_by_table.get(name, []))
            if base is not None:
                base_table = pq.read_table(base.folder / f"{name}.parquet").cast(
                    table.schema
                )
                table = pa.concat_tables([base_table, table])
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                connection.sql(
                    f"CREATE TABLE {name} AS FROM '{self.folder / name}.parquet'"
                )
            return connection.sql(query).to_arrow_table()

    def assert_gives(self, query: str, df) -> None:
        """Assert that the SQL result and the DataFrame have identical columns, types and rows."""
        expected = self.sql(query)
        types = [(name, _ARROW_TYPES[dtype]) for name, dtype in df.dtypes]
        assert types == list(
            zip(expected.schema.names, expected.schema.types)
        ), expected.schema
        expected_rows = _to_multiset(zip(*expected.to_pydict().values()))
        actual_rows = row_multiset(df)
        assert actual_rows == expected_rows, {
            "extra": [*actual_rows - expected_rows][:3],
            "lacking": [*expected_rows - actual_rows][:3],
        }
