"""Parse export cells into typed records, flagging invalid records instead of failing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, lit, when

from tippool.functions.text import strip
from tippool.storage.files import count_input_files

# Error details that accompany ``bad_column``; see ``validate``.
ERROR_DETAIL_COLUMNS = ("bad_value", "garbled_time")


@dataclass(frozen=True)
class Field:
    """A field's name, value expression and optional condition that invalidates the record."""

    name: str
    value: Column
    fault: Column | None = None


def required(name: str, value: Column) -> Field:
    """Define a field that must not be null."""
    return Field(name, value, isnull(name))


def optional_field(name: str, value: Column, is_blank: Column) -> Field:
    """Define a field that must be either blank or parseable."""
    return Field(name, value, isnull(name) & ~is_blank)


def raw_cell(name: str) -> Column:
    """Return a field's raw cell value."""
    return col(f"{name}_cell")


def text(name: str) -> Column:
    """Return a field's cell value with surrounding whitespace trimmed."""
    return col(f"{name}_text")


def spread_over_cores(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition unparsed rows across all cores if the input is streaming or has too few files.

    Parsing costs far more than reading, and one Parquet row group can hold a million lines. Large
    tables already have enough files for full parallelism and are parsed without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = rows.isStreaming or 0 < count_input_files(rows) < parallelism
    return rows.repartition(parallelism, *key) if needs_repartition else rows


def validate(
    rows: DataFrame,
    metadata_cols: Sequence[str],
    cells: dict[str, Column],
    fields: Sequence[Field],
) -> DataFrame:
    """Parse and validate each row, returning ``metadata_cols``, field values and error columns.

    ``bad_column`` is the first invalid field and ``bad_value`` is its raw value; both are null for
    valid records. ``garbled_time`` flags a date or clock-in that is non-blank but unparseable.
    """
    field_errors = [
        when(
            field.fault, array(lit(field.name), coalesce(raw_cell(field.name), lit("")))
        )
        for field in fields
        if field.fault is not None
    ]
    malformed = " OR ".join(
        f"{name} IS NULL AND {name}_text <> ''"
        for name in ("shift_date", "clock_in")
        if name in cells
    )
    error_sql = f"fault[0] AS bad_column, fault[1] AS bad_value, {malformed or False} AS garbled_time"
    return (
        rows.withColumns(
            {f"{name}_cell": raw_value for name, raw_value in cells.items()}
        )
        .withColumns({f"{name}_text": strip(f"{name}_cell") for name in cells})
        .withColumns({field.name: field.value for field in fields})
        .withColumn("fault", coalesce(*field_errors))
        # The inline generator blocks predicate pushdown, which would re-parse the row per filter.
        .selectExpr(
            *metadata_cols, f"inline(array(struct({', '.join(cells)}, {error_sql})))"
        )
    )
