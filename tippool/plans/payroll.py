"""Export the weekly payroll as CSV files with headers, partitioned by week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set

from tippool.functions.times import is_in_dates
from tippool.operators.reports.weekly import weekly_payroll
from tippool.sources.tables import create_empty_df
from tippool.storage.files import Location

# Use RFC 4180 quoting and preserve whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_payroll(
    payouts: DataFrame, folder: str, weeks: Sequence[date] | None = None
) -> DataFrame:
    """Export the weeks starting on the given Mondays (default: all) and read the folder back.

    Each exported week overwrites only its own partition. If it no longer has any payouts, it is
    replaced with a header-only file. Running totals always cover all earlier weeks of ``payouts``.
    """
    spark, payroll = payouts.sparkSession, weekly_payroll(payouts)
    if weeks is not None:
        payroll = payroll.filter(is_in_dates(weeks, "week_start"))
    formatted = {
        name: _format_plain_number(name)
        for name, dtype in payroll.dtypes
        if dtype == "double"
    }
    observation = Observation()
    (
        payroll.withColumns(formatted)
        .hint("rebalance", "week_start")
        .observe(
            observation, collect_set("week_start").cast("array<string>").alias("weeks")
        )
        .write.options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
        .partitionBy("week_start")
        .csv(folder, mode="overwrite")
    )
    written_weeks = {*map(date.fromisoformat, observation.get["weeks"])}
    for week in Location(spark, folder).dated_folders("week_start") - written_weeks:
        if weeks is None or week in weeks:
            writer = (
                create_empty_df(spark, dict(payroll.dtypes)).drop("week_start").write
            )
            writer.options(**_CSV_OPTIONS).csv(
                f"{folder}/week_start={week}", mode="overwrite"
            )
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    return (
        reader.csv(folder, payroll.schema)
        .fillna({"employee_name": ""})
        .select(*payroll.columns)
    )


def _format_plain_number(name: str) -> Column:
    """Format a column without scientific notation, unless the value overflows a decimal."""
    decimal = col(name).try_cast(
        "decimal(38, 6)" if name == "hours_worked" else "decimal(38, 2)"
    )
    return coalesce(decimal.cast("string"), col(name).cast("string"))
