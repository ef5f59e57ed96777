"""The first step of every load: read and validate the sources before any raw table is written."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, isnotnull, lit, zeroifnull

from tippool.functions.times import is_in_dates
from tippool.schemas import RECORD_KEY
from tippool.session import run_concurrently
from tippool.sources.extract import (
    Sources,
    blocks_strict_read,
    rejected_records,
    filter_valid_records,
)
from tippool.storage.scratch import materialize
from tippool.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class BadRecords(ValueError):
    """Raised when a strict read encounters records that fail validation."""


def extract(
    warehouse: Warehouse,
    sources: Sources,
    datasets: Sequence[str],
    dates: Sequence[date] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Return each dataset's valid rows for ``dates`` (default: all) and quarantine invalid rows.

    A strict read raises ``BadRecords`` instead, before any table is written. Rows are parsed
    once and materialized with a new UUID as ``record_id``, so downstream steps and their retries
    see the same data even if the source changes in the meantime.
    """
    readers = [partial(_read, sources, dataset, dates, strict) for dataset in datasets]
    parsed = run_concurrently(warehouse.spark, *readers)
    quarantine(warehouse, *parsed)
    return {
        dataset: filter_valid_records(records)
        for dataset, records in zip(datasets, parsed)
    }


def extract_step(
    warehouse: Warehouse,
    sources: Sources,
    dataset: str,
    run_date: date,
    strict: bool = False,
) -> DataFrame:
    """Validate a dataset and count valid rows per venue for the run date, without loading them."""
    valid_df = extract(warehouse, sources, [dataset], [run_date], strict)[dataset]
    return sources.venues.join(
        valid_df.groupBy("venue_id").count(), "venue_id", "left"
    ).select(
        "venue_id",
        lit(dataset).alias("dataset"),
        lit(run_date).alias("run_date"),
        zeroifnull("count").alias("extracted_rows"),
    )


def quarantine(warehouse: Warehouse, *records: DataFrame) -> int:
    """Quarantine invalid records for the venues to fix, and return the number newly added."""
    rejected = reduce(DataFrame.union, map(rejected_records, records))
    added_count = warehouse.quarantine.append_new(rejected, RECORD_KEY).rows
    log.info("Quarantined %d new records", added_count)
    return added_count


def _read(
    sources: Sources, dataset: str, dates: Sequence[date] | None, strict: bool
) -> DataFrame:
    """Materialize the valid records for ``dates`` and the invalid records for all dates."""
    records = sources.records(dataset)
    if dates is not None:
        records = records.filter(is_in_dates(dates) | isnotnull("bad_column"))
    observation = Observation()
    observed_df = records.observe(
        observation, expr("count_if(bad_column IS NULL) AS valid")
    )
    records = materialize(observed_df.withColumn("record_id", expr("uuid()")), dataset)
    if strict:
        _raise_on_bad_records(
            rejected_records(records.filter(blocks_strict_read(dates)))
        )
    dates_label = "all dates" if dates is None else ", ".join(map(str, dates))
    log.info(
        "Extracted %d rows of %s for %s", observation.get["valid"], dataset, dates_label
    )
    return records


def _raise_on_bad_records(bad_records: DataFrame) -> None:
    example = bad_records.first()
    if example:
        raise BadRecords(
            f"{bad_records.count()} bad records in {example.dataset}, such as {example.bad_column}"
            f" {example.bad_value!r} in row {example.row_no} of venue {example.venue_id}'s"
            f" {example.source} export {example.export_id}"
        )
