"""Compact the small files produced by repeated appends and streaming micro-batches."""

import logging
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from tippool.storage.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def count_files(table: Table) -> DataFrame:
    """Count the data ``files`` and total ``bytes`` per date partition without opening any file."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    day = regexp_extract("path", rf".*/{table.date_column}=([\d-]+)/", 1).try_cast(
        "date"
    )
    by_date = reader.load(table.path).groupBy(day.alias(table.date_column))
    return by_date.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_files(
    table: Table, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions before the cutoff that have too many files, and return their dates.

    All rows are preserved, including duplicates, and other partitions are untouched. If
    interrupted, the table's next write or compaction completes the partition swap.
    """
    table.recover()
    if not table.stored_dates():
        return []
    target_file_counts = {}
    for day, files, size in (
        count_files(table).filter(col(table.date_column) < before).collect()
    ):
        if files > ceil(size / target_bytes):
            target_file_counts[day] = ceil(size / target_bytes)
    table.rewrite(
        lambda df: df, target_file_counts.keys(), files_per_date=target_file_counts
    )
    log.info("Compacted %d dates of %s", len(target_file_counts), table.path)
    return sorted(target_file_counts)
