"""Streaming ingestion of CSV files into a shifts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tippool.plans.extraction import quarantine
from tippool.schemas import VENUE_DAY_KEY, SHIFTS
from tippool.session import run_concurrently
from tippool.sources.csv_files import read_shift_files
from tippool.sources.extract import add_record_keys, filter_valid_records
from tippool.storage.revisions import RevisedTable
from tippool.storage.warehouse import Warehouse
from tippool.streaming.feeds import for_each_batch, replay

_DELIVERED_SHIFTS_SCHEMA = {
    "file_id": "bigint",
    "row_no": "int",
    "folder": "string",
    **{name: data_type for name, data_type in SHIFTS.items() if name != "loaded_at"},
    "received_at": "timestamp_ntz",
}


def delivered_shifts(warehouse: Warehouse) -> RevisedTable:
    """Return the table of shifts from the latest file for each venue, folder and date."""
    table = warehouse.table("raw/delivered_shifts", _DELIVERED_SHIFTS_SCHEMA)
    return RevisedTable(
        table, [*VENUE_DAY_KEY, "folder"], newest_by=["received_at", "file_id"]
    )


def start_file_ingest(
    warehouse: Warehouse, csv_files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest shift files, replacing the dates each one covers and quarantining invalid records."""
    table = delivered_shifts(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: quarantine(warehouse, add_record_keys(batch_df, "shifts")),
            lambda: table.revise(batch_id, filter_valid_records(batch_df)),
        )

    return for_each_batch(
        read_shift_files(csv_files), warehouse, "file_ingest", every, process_batch
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivered CSV files and return the resulting shifts."""
    warehouse = Warehouse.in_scratch(spark)
    start_file_ingest(
        warehouse, replay(spark, data_dir, "csv_files")
    ).awaitTermination()
    return delivered_shifts(warehouse).read().drop("received_at")
