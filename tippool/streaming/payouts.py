"""Incrementally update payouts from separate, out-of-order streams of shifts and daily tips."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tippool.plans.refresh import compute_venue_day_payouts
from tippool.schemas import VENUE_DAY_KEY, INPUT_TABLES, PAYOUTS
from tippool.session import run_concurrently
from tippool.settings import GRATUITY_RATE
from tippool.sources.extract import DAILY_DATASETS
from tippool.storage.revisions import (
    COMPACTED_BATCH_ID,
    RevisedTable,
    find_multi_batch_dates,
)
from tippool.storage.table import Table
from tippool.storage.warehouse import Warehouse
from tippool.streaming.feeds import for_each_batch, replay


def live_payouts(warehouse: Warehouse) -> RevisedTable:
    """Return the table of payouts computed from all rows received so far."""
    return RevisedTable(warehouse.table("mart/live_payouts", PAYOUTS), VENUE_DAY_KEY)


def received_rows_table(warehouse: Warehouse, dataset: str) -> Table:
    """Return a dataset's raw table, subpartitioned by batch ID so that replays are idempotent."""
    schema = {**INPUT_TABLES[dataset], "batch_id": "bigint"}
    relative_path = f"raw/received_{dataset}"
    return warehouse.table(
        relative_path, schema, subfolders=["batch_id"], sorted_by=["venue_id"]
    )


def start_payouts(
    warehouse: Warehouse,
    shifts: DataFrame,
    daily_tips: DataFrame,
    gratuity_rate: float = GRATUITY_RATE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that recomputes payouts for the venue-days affected by each micro-batch.

    Both streams run as one query, so that the payout table has a single writer.
    """
    combined_df = shifts.withColumn("dataset", lit("shifts")).unionByName(
        daily_tips.withColumn("dataset", lit("daily_tips")), allowMissingColumns=True
    )
    raw_tables = {
        dataset: received_rows_table(warehouse, dataset) for dataset in DAILY_DATASETS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        writes = [
            partial(
                table.as_laid_out().overwrite,
                batch_df.filter(col("dataset") == dataset),
            )
            for dataset, table in raw_tables.items()
        ]
        dates = {
            day
            for result in run_concurrently(warehouse.spark, *writes)
            for day in result.dates
        }
        affected_keys = batch_df.select(*VENUE_DAY_KEY).distinct().persist()
        try:
            payouts = compute_venue_day_payouts(
                affected_keys, dates, *raw_tables.values(), gratuity_rate
            )
            live_payouts(warehouse).as_laid_out().revise(
                batch_id, payouts, affected_keys
            )
        finally:
            affected_keys.unpersist()

    return for_each_batch(combined_df, warehouse, "payouts", every, process_batch)


def compact_payouts(warehouse: Warehouse, before: date) -> None:
    """Compact the batches in partitions older than ``before``. The stream must be stopped."""

    def merge_batches(df: DataFrame) -> DataFrame:
        """Assign the compacted batch ID to all but the latest batch, which may still be replayed."""
        latest_batch_id = df.agg(F.max("batch_id")).first()[0]
        batch_id = when(col("batch_id") == latest_batch_id, latest_batch_id).otherwise(
            COMPACTED_BATCH_ID
        )
        return df.withColumn("batch_id", batch_id)

    for table in (
        received_rows_table(warehouse, dataset) for dataset in DAILY_DATASETS
    ):
        table.rewrite(merge_batches, find_multi_batch_dates(table, before))
    live_payouts(warehouse).compact(before)


def stream_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored shifts and daily tips as two streams and return the resulting payouts."""
    warehouse = Warehouse.in_scratch(spark)
    streams = run_concurrently(
        spark,
        *[partial(replay, spark, data_dir, dataset) for dataset in DAILY_DATASETS],
    )
    start_payouts(warehouse, *streams).awaitTermination()
    return live_payouts(warehouse).read()
