"""Streaming sources (a Parquet inbox or a replay of historical data) and writer helpers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tippool.schemas import INPUT_TABLES, to_ddl
from tippool.sources.tables import read_table
from tippool.storage.scratch import create_scratch_folder
from tippool.storage.warehouse import Warehouse

REPLAY_BATCHES = 3

# SQL expression for a row's original arrival time, by table.
_ARRIVAL_TIME_EXPRS = {
    "shifts": "coalesce(loaded_at, CAST(shift_date AS timestamp_ntz))",
    "daily_tips": "coalesce(loaded_at, CAST(shift_date AS timestamp_ntz))",
    "csv_files": "received_at",
    "clock_punches": "sent_at",
}


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``inbox_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


def replay(
    spark: SparkSession, data_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, to rebuild a job's output.

    The table is range-partitioned by arrival time, with a file count that scales with its size.
    The files are delivered in no particular order.
    """
    df = read_table(spark, data_dir, table)
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    inbox_dir = f"{create_scratch_folder(spark, 'replay')}/{table}"
    (
        df.withColumn("position", monotonically_increasing_id())
        .repartitionByRange(
            batches * files_per_batch, expr(_ARRIVAL_TIME_EXPRS[table]), "position"
        )
        .drop("position")
        .write.parquet(inbox_dir)
    )
    return read_inbox_stream(spark, inbox_dir, table, files_per_batch)


def stream_writer(
    df: DataFrame, warehouse: Warehouse, job_name: str, every: str | None
) -> DataStreamWriter:
    """Return a writer that checkpoints to the warehouse, so the query resumes after a restart.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all
    available data and stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/progress/{job_name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    every: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, cached for repeated reads."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return (
        stream_writer(df, warehouse, job_name, every)
        .foreachBatch(process_cached_batch)
        .start()
    )
