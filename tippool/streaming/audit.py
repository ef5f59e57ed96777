"""Streaming audit that captures early clock-outs as shifts arrive, instead of once a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tippool.functions.times import to_utc
from tippool.operators.audit.clockouts import (
    find_early_clockouts,
    create_audit_snapshots,
)
from tippool.schemas import AUDIT_LOG
from tippool.settings import EXPECTED_HOURS
from tippool.storage.table import Table
from tippool.storage.warehouse import Warehouse
from tippool.streaming.feeds import replay, stream_writer


def live_audit_log_table(warehouse: Warehouse) -> Table:
    """Return the streaming audit log table.

    Always read the whole table: reading by date does not exclude files from failed batches.
    """
    return warehouse.table("raw/live_audit_log", AUDIT_LOG)


def start_clockout_audit(
    warehouse: Warehouse,
    shifts: DataFrame,
    expected_hours: float = EXPECTED_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append a snapshot of each incoming early clock-out exactly once, with no state or shuffle."""
    early_clockouts = find_early_clockouts(shifts, expected_hours)
    snapshots = create_audit_snapshots(
        early_clockouts, to_utc(current_timestamp()), expr("uuid()")
    )
    writer = stream_writer(snapshots, warehouse, "clockout_audit", every)
    return writer.start(
        live_audit_log_table(warehouse).path, "parquet", partitionBy="shift_date"
    )


def stream_clockout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored shifts through the streaming audit and return the resulting snapshots."""
    warehouse = Warehouse.in_scratch(spark)
    start_clockout_audit(
        warehouse, replay(spark, data_dir, "shifts")
    ).awaitTermination()
    return live_audit_log_table(warehouse).read()
