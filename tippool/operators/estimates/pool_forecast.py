"""Forecast each venue's daily tip pool."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    lit,
    median,
    rint,
    sequence,
    try_divide,
    when,
)

from tippool.functions.numbers import to_cents, from_cents
from tippool.operators.estimates.holdout import CUTOFF, compute_error_metrics
from tippool.operators.pay.pools import aggregate_pools_by_day, read_pools
from tippool.schemas import VENUE_DAY_KEY
from tippool.storage.scratch import materialize

log = logging.getLogger(__name__)

_RECENT_DAYS = 14


def forecast_pools(
    pools: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast daily pools from ``start_date`` for every venue with earlier history.

    The forecast is the venue's weekday median, scaled by the median ratio of its last two weeks
    to those medians (clamped to [0.5, 2]). Medians are robust to outliers such as mistyped amounts.
    The venue's overall median is the baseline and the fallback for unseen weekdays. Pools are
    pre-aggregated to one row per venue and date, so group size is bounded by the number of dates.
    """
    daily_pools = aggregate_pools_by_day(pools).select(
        *VENUE_DAY_KEY, to_cents(col("total_tip_pool")).alias("pool_cents")
    )
    start = lit(start_date)
    is_recent = col("shift_date") >= start_date - timedelta(days=_RECENT_DAYS)
    weekday_medians = [
        expr(f"max(if(weekday = {weekday}, usual, NULL))") for weekday in range(7)
    ]
    venue_stats = (
        daily_pools.filter(col("shift_date") < start)
        .repartition("venue_id")
        .withColumn("weekday", F.weekday("shift_date"))
        .withColumn(
            "usual",
            median("pool_cents").over(Window.partitionBy("venue_id", "weekday")),
        )
        .groupBy("venue_id")
        .agg(
            median("pool_cents").alias("baseline"),
            array(*weekday_medians).alias("usual"),
            median(when(is_recent, try_divide("pool_cents", "usual"))).alias("level"),
        )
    )
    predicted_cents = expr(
        "coalesce(usual[weekday(shift_date)], baseline) * least(greatest(nvl(level, 1), 0.5), 2)"
    )
    return (
        venue_stats.withColumn(
            "shift_date", explode(sequence(start, date_add(start, horizon_days - 1)))
        )
        .join(
            daily_pools.filter(col("shift_date") >= start), list(VENUE_DAY_KEY), "left"
        )
        .select(
            *VENUE_DAY_KEY,
            from_cents(col("pool_cents")).alias("actual_pool"),
            from_cents(col("baseline")).alias("baseline_pool"),
            from_cents(rint(predicted_cents)).alias("predicted_pool"),
        )
    )


def tip_pool_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each venue's daily tip pool from its history for the week starting at ``cutoff``."""
    forecast = materialize(
        forecast_pools(read_pools(spark, data_dir), cutoff), "forecast"
    )
    metrics = compute_error_metrics(
        forecast, "actual_pool", "predicted_pool", "baseline_pool"
    )
    log.info("Pool forecast from %s: %s", cutoff, metrics)
    return forecast
