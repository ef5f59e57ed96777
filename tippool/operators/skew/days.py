"""Range partitioning of venue-days by date.

All downstream steps keyed by venue-day reuse this one shuffle. Each partition also holds only a few
consecutive dates, so the result can be written partitioned by date without another shuffle.
"""

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    unix_date,
)

from tippool.operators.skew.balance import choose_partition_count
from tippool.schemas import VENUE_DAY_KEY

# Group and join the output of DayLayout.gather() on this key to avoid another shuffle.
PARTITIONED_DAY_KEY = ("task", "shift_date", "venue_id")

_MAX_LISTED_VENUES = 100
_IS_SKEWED = (
    f"size(crowded) > {_MAX_LISTED_VENUES} OR array_contains(crowded, venue_id)"
)


@dataclass(frozen=True)
class DayLayout:
    """Assigns venue-days to ``tasks`` partitions and flags those too large for one task as skewed.

    ``dates`` has one row per date, so it stays small. If a date has more than 100 skewed venues,
    all of its venues are treated as skewed.
    """

    dates: DataFrame
    tasks: int
    rows_per_task: int
    has_crowds: bool

    @classmethod
    def of(cls, df: DataFrame, skew_threshold: int) -> "DayLayout":
        """Build a layout from row counts per venue-day, ignoring rows with a null venue or date."""
        skewed_venues_sql = (
            f"collect_list(if(count >= {skew_threshold}, venue_id, NULL))"
        )
        date_stats = (
            df.dropna(subset=VENUE_DAY_KEY)
            .groupBy(*VENUE_DAY_KEY)
            .count()
            .groupBy(unix_date("shift_date").alias("date_number"))
            .agg(
                expr(
                    f"greatest(sum(if(count < {skew_threshold}, count, 0)), 1) AS places"
                ),
                expr(
                    f"slice({skewed_venues_sql}, 1, {_MAX_LISTED_VENUES + 1}) AS crowded"
                ),
            )
            .collect()
        )
        date_stats.sort()
        *offsets, total_rows = accumulate((day.places for day in date_stats), initial=0)
        layout_json = json.dumps(
            [{**day.asDict(), "first_place": n} for day, n in zip(date_stats, offsets)]
        )
        schema = (
            "date_number int, places bigint, crowded array<bigint>, first_place bigint"
        )
        parsed = inline(from_json(lit(layout_json), f"array<struct<{schema}>>"))
        spark = df.sparkSession
        num_partitions = choose_partition_count(spark, total_rows)
        has_skew = any(day.crowded for day in date_stats)
        return cls(
            spark.range(0, 1, 1, 1).select(parsed),
            num_partitions,
            total_rows // num_partitions + 1,
            has_skew,
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-skewed venue-days, repartitioned by their assigned ``task``."""
        partition_id_sql = f"int((first_place + pmod(xxhash64(venue_id), places)) div {self.rows_per_task})"
        non_skewed = self._described(df).filter(f"NOT ({_IS_SKEWED})")
        assigned = non_skewed.select(
            *df.columns, expr(f"coalesce({partition_id_sql}, 0) AS task")
        )
        return assigned.repartitionById(self.tasks, "task")

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed venue-days without repartitioning them."""
        return self._described(df).filter(_IS_SKEWED).select(*df.columns)

    def _described(self, df: DataFrame) -> DataFrame:
        same_date = unix_date("shift_date") == col("date_number")
        return df.join(broadcast(self.dates), same_date)
