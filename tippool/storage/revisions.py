"""Merge-on-read tables for streaming upserts by group. Write cost scales with the batch size."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tippool.operators.skew.joins import bloom_anti_join
from tippool.storage.table import Table

# Batch ID assigned to rows compacted from earlier batches.
COMPACTED_BATCH_ID = -1

_MAX_LISTED_VENUES = 1000


def venue_filter(df: DataFrame) -> Column:
    """Return a predicate matching the venues in ``df``, or all rows if there are too many to list.

    Files are sorted by venue, so this lets a scan skip most of a date partition. It is only a
    pre-filter and must be followed by a join.
    """
    venues = df.select("venue_id").distinct().take(_MAX_LISTED_VENUES + 1)
    if len(venues) > _MAX_LISTED_VENUES:
        return lit(True)
    return col("venue_id").isin([venue_id for (venue_id,) in venues])


@dataclass(frozen=True)
class RevisedTable:
    """A table where each batch writes changed groups to its own partitions, overwritten on replay.

    Reads return each group's latest revision, ordered by ``newest_by`` and then by batch ID. The
    ``group`` columns include the date, and ``shape`` defines the table's location and schema.
    """

    shape: Table
    group: Sequence[str]
    newest_by: Sequence[str] = ()

    @property
    def revisions(self) -> Table:
        """The underlying table of all revisions. Marker rows record a revision even when empty."""
        schema = {**self.shape.schema, "is_marker": "boolean", "batch_id": "bigint"}
        return replace(self.shape, schema=schema, subfolders=["batch_id"])

    def as_laid_out(self) -> "RevisedTable":
        """Return a copy that skips rebalancing, for input that already has few dates per task."""
        return replace(self, shape=self.shape.as_laid_out())

    def revise(
        self, batch_id: int, df: DataFrame, groups: DataFrame | None = None
    ) -> None:
        """Upsert the groups in ``df``, and tombstone any others listed in ``groups``."""
        df = df.select(*self.shape.schema, lit(False).alias("is_marker"))
        if groups is not None:
            markers = groups.select(*self.group, lit(True).alias("is_marker"))
            if not self.shape.rebalanced:
                markers = markers.hint("rebalance", *self.shape.partition_columns)
            df = df.unionByName(markers, allowMissingColumns=True)
        self.revisions.overwrite(df.withColumn("batch_id", lit(batch_id)))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the latest revision of each group, optionally filtered by date."""
        return self._current(self.revisions.read(dates)).select(*self.shape.schema)

    def compact(self, before: date) -> None:
        """Drop outdated revisions for dates before the cutoff. The stream must be stopped."""
        self.revisions.rewrite(
            lambda df: self._current(df).withColumn(
                "batch_id", lit(COMPACTED_BATCH_ID)
            ),
            find_multi_batch_dates(self.revisions, before),
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Keep the latest revisions, finding outdated ones by key alone to minimize shuffling."""
        revision = struct(*self.newest_by, "batch_id")
        join_keys = [*self.group, "revision"]
        df = df.dropna(subset=self.group).withColumn("revision", revision)
        outdated = (
            df.groupBy(*join_keys)
            .agg(expr("bool_or(NOT is_marker) AS has_rows"))
            .withColumn(
                "newest", F.max("revision").over(Window.partitionBy(*self.group))
            )
            .filter("has_rows AND revision < newest")
        )
        return bloom_anti_join(df.filter("NOT is_marker"), outdated, join_keys).drop(
            "revision"
        )


def find_multi_batch_dates(table: Table, before: date) -> list[date]:
    """Return the dates before the cutoff that have more than one batch partition."""
    table.recover()
    candidate_dates = (day for day in table.stored_dates() if day < before)
    return [day for day in candidate_dates if len(table.subfolders_of(day)) > 1]
