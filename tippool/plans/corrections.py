"""Merge late-arriving and corrected source rows without replacing all rows of a date.

Only affected date partitions are rewritten, and every job is safe to rerun after an interruption.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from tippool.functions.numbers import nan_to_null
from tippool.functions.text import strip
from tippool.functions.times import timestamp
from tippool.operators.pay.hours import strip_names
from tippool.operators.skew.joins import skew_join
from tippool.plans.extraction import extract
from tippool.schemas import VENUE_DAY_KEY, EMPLOYEE_KEY, SHIFT_KEY
from tippool.session import run_concurrently
from tippool.sources.extract import DAILY_DATASETS, Sources
from tippool.storage.scratch import materialize
from tippool.storage.table import Table, collect_distinct_dates
from tippool.storage.warehouse import Warehouse

_AMOUNTS = ("gross_sales", "cash_tips", "credit_tips")


@dataclass(frozen=True)
class Merge:
    """A merge by key. ``changes`` has one row per key, with ``action`` and ``stored_rows``."""

    table: Table
    key: Sequence[str]
    changes: DataFrame

    def apply(self) -> "Merge":
        """Upsert the changes, replacing all existing rows with a matching key."""
        new_rows = self.changes.select(*self.table.schema)
        dates = collect_distinct_dates(self.changes) if self.table.date_column else None
        self.table.rewrite(
            lambda target: self._match(target, "anti").unionByName(new_rows),
            dates,
            self.changes,
        )
        return self

    def outcome(self) -> DataFrame:
        """Return the current table with each row's ``action`` and its key's ``stored_rows``."""
        df = self._match(self.table.read(), "left")
        return df.selectExpr(
            *self.table.schema, "nvl(action, 'kept') AS action", "stored_rows"
        )

    def _match(self, target: DataFrame, how: str) -> DataFrame:
        """Join ``target`` to the changes, trimming employee names in the join key only."""
        keys = {
            f"key_{name}": strip(name) if name == "employee_name" else col(name)
            for name in self.key
        }
        actions = self.changes.withColumns(keys).select(*keys, "action", "stored_rows")
        return skew_join(target.withColumns(keys), actions, list(keys), how).drop(*keys)


@dataclass(frozen=True)
class Corrections:
    """Jobs that merge the full contents of the current exports into a warehouse.

    ``loaded_at`` is set to ``batch_time``, which defaults to the latest export's arrival time so
    that reprocessing the same source is idempotent.
    """

    warehouse: Warehouse
    sources: Sources
    batch_time: datetime | None = None
    strict: bool = False

    def replace_venue_days(self) -> None:
        """Overwrite shifts and tips for the venue-days present in the source."""

        def overwrite(name: str, df: DataFrame) -> None:
            table = self.warehouse.raw_table(name)
            table.replace_groups(
                df, df.select(*VENUE_DAY_KEY).distinct(), collect_distinct_dates(df)
            )

        extracts = self._extract(*DAILY_DATASETS).items()
        run_concurrently(
            self.warehouse.spark, *[partial(overwrite, *item) for item in extracts]
        )

    def upsert_shifts(self) -> Merge:
        """Upsert shifts by venue, date, name and clock-in, keeping those absent from the source."""
        table = self.warehouse.shifts
        source = self._extract("shifts")["shifts"]
        target = strip_names(table.read(collect_distinct_dates(source)))
        return _apply_merge(table, SHIFT_KEY, _build_upserts(source, target, SHIFT_KEY))

    def upsert_tips(self) -> Merge:
        """Upsert daily tips and deduplicate by venue-day so that each pool is paid out once.

        For existing duplicates with no matching source row, keep the most recently loaded row,
        breaking ties by the highest amounts.
        """
        table = self.warehouse.daily_tips
        source = self._extract("daily_tips")["daily_tips"]
        upserts = _build_upserts(
            source, table.read(collect_distinct_dates(source)), VENUE_DAY_KEY
        )
        sort_key = struct("loaded_at", *map(nan_to_null, _AMOUNTS))
        deduplicated = (
            table.read()
            .groupBy(*VENUE_DAY_KEY)
            .agg(
                max_by(struct(*_AMOUNTS, "loaded_at"), sort_key).alias("survivor"),
                count("*").alias("stored_rows"),
            )
            .filter("stored_rows > 1")
            .join(source.select(*VENUE_DAY_KEY).distinct(), list(VENUE_DAY_KEY), "anti")
            .selectExpr(*VENUE_DAY_KEY, "survivor.*", "stored_rows", "'kept' AS action")
        )
        return _apply_merge(table, VENUE_DAY_KEY, upserts.unionByName(deduplicated))

    def upsert_roster(self) -> Merge:
        """Upsert employees by venue and name. Those missing from a file are not deactivated."""
        table = self.warehouse.employees
        source = strip_names(self._extract("employees")["employees"])
        return _apply_merge(
            table,
            EMPLOYEE_KEY,
            _build_upserts(source, strip_names(table.read()), EMPLOYEE_KEY),
        )

    def _extract(self, *datasets: str) -> dict[str, DataFrame]:
        """Extract and validate the datasets, then create or recover their target tables."""
        extracts = extract(self.warehouse, self.sources, datasets, strict=self.strict)
        for table in map(self.warehouse.raw_table, datasets):
            table.create()
            table.recover()
        loaded_at = timestamp(self.batch_time or self.sources.last_delivery())
        return {
            name: df.withColumn("loaded_at", loaded_at) for name, df in extracts.items()
        }


def _build_upserts(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each key's latest source row by export and row number, tagged as insert or update."""
    values = struct(*[name for name in target.columns if name not in key])
    latest_values = max_by(values, struct("export_id", "row_no"))
    target_counts = target.groupBy(*key).count()
    return (
        source.groupBy(*key)
        .agg(latest_values.alias("winner"))
        .join(target_counts, list(key), "left")
        .selectExpr(
            *key,
            "winner.*",
            "coalesce(count, 0) AS stored_rows",
            "if(count IS NULL, 'inserted', 'updated') AS action",
        )
    )


def _apply_merge(table: Table, key: Sequence[str], changes: DataFrame) -> Merge:
    return Merge(table, key, materialize(changes, "changes")).apply()
