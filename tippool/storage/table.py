"""A date-partitioned Parquet table with support for idempotent writes.

Overwrites use Spark's dynamic partition overwrite: new files are committed only after the whole
job succeeds, and other partitions are untouched. Each table supports one writer at a time.
"""

import secrets
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    lit,
    map_from_arrays,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from tippool.functions.times import day_literal, is_in_dates
from tippool.operators.skew.joins import bloom_anti_join
from tippool.schemas import Schema, to_ddl
from tippool.sources.tables import create_empty_df
from tippool.storage.files import Location
from tippool.storage.journal import Change, Journal

# Names, timestamps and amounts compress poorly with Snappy, Spark's default codec.
_COMPRESSION = "zstd"


class IncompleteWriteError(RuntimeError):
    """Raised when reading a table whose partition swap is in progress or was interrupted."""


@dataclass(frozen=True)
class WriteResult:
    """The row count and partition dates of a completed write."""

    rows: int
    dates: frozenset[date]


def collect_distinct_dates(df: DataFrame, column: str = "shift_date") -> list[date]:
    """Return the sorted, distinct non-null dates. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).distinct().dropna().collect())


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by ``date_column`` and then by ``subfolders``.

    An unpartitioned table is overwritten in full. Writes reject nulls in ``required`` columns, sort
    each file by ``sorted_by``, and are recorded in a journal if the table is ``journaled``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    required: Sequence[str] = ()
    date_column: str | None = "shift_date"
    subfolders: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    journaled: bool = False
    rebalanced: bool = field(default=True, compare=False)

    def as_laid_out(self) -> "Table":
        """Return a copy that writes without a shuffle, producing one file per task and date."""
        return replace(self, rebalanced=False)

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}.journal")

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in (self.date_column, *self.subfolders) if name]

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return self._at(f"{self.path}.created").exists()

    def stored_dates(self) -> set[date]:
        """Return the dates that have a partition directory, including empty partitions."""
        return self._at(self.path).dated_folders(self.date_column)

    def subfolders_of(self, day: date) -> list[str]:
        return [name for name in self._at(self._folder(day)).children() if "=" in name]

    def refuse_if_half_written(self, dates: Collection[date] | None = None) -> None:
        """Raise on an incomplete write. Readers never recover it, as the writer may be active."""
        if self._unfinished_swaps():
            raise IncompleteWriteError(
                f"{self.path} is half swapped; recover it or rerun the stopped job"
            )
        if lost_dates := [
            day for day in self._lost_dates() if dates is None or day in dates
        ]:
            raise IncompleteWriteError(
                f"{self.path} lost {min(lost_dates)} in a stopped job; run that again"
            )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        self.refuse_if_half_written(dates)
        if dates is None:
            paths = [self.path] if self._at(self.path).exists() else []
        else:
            paths = [
                self._folder(day) for day in sorted(self.stored_dates() & set(dates))
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.schema)

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table if absent, loading ``df`` if given. Return whether it was created."""
        if self.exists():
            return False
        load_started_marker = self._at(f"{self.path}.filling")
        if df is not None:
            load_started_marker.touch()
            self.overwrite(df)
        elif load_started_marker.exists():
            raise RuntimeError(
                f"{self.path} was left half filled; run its bootstrap again"
            )
        self._at(self.path).make_folder()
        self._at(f"{self.path}.created").touch()
        return True

    def ensure_a_file(self) -> None:
        """Write an empty partition if the table has none, so readers can infer the schema."""
        if not self.stored_dates():
            self._empty(date(1970, 1, 1))

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows without modifying existing data."""
        with self._changing(collect_distinct_dates(df) if self.journaled else None, df):
            return self._write(df, "append")

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        dates: Collection[date] | None = None,
    ) -> WriteResult:
        """Append rows whose key is not in the table, limiting the lookup to ``dates`` if given."""
        self.recover()
        return self.append(df.join(self.read(dates), list(key_columns), "anti"))

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in ``df``."""
        with self._changing():
            return self._write(df, "overwrite")

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> WriteResult:
        """Replace the given date partitions with ``df``, truncating those that receive no rows."""
        with self._changing(dates):
            return self._replace(self._confine(df, dates), dates)

    def replace_all(self, df: DataFrame) -> WriteResult:
        """Replace the entire contents of the table with ``df``."""
        with self._changing():
            return self._replace(df, self.stored_dates() | self._lost_dates())

    def replace_groups(
        self, df: DataFrame, keys_df: DataFrame, dates: Collection[date]
    ) -> None:
        """Within ``dates``, delete the rows whose key is in ``keys_df`` and insert ``df``."""
        df = df.selectExpr(*self.schema)
        self.rewrite(
            lambda existing_df: bloom_anti_join(
                existing_df, keys_df, keys_df.columns
            ).unionByName(df),
            dates,
            touched=keys_df,
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Collection[date] | None = None,
        touched: DataFrame | None = None,
        files_per_date: Mapping[date, int] | None = None,
    ) -> None:
        """Rewrite the given date partitions (default: all) by applying ``transform`` to their rows.

        Partition swaps are not atomic, so an interruption could lose the only copy of some rows.
        The result is therefore staged next to the table first, so ``recover`` can finish the swap.
        If given, ``touched`` limits the journal entry to the affected venue-days.
        """
        if dates is not None and not dates:
            return
        with self._changing(dates, touched):
            df = transform(self.read(dates))
            staging_path = f"{self._pending}/{uuid4().hex}"
            validated_df = df if dates is None else self._confine(df, dates)
            self._conform(validated_df).write.parquet(
                staging_path, compression=_COMPRESSION
            )
            self._at(f"{staging_path}/_DATES").write_json(
                [*(dates or self.stored_dates())]
            )
            ready_marker = self._at(f"{staging_path}/_READY")
            ready_marker.touch()
            self._swap_in(staging_path, files_per_date)
            ready_marker.remove()
            self._at(staging_path).remove()

    def recover(self) -> None:
        """Complete any rewrite that was interrupted mid-swap. Runs before every write."""
        for staging_path in self._unfinished_swaps():
            self._swap_in(staging_path)
            self._at(f"{staging_path}/_RECOVERED").touch()

    def _unfinished_swaps(self) -> list[str]:
        staging_paths = (
            f"{self._pending}/{name}" for name in self._at(self._pending).children()
        )
        ready_paths = (
            path for path in staging_paths if self._at(f"{path}/_READY").exists()
        )
        return [
            path for path in ready_paths if not self._at(f"{path}/_RECOVERED").exists()
        ]

    def _lost_dates(self) -> set[date]:
        """Return the dates whose partitions were lost in an interrupted write.

        Truncated partitions keep their directory, so a missing one implies an interrupted swap.
        """
        at_risk_dates = self.journal.dates_at_stake() if self.journaled else set()
        return at_risk_dates - self.stored_dates() if at_risk_dates else set()

    @contextmanager
    def _changing(
        self, dates: Collection[date] | None = None, venue_days: DataFrame | None = None
    ) -> Iterator[None]:
        self.recover()
        if not self.journaled:
            yield
            return
        change = Change(None if dates is None else frozenset(dates), venue_days)
        with self.journal.recording(change, self.stored_dates()):
            yield

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _at(self, path: str) -> Location:
        return Location(self.spark, path)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _swap_in(
        self, staging_path: str, files_per_date: Mapping[date, int] | None = None
    ) -> None:
        dates = {
            *map(
                date.fromisoformat, self._at(f"{staging_path}/_DATES").read_json() or ()
            )
        }
        if self.subfolders:
            self._clear(dates)
        staged_df = self.spark.read.schema(to_ddl(self.schema)).parquet(staging_path)
        self._replace(staged_df, dates, files_per_date)

    def _replace(
        self,
        df: DataFrame,
        dates: Collection[date],
        files_per_date: Mapping[date, int] | None = None,
    ) -> WriteResult:
        result = self._write(df, "overwrite", files_per_date)
        self._clear(set(dates) - result.dates)
        return result

    def _clear(self, dates: set[date]) -> None:
        if dates:
            for day in dates & (self.stored_dates() | self._lost_dates()):
                self._empty(day)

    def _empty(self, day: date) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop(self.date_column)
        empty_df.write.parquet(
            self._folder(day), "overwrite", partitionBy=[*self.subfolders]
        )

    def _confine(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        valid_date = when(is_in_dates(dates, self.date_column), col(self.date_column))
        out_of_range_error = raise_error(
            f"{self.path}: a row lies outside the dates being replaced"
        )
        return df.withColumn(self.date_column, valid_date.otherwise(out_of_range_error))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and enforce NOT NULL on required columns, as Parquet does not."""
        columns = []
        for name, data_type in self.schema.items():
            null_error = f"raise_error('The required column {name} is null')"
            value = f"coalesce({name}, {null_error})" if name in self.required else name
            columns.append(f"CAST({value} AS {data_type}) AS {name}")
        return df.selectExpr(*columns)

    def _distribute(
        self, df: DataFrame, files_per_date: Mapping[date, int] | None
    ) -> DataFrame:
        """Repartition according to ``files_per_date`` if given; otherwise rebalance if enabled.

        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        if not files_per_date:
            return (
                df.hint("rebalance", *self.partition_columns) if self.rebalanced else df
            )
        dates = array(*map(day_literal, files_per_date))
        file_counts = map_from_arrays(dates, lit([*files_per_date.values()]))
        file_bucket = pmod(xxhash64(*self.schema), file_counts[col(self.date_column)])
        return df.repartition(
            sum(files_per_date.values()), self.date_column, file_bucket
        )

    def _write(
        self, df: DataFrame, mode: str, files_per_date: Mapping[date, int] | None = None
    ) -> WriteResult:
        dates = collect_set(self.date_column) if self.date_column else array()
        metrics = Observation()
        df = self._distribute(self._conform(df), files_per_date).observe(
            metrics,
            count("*").alias("rows"),
            dates.cast("array<string>").alias("dates"),
        )
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.partition_columns, *self.sorted_by)
        (
            df.write.option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID, the commit would include task files left by a killed job.
            .option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            ).parquet(
                self.path,
                mode,
                partitionBy=self.partition_columns,
                compression=_COMPRESSION,
            )
        )
        return WriteResult(
            metrics.get["rows"],
            frozenset(map(date.fromisoformat, metrics.get["dates"])),
        )
