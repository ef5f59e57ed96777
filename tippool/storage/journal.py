"""Write-ahead log that tells downstream jobs what each table write may have changed.

Each write is logged before it modifies the table and marked committed afterwards. No change goes
unrecorded, wherever a job fails; at worst, unchanged data is recomputed.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tippool.schemas import VENUE_DAY_KEY, SHIFTS, to_ddl
from tippool.storage.files import Location

_VENUE_DAY_DDL = to_ddl({name: SHIFTS[name] for name in VENUE_DAY_KEY})


@dataclass(frozen=True)
class Change:
    """The scope of a single write.

    ``dates=None`` means all dates; ``venue_days=None`` means all venues on the affected dates.
    """

    dates: frozenset[date] | None
    venue_days: DataFrame | None = None


@dataclass(frozen=True)
class Journal:
    """A directory of ``N.json`` write entries, numbered from 0, and ``N.done`` commit markers."""

    spark: SparkSession
    folder: str

    @contextmanager
    def recording(
        self, change: Change, stored_dates: Collection[date]
    ) -> Iterator[None]:
        """Log a write to a table currently holding ``stored_dates``, and commit it on success."""
        entry_id, keys_dir = len(self._confirmed()), None
        if change.venue_days is not None:
            keys_dir = f"venue-days-{uuid4().hex}"
            change.venue_days.select(*VENUE_DAY_KEY).distinct().write.parquet(
                f"{self.folder}/{keys_dir}"
            )
        dates = None if change.dates is None else sorted(change.dates)
        affected = [day for day in stored_dates if dates is None or day in change.dates]
        self._at(f"{entry_id}.json").write_json(
            {"dates": dates, "keys": keys_dir, "at_stake": affected}
        )
        yield
        self._at(f"{entry_id}.done").touch()

    def position(self) -> int:
        """Return the entry count, excluding an uncommitted last write that may still be running."""
        committed = self._confirmed()
        return len(committed) - (committed[-1:] == [False])

    def changes_since(self, position: int) -> list[Change]:
        changes = []
        for entry in self._entries(range(position, len(self._confirmed()))):
            dates, keys_dir = entry["dates"], entry["keys"]
            dates = None if dates is None else frozenset(map(date.fromisoformat, dates))
            reader = self.spark.read.schema(_VENUE_DAY_DDL)
            changes.append(
                Change(dates, keys_dir and reader.parquet(f"{self.folder}/{keys_dir}"))
            )
        return changes

    def dates_at_stake(self) -> set[date]:
        """Return the previously stored dates that uncommitted writes may have modified."""
        uncommitted = [
            entry_id for entry_id, done in enumerate(self._confirmed()) if not done
        ]
        dates = (
            day for entry in self._entries(uncommitted) for day in entry["at_stake"]
        )
        return {*map(date.fromisoformat, dates)}

    def _confirmed(self) -> list[bool]:
        file_names = set(Location(self.spark, self.folder).children())
        entry_count = sum(name.endswith(".json") for name in file_names)
        return [f"{entry_id}.done" in file_names for entry_id in range(entry_count)]

    def _entries(self, entry_ids: Collection[int]) -> Iterator[dict]:
        """Read journal entries, skipping truncated ones because their writes never started."""
        return filter(
            None, (self._at(f"{entry_id}.json").read_json() for entry_id in entry_ids)
        )

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")
