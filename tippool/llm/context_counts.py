"""Byte frequency counts per context for a corpus, stored in a table that scales with the corpus.

An event encodes a (context, byte) pair as a 56-bit context key followed by the byte. Sorting events
therefore orders the bytes within each context, and any bit prefix of a byte selects a contiguous
range. The table is range-partitioned by key into pages, so a context never spans multiple pages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tippool.llm.bit_predictors import (
    LOGIT_SCALE,
    NgramCaches,
    compute_ngram_events,
    iter_ngrams,
)
from tippool.llm.corpus import text_bytes
from tippool.llm.memo import hash_to_slots
from tippool.llm.tally import RecentKeyFilter, Tally, find_run_starts
from tippool.llm.words import lengths_to_offsets
from tippool.llm.workers import release_freed_memory, ship_package
from tippool.storage.scratch import materialize

_PSEUDO_COUNT = 0.2
_TEXT_BYTES_PER_PAGE = 2**24
_SORTED_KEYS = 5 * 2**20
_MAX_BUFFERED_EVENTS = 2**22
_SPARSE_SLOTS = 2**19
# Aggregation and prediction allocate many temporary arrays, so they process events in batches.
_EVENTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Counts:
    """Distinct ``events`` in ascending order, with their occurrence counts in ``times``."""

    events: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Counts":
        return cls.total([*cls.in_parts([texts])])

    @classmethod
    def in_parts(cls, batches: Iterable[pa.Array]) -> Iterator["Counts"]:
        """Yield bounded-size partial counts that sum to the total counts over all batches."""
        counters = [Tally(), Tally()]
        for texts in batches:
            for key_arrays in iter_ngrams(texts):
                for kind, keys in enumerate(key_arrays):
                    counters[kind].add(keys)
                if sum(counter.unsorted for counter in counters) > _SORTED_KEYS:
                    yield cls._of_tallies(counters)
                    counters = [Tally(), Tally()]
            release_freed_memory()
        yield cls._of_tallies(counters)

    @classmethod
    def _of_tallies(cls, counters: list[Tally]) -> "Counts":
        """Expand n-gram counts into event counts, emptying the ``counters`` list."""
        deep = cls(*counters.pop().totals())
        ngrams = cls(*counters.pop().totals())
        fixed, shallow, words = compute_ngram_events(ngrams.events)
        parts = [cls._of_weighted(events, ngrams.times) for events in fixed]
        return cls.total([*parts, cls._of_weighted(words, ngrams.times[shallow]), deep])

    @classmethod
    def _of_weighted(cls, events: np.ndarray, counts: np.ndarray) -> "Counts":
        """Sum counts by event. Most duplicates are adjacent, so pre-aggregate before sorting."""
        events, counts = _sum_runs(events, counts)
        order = np.argsort(events)
        return cls(*_sum_runs(events[order], counts[order]))

    @classmethod
    def total(cls, parts: list["Counts"]) -> "Counts":
        """Sum partial counts, one key range at a time."""
        num_ranges = sum(len(part.events) for part in parts) // _EVENTS_PER_BATCH + 1
        starts = np.array(
            [(i << 64) // num_ranges for i in range(num_ranges)], np.uint64
        )
        splits = [
            [*np.searchsorted(part.events, starts), len(part.events)] for part in parts
        ]
        sums = [
            cls._merged(
                [part[bounds[i] : bounds[i + 1]] for part, bounds in zip(parts, splits)]
            )
            for i in range(num_ranges)
        ]
        events = [chunk.events for chunk in sums]
        counts = [chunk.times for chunk in sums]
        return cls(np.concatenate(events), np.concatenate(counts))

    @classmethod
    def _merged(cls, parts: list["Counts"]) -> "Counts":
        events = _concat_arrays(part.events for part in parts)
        order = np.argsort(events, kind="stable")
        events = events[order]
        counts = _concat_arrays((part.times for part in parts), np.int64)[order]
        return cls(*_sum_runs(events, counts))

    def __getitem__(self, index: slice) -> "Counts":
        return Counts(self.events[index], self.times[index])

    def predict(self, events: np.ndarray) -> np.ndarray:
        """Return eight one-byte logits per event, one for each bit. Unseen contexts get zeros."""
        totals = lengths_to_offsets(self.times)
        starts = range(0, len(events), _EVENTS_PER_BATCH)
        return _concat_arrays(
            self._log_odds(events[i : i + _EVENTS_PER_BATCH], totals) for i in starts
        )

    def _log_odds(self, events: np.ndarray, prefix_sums: np.ndarray) -> np.ndarray:
        if not len(self.events):
            return np.zeros_like(events)
        logits = np.empty((8, len(events)), np.int8)
        low = np.searchsorted(self.events, events >> 8 << 8)
        high = np.searchsorted(self.events, events | 255, "right")
        total = prefix_sums[high] - prefix_sums[low]
        for depth, shift in enumerate(range(7, -1, -1)):
            split_key = (events >> shift | 1) << shift
            middle = self._first_from(split_key, low, high)
            is_one = events >= split_key
            low += (middle - low) * is_one
            high += (middle - high) * ~is_one
            matches = prefix_sums[high] - prefix_sums[low]
            odds = (matches + _PSEUDO_COUNT) / (total - matches + _PSEUDO_COUNT)
            logits[depth], total = (
                np.rint(LOGIT_SCALE * np.log(odds)).clip(-127, 127),
                matches,
            )
        return np.stack(logits, axis=1).view(np.uint64).ravel()

    def _first_from(
        self, bounds: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each bound's insertion index in its ``[low, high)`` range of events.

        Most ranges lie entirely on one side of their bound and need no binary search.
        """
        starts_below = self.events.take(low, mode="clip") < bounds
        (to_search,) = (
            starts_below & (self.events.take(high - 1, mode="clip") >= bounds)
        ).nonzero()
        indices = low + (high - low) * starts_below
        indices[to_search] = np.searchsorted(self.events, bounds[to_search])
        return indices


@dataclass(frozen=True)
class Predictions:
    """A lookup table of ``Counts.predict`` results for a set of distinct events."""

    events: np.ndarray
    logits: np.ndarray

    @classmethod
    def answered(cls, responses: pa.Table) -> "Predictions":
        """Decode predictions from rows returned by ``CorpusCounts.answer``."""
        events = _concat_arrays(
            unpacked(deltas).cumsum() for deltas in responses["events"]
        )
        return cls(events, _concat_arrays(map(unpacked, responses["logits"])))

    @cached_property
    def memos(self) -> NgramCaches:
        """N-gram caches for the source model, shared by all of a worker's tasks once broadcast."""
        return NgramCaches()

    @cached_property
    def _index(self) -> list[np.ndarray]:
        """Hash tables mapping events to indices. Collisions overflow into a later table."""
        tables = []
        pending = np.arange(len(self.events), dtype=np.int32)
        while len(pending):
            # A low load factor is cheap for small tables and reduces the number of tables to probe.
            capacity = max(2 * len(pending), min(64 * len(pending), _SPARSE_SLOTS - 1))
            table = np.full(2 ** capacity.bit_length(), -1, np.int32)
            collisions = []
            for indices in np.array_split(
                pending, len(pending) // _EVENTS_PER_BATCH + 1
            ):
                slots = hash_to_slots(self.events[indices], len(tables), len(table))
                is_free = table[slots] < 0
                table[slots[is_free]] = indices[is_free]
                collisions.append(indices[table[slots] != indices])
            tables.append(table)
            pending = np.concatenate(collisions)
        return tables

    def _places(self, events: np.ndarray, level: int = 0) -> np.ndarray:
        """Return each event's index, or -1 if missing. An empty slot rules out later tables."""
        if level == len(self._index) or not len(events):
            return np.full(len(events), -1)
        table = self._index[level]
        indices = table.take(
            hash_to_slots(events, level, len(table)), mode="clip"
        ).astype(np.intp)
        (collisions,) = (
            (self.events.take(indices, mode="clip") != events) & (indices >= 0)
        ).nonzero()
        if len(collisions):
            indices[collisions] = self._places(events[collisions], level + 1)
        return indices

    def predict(
        self, events: np.ndarray, others: "Predictions | None" = None
    ) -> np.ndarray:
        """Look up each event's logits, falling back to ``others`` and then to zero (even odds)."""
        indices = self._places(events)
        logits = (
            self.logits.take(indices) if len(self.logits) else np.zeros_like(events)
        )
        missing = np.flatnonzero(indices < 0)
        logits[missing] = others.predict(events[missing]) if others else 0
        return logits

    def lacking(self, texts: pa.Array) -> np.ndarray:
        """Return the sorted, distinct events in ``texts`` that are missing from this table."""
        ngrams, deep_events = _distinct_ngrams(texts)

        def iter_event_batches() -> Iterator[np.ndarray]:
            for batch in np.array_split(ngrams, len(ngrams) // _EVENTS_PER_BATCH + 1):
                fixed, _, words = compute_ngram_events(batch)
                yield from (
                    events[find_run_starts(events)] for events in (*fixed, words)
                )
            yield from np.array_split(
                deep_events, len(deep_events) // _EVENTS_PER_BATCH + 1
            )

        return _distinct(
            events[self._places(events) < 0] for events in iter_event_batches()
        )


@dataclass(frozen=True)
class CorpusCounts:
    """Materialized counts: one row of compressed ``events`` and ``times`` per non-empty page."""

    stored: DataFrame
    pages: int

    def commonest(self, limit: int) -> Predictions:
        """Return predictions for each page's most frequent events, up to ``limit`` in total."""
        page_limit = limit // self.pages

        def predict_top_events(_: int, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
            events = np.sort(
                counts.events[np.argsort(-counts.times, kind="stable")[:page_limit]]
            )
            return events, counts.predict(events)

        return self._gather(predict_top_events)

    def as_if_unseen(self, texts: pa.Array) -> Predictions:
        """Return held-out predictions for corpus ``texts`` by subtracting their own counts."""
        holdout = Counts.of(texts)
        by_page = {
            page: holdout[span]
            for page, span in iter_page_ranges(holdout.events, self.pages)
        }

        def predict_holdout(page: int, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
            page_holdout = by_page.get(page, counts[:0])
            remaining = Counts.total(
                [counts, Counts(page_holdout.events, -page_holdout.times)]
            )
            return page_holdout.events, remaining.predict(page_holdout.events)

        return self._gather(predict_holdout)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add compressed ``logits`` to rows of ``block``, ``page`` and compressed ``events``."""

        def look_up_logits(page_requests: pa.Table, page: pa.Table) -> pa.Table:
            arrays = [unpacked(deltas).cumsum() for deltas in page_requests["events"]]
            events, inverse = np.unique(_concat_arrays(arrays), return_inverse=True)
            logits = _merge_counts(page).predict(events)[inverse]
            bounds = lengths_to_offsets([*map(len, arrays)])
            responses = [
                compress_values(logits[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ]
            return page_requests.append_column("logits", _to_binary_array(responses))

        cogrouped = requests.groupBy("page").cogroup(self.stored.groupBy("page"))
        return cogrouped.applyInArrow(
            look_up_logits, "block int, page int, events binary, logits binary"
        )

    def _gather(self, predict_page) -> Predictions:
        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, page in enumerate(batch["page"].to_pylist()):
                    columns = predict_page(page, _merge_counts(batch[row : row + 1]))
                    yield pa.record_batch(
                        [column.view(np.int64) for column in columns], names
                    )

        names = ["event", "logits"]
        table = self.stored.mapInArrow(
            predict_partition, "event bigint, logits bigint"
        ).toArrow()
        return Predictions(*(table[name].to_numpy().view(np.uint64) for name in names))


def count_contexts(docs: DataFrame) -> CorpusCounts:
    """Count all (context, byte) pairs per partition, then shuffle by page to sum the counts."""
    ship_package(docs.sparkSession)
    num_pages = estimate_num_partitions(docs, _TEXT_BYTES_PER_PAGE)

    def serialize_pages(counts: Counts) -> pa.RecordBatch:
        ranges = dict(iter_page_ranges(counts.events, num_pages))
        events = _to_binary_array(
            [compress_deltas(counts.events[span]) for span in ranges.values()]
        )
        times = _to_binary_array(
            [compress_values(counts.times[span]) for span in ranges.values()]
        )
        page_ids = pa.array([*ranges], pa.int32())
        return pa.record_batch([page_ids, events, times], ["page", "events", "times"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in Counts.in_parts(batch["text"] for batch in batches):
            buffer.append(counts)
            del counts
            if sum(len(part.events) for part in buffer) > _MAX_BUFFERED_EVENTS:
                buffer = [Counts.total(buffer)]
                if len(buffer[0].events) > _MAX_BUFFERED_EVENTS * 3 // 4:
                    yield serialize_pages(buffer.pop())
        buffer = [Counts.total(buffer)]
        yield serialize_pages(buffer.pop())
        release_freed_memory()

    def sum_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counts.total([])
        for batch in batches:
            total = Counts.total([total, _merge_counts(batch)])
        yield serialize_pages(total)

    schema = "page int, events binary, times binary"
    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, schema
    )
    total_counts = partial_counts.groupBy("page").applyInArrow(sum_page_counts, schema)
    return CorpusCounts(materialize(total_counts, "context-counts"), num_pages)


def estimate_num_partitions(docs: DataFrame, target_bytes: int) -> int:
    """Return the partition count for ``target_bytes`` of text per partition.

    The result is at least ``spark.sql.shuffle.partitions``.
    """
    total = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        total // target_bytes + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def iter_page_ranges(events: np.ndarray, num_pages: int) -> Iterator[tuple[int, slice]]:
    """Return a ``(page ID, slice)`` pair for each page present in the sorted ``events``."""
    page_ids = (events >> 32) * num_pages >> 32
    starts = find_run_starts(page_ids)
    return zip(
        page_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(events)])
    )


def compress_values(values: np.ndarray) -> bytes:
    """Compress 64-bit values, grouping bytes by significance to improve the compression ratio."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.ravel(), 1)


def compress_deltas(events: np.ndarray) -> bytes:
    """Delta-encode and compress sorted events. A cumulative sum reverses the delta encoding."""
    return compress_values(np.diff(events, prepend=np.uint64(0)))


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(value.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(byte_planes, axis=1).view(np.uint64).ravel()


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated output of ``iter_ngrams``."""
    buffers = ([], [])
    key_filters = (RecentKeyFilter(), RecentKeyFilter())
    for key_arrays in iter_ngrams(texts):
        for buffer, key_filter, keys in zip(buffers, key_filters, key_arrays):
            buffer.append(key_filter.fresh(keys))
            if sum(map(len, buffer[1:])) > _SORTED_KEYS:
                buffer[:] = [_distinct(buffer)]
    return tuple(map(_distinct, buffers))


def _merge_counts(rows: pa.Table | pa.RecordBatch) -> Counts:
    pairs = zip(map(unpacked, rows["events"]), map(unpacked, rows["times"]))
    return Counts.total(
        [Counts(deltas.cumsum(), counts.view(np.int64)) for deltas, counts in pairs]
    )


def _to_binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _concat_arrays(arrays: Iterable[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])


def _distinct(arrays: Iterable[np.ndarray]) -> np.ndarray:
    values = _concat_arrays(arrays)
    values.sort()
    return values[find_run_starts(values)]


def _sum_runs(events: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per run of equal events. Avoids ``np.add.reduceat``, which is slow on short runs."""
    run_starts = find_run_starts(events)
    prefix_sums = lengths_to_offsets(counts)
    return events[run_starts], np.diff(prefix_sums[run_starts], append=prefix_sums[-1])
