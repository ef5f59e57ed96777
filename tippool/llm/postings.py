"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document, as in a search engine. Each row is a segment that holds the
term positions for a few megabytes of text. Posting lists do not grow with the corpus, even for
frequent terms, and neither indexing nor searching requires a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from tippool.llm.corpus import document_key, text_bytes
from tippool.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    chunk_by_bytes,
    lengths_to_offsets,
    to_list_array,
    find_indices,
    chunk_by_weight,
    concat_ranges,
)
from tippool.llm.workers import ship_package
from tippool.storage.scratch import create_scratch_folder

SEGMENT_BYTES = 2**22

DOC_KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"
# Word positions run across all documents in a segment. ``positions`` concatenates the sorted
# posting lists in ``terms`` order, and ``frequencies`` gives the length of each list.
_SEGMENT_SCHEMA = (
    f"doc_keys array<{DOC_KEY_SCHEMA}>, doc_words array<int>,"
    " terms array<binary>, frequencies array<int>, positions array<int>"
)
_MATCH_SCHEMA = (
    f"doc_key {DOC_KEY_SCHEMA}, item_id string, start bigint, end bigint, exact boolean"
)
# Segment rows are large, so check the page size after every row. Parquet v2 delta-encodes lists.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_CANDIDATES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Phrases:
    """Query phrases, stored as slices of the items' ``words``, which are indices into ``terms``."""

    terms: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def windows_of(cls, item_ids: pa.Array, texts: pa.Array, size: int) -> "Phrases":
        """Build all n-grams of ``size`` words. A shorter non-empty text becomes a single phrase."""
        words = Words.of(texts, NON_ALPHANUMERIC)
        encoded = words.terms.dictionary_encode()
        lengths = np.minimum(words.counts, size)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        term_ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary, term_ids, starts, lengths[item_idx], item_idx, item_ids
        )


@dataclass(frozen=True)
class PositionalIndex:
    """An index of stored ``segments``, tokenised with ``Words.of(texts, NON_ALPHANUMERIC)``."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of every document and write the index to a new directory."""
        ship_package(docs.sparkSession)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_by_bytes(batch["text"], segment_bytes):
                    yield _build_index_segment(batch[chunk])

        texts_df = docs.select(
            document_key(docs).alias("doc_key"), text_bytes().alias("text")
        )
        texts_df.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``doc_key`` and ``n_words`` of every indexed row."""
        exploded_df = self.segments.select(inline(arrays_zip("doc_keys", "doc_words")))
        return exploded_df.selectExpr(
            "doc_keys AS doc_key", "bigint(doc_words) AS n_words"
        )

    def search(self, phrase_batches: Iterable[Phrases], slop: int = 0) -> DataFrame:
        """Return phrase matches as ``doc_key``, ``item_id`` and the word range ``[start, end)``.

        A match is the shortest span from a phrase's first word that contains the rest in order.
        It may include up to ``slop`` extra words, and is ``exact`` if it has none. Most overlapping
        or adjacent matches with the same ``item_id`` and ``exact`` flag are merged.

        Phrase batches are broadcast one at a time and released once their matches are written.
        """
        spark = self.segments.sparkSession
        ship_package(spark)
        path = create_scratch_folder(spark, "matches")
        for phrases in phrase_batches:
            self._append_matches(phrases, slop, path)
        return spark.read.schema(_MATCH_SCHEMA).parquet(path)

    def _append_matches(self, phrases: Phrases, slop: int, path: str) -> None:
        broadcast_phrases = self.segments.sparkSession.sparkContext.broadcast(phrases)

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    segment = _Segment(
                        *(column[row].values for column in batch.columns)
                    )
                    yield from segment.search(broadcast_phrases.value, slop)

        try:
            self.segments.mapInArrow(find_matches, _MATCH_SCHEMA).write.mode(
                "append"
            ).parquet(path)
        finally:
            broadcast_phrases.destroy()


def _build_index_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(docs["text"], NON_ALPHANUMERIC)
    encoded = words.terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    columns = {
        "doc_keys": docs["doc_key"],
        "doc_words": words.counts.astype(np.int32),
        "terms": encoded.dictionary,
        "frequencies": np.bincount(term_ids).astype(np.int32),
        "positions": np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
            np.int32
        ),
    }
    return pa.record_batch(
        {name: to_list_array(col, [0, len(col)]) for name, col in columns.items()}
    )


class _Segment:
    def __init__(self, doc_keys, doc_words, terms, frequencies, positions):
        self._doc_keys, self._terms = doc_keys, terms
        self._doc_bounds = lengths_to_offsets(doc_words.to_numpy())
        # Terms missing from the segment have id -1, which indexes the zero frequency appended here.
        self._frequencies = np.append(frequencies.to_numpy(), 0)
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._positions = positions.to_numpy()
        # Pack the term id into the high bits so that one binary search can find any posting.
        term_prefixes = np.repeat(np.arange(len(terms)) << 32, self._frequencies[:-1])
        self._postings = np.append(term_prefixes | self._positions, len(terms) << 32)

    def search(self, phrases: Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        term_ids = find_indices(phrases.terms, self._terms)[phrases.words]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[phrases.firsts + phrases.lengths]
            == missing_cumsum[phrases.firsts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            selected = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            terms = term_ids[phrases.firsts[selected, None] + np.arange(length)]
            candidate_counts = self._frequencies[terms].min(axis=1) * (slop + 1)
            for chunk in chunk_by_weight(candidate_counts, _CANDIDATES_PER_BATCH):
                phrase_idx, start = self._intersect(terms[chunk], slop)
                end = (
                    self._complete(terms[chunk], phrase_idx, start)
                    if slop
                    else start + length
                )
                doc_idx = np.searchsorted(self._doc_bounds, start, "right") - 1
                is_match = end <= np.minimum(
                    start + length + slop, self._doc_bounds[doc_idx + 1]
                )
                if is_match.any():
                    item_idx = phrases.items[selected[chunk]][phrase_idx]
                    columns = np.array(
                        [doc_idx, item_idx, end - start == length, start, end]
                    )
                    yield self._merged(columns[:, is_match], phrases.item_ids)

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and starts where each term is at most ``slop`` past its offset.

        Candidate starts are the rarest term's positions minus its offset in the phrase. The other
        posting lists filter them from rarest to most frequent, so common terms need few lookups.
        """
        frequency_order = np.argsort(self._frequencies[terms], axis=1, kind="stable")
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        counts = self._frequencies[rarest_terms]
        candidates = self._positions[
            concat_ranges(self._list_starts[rarest_terms], counts)
        ]
        phrase_idx = np.repeat(np.arange(len(terms)), counts * (slop + 1))
        start = (candidates[:, None] - np.arange(slop + 1)).ravel() - frequency_order[
            phrase_idx, 0
        ]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for offsets in frequency_order.T[0 if slop else 1 :]:
            offset = offsets[phrase_idx]
            gap = self._next(terms[phrase_idx, offset], start + offset) - (
                start + offset
            )
            within_slop = gap <= np.where(offset > 0, slop, 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _complete(
        self, terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return the exclusive end of the earliest in-order match of each phrase's terms."""
        end = start
        for term in terms.T:
            end = (
                np.minimum(self._next(term[phrase_idx], end), len(self._positions)) + 1
            )
        return end

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``positions``, or an out-of-range value if none."""
        prefixes = terms << 32
        return (
            self._postings[np.searchsorted(self._postings, prefixes + positions)]
            - prefixes
        )

    def _merged(self, matches: np.ndarray, item_ids: pa.Array) -> pa.RecordBatch:
        doc_idx, item_idx, exact, start, end = matches[:, np.lexsort(matches[::-1])]
        can_merge = (np.diff([doc_idx, item_idx, exact]) == 0).all(axis=0) & (
            start[1:] <= end[:-1]
        )
        group_starts = np.flatnonzero(np.append(True, ~can_merge))
        doc_offsets = self._doc_bounds[doc_idx[group_starts]]
        return pa.record_batch(
            {
                "doc_key": pc.take(self._doc_keys, doc_idx[group_starts]),
                "item_id": pc.take(item_ids, item_idx[group_starts]),
                "start": start[group_starts] - doc_offsets,
                "end": np.maximum.reduceat(end, group_starts) - doc_offsets,
                "exact": exact[group_starts] > 0,
            }
        )
