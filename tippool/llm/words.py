"""Vectorized word tokenization of Arrow batches of UTF-8 text within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Separator sets for tokenization: ASCII whitespace, or every non-alphanumeric ASCII
# character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text i are ``terms[bounds[i]:bounds[i + 1]]``."""

    terms: pa.BinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts on runs of ``separators`` and lowercase ASCII letters."""
        data, offsets = flatten(texts)
        normalized = _normalize_bytes(data, separators)
        is_word_byte = normalized != SPACE
        is_start = is_word_byte & ~np.roll(is_word_byte, 1)
        is_start[offsets] = is_word_byte[offsets]
        word_bytes = normalized[is_word_byte]
        terms = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes)),
        )
        return cls(terms, np.searchsorted(np.flatnonzero(is_start), offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self) -> pa.BinaryArray:
        """Join each text's words with single spaces."""
        return pc.binary_join(to_list_array(self.terms, self.bounds), b" ")


def normalize_texts(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to match ``Words.joined`` without tokenizing them.

    Return a byte buffer and each text's start and stop offsets.
    """
    data, offsets = flatten(texts)
    normalized = _normalize_bytes(data, separators)
    is_word_byte = normalized != SPACE
    keep_mask = is_word_byte | np.roll(is_word_byte, 1)
    keep_mask[offsets] = is_word_byte[offsets]
    data = normalized[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    starts, stops = offsets[:-1], offsets[1:].copy()
    has_words = stops > starts
    stops[has_words] -= data[stops[has_words] - 1] == SPACE
    return data, starts, stops


def _normalize_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Replace separators with spaces, lowercase ASCII letters and append a trailing space."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(data.tobytes().translate(translation_table) + b" ", np.uint8)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``chunk_bytes`` each, to bound task memory."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each value's index in ``table``, or -1 if absent. Neither array may have duplicates.

    The hash table is built only on ``values``, which suits repeated lookups in a large table.
    """
    matches = pc.index_in(table, value_set=values).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys. The high bits of the result are the best mixed."""
    return (keys ^ (keys >> np.uint64(29))) * _GOLDEN_RATIO
