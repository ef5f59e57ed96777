"""Next-bit predictors for context mixing.

Three predictors look up corpus counts by context: the previous two bytes, the previous five, and
the current word prefix. The fourth is a match model: if the previous twelve bytes occurred earlier
in the same text, at any distance, it predicts the byte that followed them.

An n-gram here is a byte plus the five before it. It determines all three contexts unless the byte
is "deep", meaning preceded by five or more bytes of the same word. Texts have far fewer distinct
n-grams than bytes, so contexts are counted and looked up by n-gram, and only the word contexts of
deep bytes are handled separately.

All predictions are logits in favor of the actual next bit, in units of ``1 / LOGIT_SCALE``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

from tippool.llm.memo import DirectMappedCache
from tippool.llm.tally import find_duplicate_candidates
from tippool.llm.words import (
    SPACE,
    WHITE_SPACE,
    chunk_by_bytes,
    chunk_by_weight,
    hash_keys,
    normalize_texts,
)

END_BYTE = ord("\n")
NUM_PREDICTORS = 4
LOGIT_SCALE = 8
STEP_BYTES = 128

# Maps each event from ``Tile.events`` to the logits of its eight bits, packed into 64 bits.
Predict = Callable[[np.ndarray], np.ndarray]

_LANES = 64
_WINDOW_BITS = 14
_HISTORY_BYTES = 16
_GRAM_HISTORY = 5
_BLOCK_BYTES = 2**22
_STRIP_BYTES = 2**16
_GUESSED_BYTES = 2**15
_CACHE_BITS = 20
_NO_GRAM = 2**63
_NO_GUESS = 256
_REPEAT_LOGIT = 2 * LOGIT_SCALE
# Large odd constants for multiplicative hashing, which takes the high bits of the product.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Step:
    """The ``logits[predictor, bit, lane and byte]`` for the next ``lengths`` bytes of each lane.

    ``word_lengths`` and ``in_repeat`` describe the context preceding each ``[lane, byte]``.
    """

    logits: np.ndarray
    word_lengths: np.ndarray
    in_repeat: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Tile:
    """The same byte window of several texts, one per lane, each prefixed with its history.

    ``lengths`` is the number of bytes to predict in each lane; the rest is padding.
    ``guesses`` holds the match model's prediction for each byte and is not needed for counting.
    """

    data: np.ndarray
    lengths: np.ndarray
    guesses: np.ndarray | None = None

    @property
    def symbols(self) -> np.ndarray:
        return self.data[:, _HISTORY_BYTES:]

    @cached_property
    def live(self) -> np.ndarray:
        positions = np.arange(self.symbols.shape[1], dtype=np.int16)
        return positions < self.lengths.astype(np.int16)[:, None]

    @cached_property
    def filler(self) -> np.ndarray:
        """Flat indices of the padding bytes, where ``live`` is false."""
        return np.flatnonzero(~self.live)

    @cached_property
    def word_lengths(self) -> np.ndarray:
        """Length of the word prefix before each byte, capped at the history size."""
        end_offsets = np.arange(1, self.data.shape[1] + 1, dtype=np.int16)
        lengths = end_offsets - np.maximum.accumulate(
            end_offsets * _is_word_boundary(self.data), axis=1
        )
        return lengths[:, _HISTORY_BYTES - 1 : -1].clip(0, _HISTORY_BYTES)

    @property
    def grams(self) -> np.ndarray:
        """Each byte packed with the five before it, the latest byte most significant."""
        return self._eights(_HISTORY_BYTES - 7) >> 8 * (7 - _GRAM_HISTORY)

    def _eights(self, offset: int) -> np.ndarray:
        """View the eight bytes at ``offset`` in each byte's history as a little-endian uint64."""
        return np.ndarray(
            self.symbols.shape, "<u8", self.data, offset, (self.data.strides[0], 1)
        )

    def strips(self) -> Iterator[tuple[int, "Tile"]]:
        """Split the tile into strips that fit the CPU cache, yielding ``(offset, strip)``.

        A strip's width is a multiple of ``STEP_BYTES``. Lanes that ended earlier are omitted.
        """
        start = 0
        while num_lanes := np.count_nonzero(self.lengths > start):
            width = max(_STRIP_BYTES // (num_lanes * STEP_BYTES), 1) * STEP_BYTES
            data = self.data[:num_lanes, start : start + _HISTORY_BYTES + width].copy()
            yield start, Tile(data, np.minimum(self.lengths[:num_lanes] - start, width))
            start += width

    def events(self) -> Iterator[np.ndarray]:
        """Yield the events for each context type: a 56-bit context key packed above each byte."""
        older = self._eights(0).copy()
        recent = self._eights(8).copy()
        yield from _fixed_order_events(recent, self.symbols)
        yield _word_events(older, recent, self.word_lengths, self.symbols)

    def deep_events(self) -> tuple[np.ndarray, np.ndarray]:
        """Return flat indices and word events for bytes with a word prefix of five or more."""
        positions = np.flatnonzero((self.word_lengths >= _GRAM_HISTORY) & self.live)
        starts = positions + positions // self.symbols.shape[1] * _HISTORY_BYTES
        windows = np.ndarray(self.data.size - 7, "<u8", self.data, 0, (1,)).copy()
        older = windows.take(starts, mode="wrap")
        recent = windows[8:].take(starts, mode="wrap")
        symbols = self.data.ravel()[_HISTORY_BYTES:].take(starts, mode="wrap")
        lengths = self.word_lengths.take(positions, mode="wrap")
        return positions, _word_events(older, recent, lengths, symbols)

    @cached_property
    def repeats(self) -> np.ndarray:
        """Each byte XOR the match model's prediction, or 256 if there is no match."""
        return np.minimum(self.guesses ^ self.symbols, _NO_GUESS)

    def steps(self, predict: "Predict | ByGram") -> Iterator[Step]:
        """Yield predictions for consecutive chunks of ``STEP_BYTES`` bytes."""
        for offset, strip in self.strips():
            repeats = self.repeats[
                : len(strip.lengths), offset : offset + strip.symbols.shape[1]
            ]
            packed = strip._packed_predictions(predict, repeats)
            for start in range(0, strip.lengths[0], STEP_BYTES):
                lengths = np.minimum(
                    strip.lengths[strip.lengths > start] - start, STEP_BYTES
                )
                step_slice = np.s_[: len(lengths), start : start + STEP_BYTES]
                logits = _unpack_predictions(packed[step_slice])
                yield Step(
                    logits,
                    strip.word_lengths[step_slice],
                    repeats[step_slice] < 256,
                    lengths,
                )

    def _packed_predictions(
        self, predict: "Predict | ByGram", repeats: np.ndarray
    ) -> np.ndarray:
        """Return eight packed bit logits per ``[lane, byte, predictor]``, zeroed for padding."""
        repeat_logits = _REPEAT_LOGITS.take(
            repeats.astype(np.intp).ravel(), mode="clip"
        )
        if isinstance(predict, CachedNgramPredictor):
            packed = predict.rows_for(self)
            packed[:, -1] = repeat_logits
        else:
            packed = np.stack(
                [*(predict(events.ravel()) for events in self.events()), repeat_logits],
                axis=1,
            )
        packed[self.filler] = 0
        return packed.reshape(*self.symbols.shape, NUM_PREDICTORS)


class NgramCaches:
    """Per-model prediction caches for recently seen n-grams and deep-byte events."""

    def __init__(self, slot_bits: int = _CACHE_BITS):
        self.grams = DirectMappedCache(NUM_PREDICTORS - 1, slot_bits)
        self.deep_events = DirectMappedCache(1, slot_bits)
        # N-grams share their shorter contexts, so a small cache covers most new n-grams.
        self.short_events = DirectMappedCache(1, max(slot_bits - 3, 1))


@dataclass(frozen=True)
class CachedNgramPredictor:
    """A caching wrapper that calls ``predict`` only on a cache miss in ``memos``."""

    predict: Predict
    memos: NgramCaches

    def rows_for(self, tile: Tile) -> np.ndarray:
        """Return packed logits per ``[lane and byte, predictor]``, except for the match model."""
        ngrams = tile.grams.ravel()
        # Padding may form an n-gram from another text, which ``predict`` need not support.
        ngrams[tile.filler] = _NO_GRAM
        rows = self.memos.grams.rows_for(ngrams, self._columns)
        positions, events = tile.deep_events()
        rows[:, -2][positions] = self._recalled(self.memos.deep_events, events)
        return rows

    def _columns(self, ngrams: np.ndarray) -> list[np.ndarray]:
        (order2_events, order5_events), shallow_indices, word_events = (
            compute_ngram_events(ngrams)
        )
        logits = self._recalled(
            self.memos.short_events, np.append(order2_events, word_events)
        )
        n = len(ngrams)
        word_logits = np.zeros_like(ngrams)
        word_logits[shallow_indices] = logits[n:]
        return [logits[:n], self.predict(order5_events), word_logits]

    def _recalled(self, cache: DirectMappedCache, events: np.ndarray) -> np.ndarray:
        return cache.rows_for(events, lambda misses: [self.predict(misses)])[:, 0]


def compute_ngram_events(
    ngrams: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return fixed-order events, plus the indices and word events of the non-deep n-grams."""
    lengths = np.zeros(len(ngrams), np.int16)
    is_deep = np.ones(len(ngrams), bool)
    for i in reversed(range(_GRAM_HISTORY)):
        is_deep &= ~_is_word_boundary((ngrams >> 8 * i).astype(np.uint8))
        lengths += is_deep
    recent = ngrams << 64 - 8 * _GRAM_HISTORY
    symbols = ngrams >> 8 * _GRAM_HISTORY
    shallow_indices = np.flatnonzero(~is_deep)
    word_events = _word_events(
        np.uint64(0),
        recent[shallow_indices],
        lengths[shallow_indices],
        symbols[shallow_indices],
    )
    return [*_fixed_order_events(recent, symbols)], shallow_indices, word_events


def _fixed_order_events(
    recent: np.ndarray, symbols: np.ndarray
) -> Iterator[np.ndarray]:
    # A fixed-order context and its order both fit in the key, so keys never collide.
    for order in (2, _GRAM_HISTORY):
        yield (recent >> 64 - 8 * order | order << 40) * _MULTIPLIERS[1] << 8 | symbols


def _word_events(
    older: np.ndarray, recent: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    unused_bits = 8 * (_HISTORY_BYTES - lengths)
    # NumPy returns zero for a shift of 64 bits or more.
    word_hash = hash_keys(
        hash_keys(older >> unused_bits.astype(np.uint64)) + lengths.astype(np.uint64)
    )
    word_hash += recent >> ((unused_bits - 64) * (unused_bits > 64)).astype(np.uint64)
    return word_hash * _MULTIPLIERS[2] >> 8 << 8 | symbols


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data == END_BYTE)


def _unpack_predictions(packed: np.ndarray) -> np.ndarray:
    """Unpack predictions to shape ``[predictor, bit, lane and byte]``."""
    size = packed.size // NUM_PREDICTORS
    # Transpose four bytes at a time, then downcast to extract the low byte at each of four offsets.
    buffer = np.empty(2 * packed.size + 1, np.int32)
    buffer[:-1].reshape(-1, *packed.shape[:2])[:] = packed.view(np.int32).transpose(
        2, 0, 1
    )
    strided_view = np.ndarray(
        (2 * NUM_PREDICTORS, 4, size), "<i4", buffer, 0, (4 * size, 1, 4)
    )
    return (
        strided_view.astype(np.int8, order="C")
        .astype(np.float32)
        .reshape(NUM_PREDICTORS, 8, -1)
    )


def batch_texts_by_length(
    texts: pa.Array, guessing: bool = True, block_bytes: int = _BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, Iterator[Tile]]]:
    """Yield batches of similar-length texts as row indices (longest first) and ordered tiles.

    Each text is normalized to lowercase words separated by single spaces, followed by ``END_BYTE``.
    Later tiles omit the lanes of texts that have ended.
    """
    for block in chunk_by_bytes(texts, block_bytes):
        data, starts, stops = normalize_texts(texts[block], WHITE_SPACE)
        length_order = np.argsort(starts - stops, kind="stable")
        for batch_start in range(0, len(length_order), _LANES):
            rows = length_order[batch_start : batch_start + _LANES]
            lanes = [data[starts[row] : stops[row]] for row in rows]
            yield block.start + rows, _iter_tiles(lanes, guessing)


def _iter_tiles(texts: list[np.ndarray], guessing: bool) -> Iterator[Tile]:
    chunks = (
        chunk_by_weight([len(text) for text in texts], _GUESSED_BYTES)
        if guessing
        else []
    )
    text_predictions = [
        predicted
        for chunk in chunks
        for predicted in _predict_repeat_bytes(texts[chunk])
    ]
    window_size = 2**_WINDOW_BITS
    for start in range(0, len(texts[0]) + 1, window_size):
        lengths = [
            min(len(text) + 1 - start, window_size)
            for text in texts
            if len(text) >= start
        ]
        width = lengths[0] + -lengths[0] % STEP_BYTES
        data = np.full((len(lengths), _HISTORY_BYTES + width), END_BYTE, np.uint8)
        history_size = min(start, _HISTORY_BYTES)
        for lane, text in zip(data, texts):
            segment = text[start - history_size : start + width]
            lane[_HISTORY_BYTES - history_size :][: len(segment)] = segment
        tile_predictions = np.full((len(lengths), width), _NO_GUESS, np.int16)
        for lane, predicted, length in zip(tile_predictions, text_predictions, lengths):
            lane[:length] = predicted[start : start + length]
        yield Tile(data, np.array(lengths), tile_predictions)


def _predict_repeat_bytes(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Predict each byte, including ``END_BYTE``, from the latest 12-byte match in the same text."""
    padding = np.full(12, END_BYTE, np.uint8)
    data = np.concatenate(
        [padding, *(part for text in texts for part in (text, padding[:1], padding))]
    )
    sizes = np.array([len(text) + 1 + len(padding) for text in texts])
    candidates, keys = _find_repeat_candidates(data, sizes)
    # Sorting by context hash and index puts each context right after its previous occurrence.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    (match_indices,) = (keys[1:] ^ keys[:-1] <= index_mask).nonzero()
    positions = candidates.take((keys & index_mask).view(np.int64))
    earlier = positions[match_indices]
    later = positions[1:][match_indices]
    predictions = np.full(sizes.sum(), _NO_GUESS, np.int16)
    predictions[later] = data[12:][earlier]
    return [
        predictions[stop - size : stop - len(padding)]
        for size, stop in zip(sizes, sizes.cumsum())
    ]


def _find_repeat_candidates(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and hashes (salted per text) of contexts that may repeat within a text."""
    total_size = sizes.sum()
    keys = np.ndarray(total_size, "<u4", data, 0, (1,)) * _MULTIPLIERS[1]
    keys += np.ndarray(total_size, "<u8", data, 4, (1,))
    keys += (np.arange(len(sizes), dtype=np.uint64) * _MULTIPLIERS[2]).repeat(sizes)
    keys *= _MULTIPLIERS[0]
    candidates = find_duplicate_candidates(keys)
    return candidates, keys.take(candidates)


def iter_events(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the ``Tile.events`` for every byte of the texts, in batches."""
    for strip in _iter_strips(texts):
        yield from (events[strip.live] for events in strip.events())


def iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram of every byte and the word event of every deep byte, in batches."""
    for strip in _iter_strips(texts):
        yield strip.grams[strip.live], strip.deep_events()[1]


def _iter_strips(texts: pa.Array) -> Iterator[Tile]:
    for _, tiles in batch_texts_by_length(texts, guessing=False):
        yield from (
            strip for _, strip in chain.from_iterable(tile.strips() for tile in tiles)
        )


def _build_repeat_logits() -> np.ndarray:
    """Build packed logits indexed by ``Tile.repeats``, zeroed after the first mispredicted bit."""
    xor_prefixes = np.arange(257)[:, None] >> np.arange(7, -1, -1)
    logits = np.select(
        [xor_prefixes == 0, xor_prefixes == 1], [_REPEAT_LOGIT, -_REPEAT_LOGIT]
    )
    return logits.astype(np.int8).view(np.uint64).ravel()


_REPEAT_LOGITS = _build_repeat_logits()
