"""Tests that n-gram counts and predictions exactly match a byte-by-byte reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS
from tippool.llm.bit_predictors import NgramCaches, iter_events, batch_texts_by_length
from tippool.llm.context_counts import Counts, Predictions
from tippool.llm.context_mixing import _Mixers, compute_code_lengths
from tippool.llm.memo import DirectMappedCache
from tippool.llm.words import WHITE_SPACE, Words, normalize_texts

# Synthetic inputs: NUL bytes, words longer than any context, and short random byte strings.
RANDOM_BYTE_STRINGS = [
    bytes(random.Random(n).choices(b"aB \n\t\0\xff", k=n % 20)) for n in range(200)
]
TEXTS = pa.array(
    [
        *((text or "").encode() for _, text in EDGE_CASE_DOCUMENTS),
        b"\0" * 30,
        b"x" * 2**14,
        *RANDOM_BYTE_STRINGS,
    ]
)
WEIGHTS = np.random.default_rng(0).uniform(0.1, 0.5, (4, 10))


def reference_code_lengths(texts, predict):
    bits = np.zeros(len(texts))
    for row_indices, tiles in batch_texts_by_length(texts):
        mixers = _Mixers(WEIGHTS, len(row_indices))
        for tile in tiles:
            bits[row_indices[: len(tile.lengths)]] += mixers.read(tile, predict)
    return bits.tolist()


@pytest.mark.parametrize(
    "texts", [TEXTS, TEXTS[30:33], TEXTS[:0]], ids=["all", "blank", "none"]
)
def test_whitespace_normalization_matches_joined_words(texts):
    data, starts, stops = normalize_texts(texts, WHITE_SPACE)
    actual = [data[start:stop].tobytes() for start, stop in zip(starts, stops)]
    assert actual == Words.of(texts, WHITE_SPACE).joined().to_pylist()


def test_ngram_counts_and_missing_events_match_per_byte_reference():
    events, expected_counts = np.unique(
        np.concatenate([*iter_events(TEXTS)]), return_counts=True
    )
    counts = Counts.of(TEXTS)
    assert np.array_equal(counts.events, events) and np.array_equal(
        counts.times, expected_counts
    )
    assert np.array_equal(
        Predictions(events[::2], events[::2]).lacking(TEXTS), events[1::2]
    )


@pytest.mark.parametrize("slot_bits", [1, 8, 20])
def test_scores_are_independent_of_cache_size(slot_bits):
    predict = Counts.of(TEXTS).predict
    bits, _ = compute_code_lengths(TEXTS, WEIGHTS, predict, NgramCaches(slot_bits))
    assert bits.tolist() == reference_code_lengths(TEXTS, predict)


def test_block_local_predictions_can_share_caches():
    counts = Counts.of(TEXTS)
    caches = NgramCaches()
    actual = []
    for block in (TEXTS[start : start + 10] for start in range(0, len(TEXTS), 10)):
        events = Counts.of(block).events
        block_predictions = Predictions(events, counts.predict(events))
        actual.extend(
            compute_code_lengths(block, WEIGHTS, block_predictions.predict, caches)[0]
        )
    assert actual == reference_code_lengths(TEXTS, counts.predict)


def test_empty_cache_has_no_false_hits():
    keys = np.array([0, 1, 2, 2**63, 0], np.uint64)
    assert np.array_equal(
        DirectMappedCache(1, 1).rows_for(keys, lambda misses: [misses + 7])[:, 0],
        keys + 7,
    )
