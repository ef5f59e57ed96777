"""Small hash tables spare the language model most of its sorting, and change no result."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import prose
from tippool.llm.bit_predictors import iter_events, batch_texts_by_length
from tippool.llm.context_counts import Counts, Predictions
from tippool.llm.tally import RecentKeyFilter, Tally, find_duplicate_candidates

PROSE_TEXTS = pa.array([prose(seed, 500).encode() for seed in range(30)] * 20)
# Random letters, made up so that hardly any passage comes twice.
RANDOM_TEXTS = pa.array(
    [bytes(random.Random(n).choices(range(97, 123), k=3000)) for n in range(50)]
)
NO_PREDICTIONS = Predictions(np.empty(0, np.uint64), np.empty(0, np.uint64))
KEYS = np.append(
    np.random.default_rng(0).zipf(1.3, 5000).astype(np.uint64),
    np.array([0, 2**63, 0, 2**64 - 1], np.uint64),
)


def count_sorted_values(work, texts):
    sizes, earlier = [], sys.getprofile()

    def note(_, event, called):
        if event == "c_call" and called.__name__ in ("sort", "argsort"):
            sizes.append(len(called.__self__))

    sys.setprofile(note)
    try:
        work(texts)
    finally:
        sys.setprofile(earlier)
    return sum(sizes)


def guesses_of(texts):
    found = [[] for _ in texts]
    for rows, tiles in batch_texts_by_length(texts):
        for tile in tiles:
            for row, guesses, length in zip(rows, tile.guesses, tile.lengths):
                found[row].extend(guesses[:length].tolist())
    return found


@pytest.mark.parametrize(
    ("work", "texts"),
    [
        (Counts.of, PROSE_TEXTS),
        (NO_PREDICTIONS.lacking, PROSE_TEXTS),
        (guesses_of, RANDOM_TEXTS),
    ],
    ids=["counting", "asking", "guessing"],
)
def test_most_bytes_pass_through_no_sort(work, texts):
    assert 0 < count_sorted_values(work, texts) < texts.nbytes / 3


@pytest.mark.parametrize("slot_bits", [1, 6, 18])
def test_tables_of_any_size_lose_no_key_and_no_count(slot_bits):
    tally = Tally(slot_bits)
    recent = RecentKeyFilter(slot_bits)
    fresh = []
    for keys in (KEYS[:0], *np.array_split(KEYS, 50)):
        tally.add(keys)
        fresh.extend(recent.fresh(keys))
    assert all(map(np.array_equal, tally.totals(), np.unique(KEYS, return_counts=True)))
    assert set(fresh) == set(KEYS)


@pytest.mark.parametrize("size", [0, 1, 256, len(KEYS)])
def test_the_sieve_keeps_every_repeated_hash(size):
    hashes = KEYS[:size] * np.uint64(0x9E3779B97F4A7C15)
    _, kinds, times = np.unique(hashes, return_inverse=True, return_counts=True)
    assert set(np.flatnonzero(times[kinds] > 1)) <= set(
        find_duplicate_candidates(hashes)
    )


def test_texts_that_overflow_the_tables_are_counted_and_asked_for_in_full(monkeypatch):
    monkeypatch.setattr("tippool.llm.context_counts._SORTED_KEYS", 1000)
    texts = pa.concat_arrays([RANDOM_TEXTS, PROSE_TEXTS[:20], RANDOM_TEXTS])
    events, times = np.unique(np.concatenate([*iter_events(texts)]), return_counts=True)
    parts = [*Counts.in_parts([texts[:60], texts[60:]])]
    counts = Counts.total(parts)
    assert len(parts) > 2
    assert np.array_equal(counts.events, events) and np.array_equal(counts.times, times)
    assert np.array_equal(NO_PREDICTIONS.lacking(texts), events)


def test_guesses_never_come_from_another_text():
    texts = pa.array(
        [b"", b"a", b"ab" * 30, prose(1).encode(), prose(1).encode() * 2] * 3
    )
    alone = [guesses_of(texts[row : row + 1])[0] for row in range(len(texts))]
    assert guesses_of(texts) == alone
