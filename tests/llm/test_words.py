"""Tests the vectorised word splitter against reference regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tippool.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, Words, chunk_by_bytes

PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(st.text("aZ9 \n\x00\x1c-_É😀\xa0").map(str.encode))


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from([*PATTERNS]))
def test_word_splitting_matches_regex(texts, separators):
    words = Words.of(pa.array([b"skipped", *texts], pa.binary())[1:], separators)
    expected = [re.findall(PATTERNS[separators], text.lower()) for text in texts]
    assert words.joined().to_pylist() == [b" ".join(tokens) for tokens in expected]
    assert words.counts.tolist() == [*map(len, expected)]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_chunks_cover_each_text_once_and_respect_size_limit(texts, max_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in chunk_by_bytes(pa.array(texts, pa.binary()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len(chunk) == 1 or sum(map(len, chunk)) <= max_bytes for chunk in chunks)
