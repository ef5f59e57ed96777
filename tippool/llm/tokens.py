"""Encode Arrow batches of texts as token ids using a ``tokenizers`` file.

Byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries. Texts
are therefore split where that regex is guaranteed to split, and only chunks missing from this
worker's cache are tokenized. The ids are identical to those from encoding the whole text, at a
fraction of the cost. Other tokenizer types fall back to encoding whole texts.
"""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tippool.llm.words import (
    SPACE,
    lengths_to_offsets,
    flatten,
    to_list_array,
    find_indices,
    to_binary_array,
)

_REMEMBERED_BYTES = 2**26
_CHUNKS_PER_CALL = 512
# UTF-8 lead bytes of all whitespace characters. These also match some other characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_TERMINATORS = b"\n!,.:;?"


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> "Encoder":
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return Encoder(tokenizer_json)


class Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self._cuts_safely = _cuts_safely(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts without special tokens, returning flat ids and per-text offsets."""
        if not self._cuts_safely:
            strings = texts.cast(pa.string()).to_pylist()
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            return np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(
                [*map(len, ids)]
            )
        data, offsets = flatten(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        token_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(chunk_offsets, offsets)],
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        indices = find_indices(chunks, self._chunks)
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(uncached))
        self._chunks, self._ids = (
            pa.concat_arrays([self._chunks, uncached]),
            pa.concat_arrays([self._ids, self._tokenize(uncached)]),
        )
        return self._ids.take(indices)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks in batches, recovering chunk boundaries from cumulative byte lengths."""
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL].cast(pa.string()).to_pylist()
            )
            ids += self._tokenizer.encode_batch_fast(
                [batch], True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten(chunks)[1]
            ),
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark byte offsets where the regex always splits: at a word's leading space or at its end."""

    def is_in(values: bytes) -> np.ndarray:
        table = bytes(code in values for code in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    splits = np.zeros(len(data) + 1, bool)
    splits[:-2] = (data[:-1] == SPACE) & ~is_in(_WHITESPACE_LEAD_BYTES)[1:]
    splits[1:-1] |= is_letter[:-1] & is_in(_WORD_TERMINATORS)[1:]
    return splits


def _cuts_safely(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE with no added tokens that splitting could affect."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and set(token.content.encode()).isdisjoint(b" " + _WORD_TERMINATORS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
