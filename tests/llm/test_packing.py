"""Tests for tokenizer parity, bin-packing patterns against brute force, and sequence assembly."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import row_multiset
from tippool.llm import queries, tokens
from tippool.llm.cutting_stock import (
    solve_unbounded_knapsack,
    plan_bins,
    solve_relaxation,
)
from tippool.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)

FRAGMENTS = [*" \n\t.,!'sa1é😀\xa0\x85 　\x1c", "  ", "the", "'ll", "<|endoftext|>"]


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_chunked_encoding_matches_full_text_encoding(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokens.Encoder(tokenizer.to_str())

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    )
    assert_matches_tokenizer(
        tokens.Encoder(tokenizer.to_str()), tokenizer, [prose(1), ""]
    )


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_optimal_pattern(seed):
    sizes = np.arange(9)
    prices = np.random.default_rng(seed).uniform(-0.5, 1, 9) * sizes
    patterns = np.array([*product([0], *(range(8 // size + 1) for size in sizes[1:]))])
    best = solve_unbounded_knapsack(prices)
    assert best @ sizes <= 8
    assert best @ prices == pytest.approx(
        (patterns[patterns @ sizes <= 8] @ prices).max()
    )


def test_column_generation_solves_first_fit_decreasing_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert solve_relaxation(demand, gap=0)[1].sum() == pytest.approx(9000)
    assert sum(bins for _, bins in plan_bins(demand)) == 9000


@pytest.mark.parametrize("most", [2, 50, 10**10])
def test_plan_meets_demand_exactly_with_near_optimal_bin_count(most):
    demand = np.append(0, np.random.default_rng(most).integers(most, size=64))
    plan = plan_bins(demand)
    assert sum(pattern * bins for pattern, bins in plan).tolist() == demand.tolist()
    assert all(pattern @ np.arange(65) <= 64 for pattern, _ in plan)
    assert (
        sum(bins for _, bins in plan)
        <= 1.002 * solve_relaxation(demand, gap=0)[1].sum() + 2
    )


def test_edge_case_tokens_are_packed_exactly_once(spark, odd_corpus, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[doc_id, start, len(piece), crc32(piece), len(ids)] += 1
    pieces = queries.packed_pieces(spark, odd_corpus).collect()
    sequences = defaultdict(list)
    assert Counter(piece[:5] for piece in pieces) == expected

    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == [*range(len(sequences))]
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= sum(piece.length for piece in pieces) / 2048 + 2


def test_sequences_contain_assigned_pieces_with_low_padding(spark, tokenizer_file):
    docs = documents(
        spark, [prose(seed, seed % 50) for seed in range(300)] + ["same length"] * 200
    )
    packed_df, repacked_df = (
        assign_pieces_to_sequences(
            tokenize_and_split(df, tokenizer_file, 1, capacity=100), 100, lane_bits=bits
        )
        for df, bits in ((docs, 2), (docs.repartition(3), 6))
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 100).collect()
    }
    assert row_multiset(packed_df) == row_multiset(repacked_df)
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )
    assert sum(sequence.n_tokens for sequence in sequences.values()) > 0.98 * 100 * len(
        sequences
    )


def test_empty_corpus_returns_no_pieces(spark, empty_corpus, tokenizer_file):
    assert queries.packed_pieces(spark, empty_corpus).isEmpty()
