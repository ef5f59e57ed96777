"""Tests SimHash fingerprints, thresholds, pairs and groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import row_multiset, configured, create_df
from tippool.llm import queries
from tippool.llm.corpus import read_corpus
from tippool.llm.hamming import (
    allocate_thresholds,
    fit_pigeonhole_partitioning,
    find_hamming_pairs,
)
from tippool.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows, width=3, distance=2):
    fingerprints = [
        (doc_id, reference_fingerprint(text, width)) for doc_id, text in rows
    ]
    groups = {fp: {fp} for _, fp in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= distance:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    for doc_id, fp in fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        )
        yield doc_id, fp, min(member_ids, default=None)


def create_fingerprints_df(spark, fingerprints):
    signed = np.array([*fingerprints], np.uint64).view(np.int64).tolist()
    return create_df(spark, {"fingerprint": "bigint"}, zip(signed))


def test_edge_case_groups_match_brute_force(spark, odd_corpus):
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(EDGE_CASE_DOCUMENTS)
    ]
    assert row_multiset(queries.simhash_groups(spark, odd_corpus)) == Counter(expected)


@pytest.mark.parametrize("at_once", [5, 10_000])
def test_near_duplicates_are_grouped_transitively(spark, monkeypatch, at_once):
    monkeypatch.setattr("tippool.llm.simhash._LINKS_AT_ONCE", at_once)
    words = prose(1, 1500).split()
    texts = [" ".join(words[start:]) for start in range(0, 240, 4)] + [
        prose(2),
        prose(3),
    ]
    expected = [*reference_groups(enumerate(texts), width=2, distance=4)]
    assert (
        max((expected[group_id][1] ^ fp).bit_count() for _, fp, group_id in expected)
        > 4
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": at_once}):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), shingle_words=2, max_distance=4
        )
    actual = [
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups_df.collect()
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("distance", [0, 2, 7])
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(600)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    pairs = combinations(fingerprints, 2)
    expected = {frozenset((a, b)) for a, b in pairs if (a ^ b).bit_count() <= distance}
    actual = find_hamming_pairs(
        create_fingerprints_df(spark, fingerprints), distance, lane_size=8
    ).collect()
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in actual} == expected


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        cheapest = min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )
        assert tuple(thresholds + 1) == cheapest


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(0)
    correlated_bits = range(0, 64, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(3000)
    ]
    partitioning = fit_pigeonhole_partitioning(
        create_fingerprints_df(spark, fingerprints), distance=2
    )
    assert set(partitioning.parts[0]) == set(correlated_bits)
    thresholds = allocate_thresholds(
        partitioning.costs(np.array(fingerprints, np.uint64).view(np.int64))
    )
    assert {*map(tuple, thresholds.T)} <= {(-1, 0, 1), (-1, 1, 0)}


def test_deduplication_keeps_one_row_per_group(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus)
    deduplicated_df = drop_near_duplicates(docs)
    grouped = zip(EDGE_CASE_DOCUMENTS, reference_groups(EDGE_CASE_DOCUMENTS))
    assert deduplicated_df.columns == docs.columns
    expected = {row: 1 for row, (doc_id, _, group_id) in grouped if doc_id == group_id}
    assert row_multiset(deduplicated_df, "doc_id", "text") == expected


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert queries.simhash_groups(spark, empty_corpus).isEmpty()
