"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, isnull, struct
from xxhash import xxh64_intdigest

from tippool.llm.corpus import document_key, drop_documents, keep_documents, text_bytes
from tippool.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from tippool.llm.words import (
    WHITE_SPACE,
    Words,
    chunk_by_bytes,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from tippool.llm.workers import ship_package
from tippool.operators.skew.components import connected_components
from tippool.operators.skew.joins import skew_join
from tippool.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BLOCK_BYTES = 2**20
_SHINGLES_PER_BATCH = 2**15
_LINKS_AT_ONCE = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component
    is identified by its smallest document id, or null if all its ids are null. A text with fewer
    than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero,
    which is matched like any other.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc_key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, nulls last.

    Ties on id are broken by the text hash, and duplicate rows are reduced to one.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "doc_key", expr("doc_key = leader").alias("leads")
    ).count()
    duplicates = materialize(
        key_counts.filter("NOT leads OR count > 1"), "near-duplicates"
    )
    unique_docs = drop_documents(docs, duplicates)
    duplicated_leaders = duplicates.filter("leads")
    if duplicated_leaders.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        keep_documents(docs, duplicated_leaders).dropDuplicates(["doc_id", "text"])
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each ``doc_key`` with its ``fingerprint`` and its group's canonical key, ``leader``.

    Fingerprints are deduplicated before the search, so exact duplicates never generate pairs.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(
        document_key(docs).alias("doc_key"),
        _compute_fingerprint(shingle_words).alias("fingerprint"),
    )
    keyed = materialize(keyed, "fingerprints")
    rank = struct(isnull("doc_key.doc_id").alias("lacks_id"), "doc_key")
    distinct = materialize(
        keyed.groupBy("fingerprint").agg(F.min(rank).alias("rank")), "distinct"
    )

    labels = connected_components(
        _sparsify_edges(find_hamming_pairs(distinct, max_distance))
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    labelled = materialize(labelled, "components")
    leaders = labelled.groupBy("component").agg(
        F.min("rank")["doc_key"].alias("leader")
    )
    leader_lookup = skew_join(labelled, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return skew_join(keyed, leader_lookup, ["fingerprint"])


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce each batch of about a million edges to star graphs, preserving connected components.

    A cluster of near-duplicates has many edges per fingerprint, and those edges are colocated.
    Reducing them locally lets the connected components search run fewer, cheaper iterations.
    """
    batch_size = _LINKS_AT_ONCE

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack([batch["a"], batch["b"]]))
            if sum(map(len, buffer)) >= batch_size:
                yield _to_star_edges(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(np.concatenate(buffer))

    edges_df = materialize(edges, "links")
    return edges_df.coalesce(edges_df.count() // batch_size + 1).mapInArrow(
        reduce_to_stars, edges_df.schema
    )


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge to each node from the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.diff(pairs := parents[endpoints.reshape(-1, 2)]).any():
        np.minimum.at(parents, pairs.max(axis=1), pairs.min(axis=1))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.record_batch({"a": nodes[parents], "b": nodes})


def _compute_fingerprint(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        word_blocks = (
            Words.of(texts[block], WHITE_SPACE)
            for block in chunk_by_bytes(texts, _BLOCK_BYTES)
        )
        return pa.array(
            np.concatenate(
                [_majority_bits(words, shingle_words) for words in word_blocks]
            )
        )

    return fingerprint(text_bytes())


def _majority_bits(words: Words, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    bit_counts = np.zeros((len(shingle_counts), FINGERPRINT_BITS), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        batch_widths = widths[text_indices[batch]]
        shingles = to_list_array(
            words.terms.take(concat_ranges(shingle_starts[batch], batch_widths)),
            lengths_to_offsets(batch_widths),
        )
        joined = pc.binary_join(shingles, b" ").to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, joined, repeat(_SEED)), np.uint64, len(joined)
        )
        # Pack four 16-bit counters into each uint64; _SHINGLES_PER_BATCH prevents overflow.
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(np.uint16)
            .reshape(-1, FINGERPRINT_BITS)
        )
        batch_texts, starts = np.unique(text_indices[batch], return_index=True)
        bit_counts[batch_texts] += np.add.reduceat(bits.view(np.uint64), starts).view(
            np.uint16
        )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
