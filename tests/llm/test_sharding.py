"""Tests that the shuffle matches Fisher-Yates, preserves all rows and is deterministic per seed."""

import struct
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, spark_partition_id
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, table
from tests.support import row_multiset, configured
from tippool.llm import queries
from tippool.llm.corpus import read_corpus
from tippool.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    write_shards,
)


def sequential_shuffle(size, seed):
    items = [*range(size)]
    for step in range(size):
        hashed_seed = xxh64_intdigest(struct.pack("<i", seed), 42)
        hashed = xxh64_intdigest(struct.pack("<i", step), hashed_seed)
        swap_index = (hashed - (hashed >> 63 << 64)) % (step + 1)
        items[step], items[swap_index] = items[swap_index], items[step]
    return items


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots = row_multiset(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == {
        (shard, slot): 1 for shard in range(num_shards) for slot in range(sizes[shard])
    }
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_positions_match_sequential_shuffle(spark):
    cases = [(size, seed) for size in (1, 2, 3, 8, 33, 2000) for seed in range(5)]
    positions = fisher_yates_positions(col("size"), col("seed"))
    positions_df = spark.createDataFrame(cases, "size int, seed int").select(
        "*", positions
    )
    for size, seed, actual in positions_df.collect():
        assert actual == np.argsort(sequential_shuffle(size, seed)).tolist()


def test_write_shards_preserves_edge_case_rows(spark, odd_corpus, tmp_path):
    docs = read_corpus(spark, odd_corpus)
    written_df = write_shards(docs, f"{tmp_path}/shards", shards=5, bucket_bytes=50_000)
    assert row_multiset(written_df.drop("shard", "slot")) == row_multiset(
        docs.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(written_df, 5)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, ["equal texts"] * 1000)

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 4, seed, bucket_bytes=50_000)
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline = get_shuffled_ids(docs, seed=1)
    assert baseline == get_shuffled_ids(docs.repartition(7), seed=1)
    assert (
        np.abs(
            np.triu(
                np.corrcoef([baseline, get_shuffled_ids(docs, seed=2), range(1000)]), 1
            )
        ).max()
        < 0.12
    )


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs = table(
        spark, "documents", [(None, None)] * 600 + [(n, "") for n in range(400)]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = shuffle_into_shards(docs, 3, bucket_bytes=26_000)
        assert max(row_multiset(sharded_df, spark_partition_id()).values()) < 150
    assert_balanced_and_contiguous(sharded_df, 3)
    assert row_multiset(sharded_df, "doc_id") == row_multiset(docs, "doc_id")


def test_sharding_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        row_multiset(queries.shuffled_shards(spark, odd_corpus), "doc_id", "size")
        == sizes
    )
    assert queries.shuffled_shards(spark, empty_corpus).isEmpty()
    assert_balanced_and_contiguous(
        shuffle_into_shards(documents(spark, ["a", "b", "c"]), 8), 8
    )
