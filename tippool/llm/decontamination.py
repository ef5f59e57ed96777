"""Benchmark contamination detection using a positional index of the corpus."""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tippool.llm.corpus import drop_documents, text_bytes
from tippool.llm.postings import Phrases, PositionalIndex
from tippool.llm.words import chunk_by_weight
from tippool.llm.workers import ship_package
from tippool.operators.skew.joins import skew_join
from tippool.storage.files import Location
from tippool.storage.scratch import materialize, create_scratch_folder

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 2**23


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``index.search`` matches for word windows of ``benchmark`` (``item_id``, ``text``).

    An item shorter than a window is treated as one window, and an item with no words matches
    nothing. Item IDs are cast to strings, with nulls replaced by empty strings. Executors split the
    benchmark into blocks of ``block_bytes``, which are broadcast one at a time. Each block requires
    one scan of the index.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    return index.search(_iter_phrase_blocks(benchmark, window_words, block_bytes), slop)


def build_contamination_report(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and match coverage for each indexed row.

    ``n_hit`` counts the words covered by exact matches, ``items`` lists their item IDs sorted as
    strings, and ``contaminated`` is true if there is any exact match. ``n_near_hit`` counts the
    words covered by exact or near matches. A null or empty text has no words and is clean.
    """
    span = struct("start", "end")
    is_exact = col("exact")
    hits = matches.groupBy("doc_key").agg(
        _count_covered_words(collect_set(when(is_exact, span))).alias("n_hit"),
        _count_covered_words(collect_set(span)).alias("n_near_hit"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("items"),
    )
    return skew_join(index.documents(), hits, ["doc_key"], "left").select(
        "doc_key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        (zeroifnull("n_hit") > 0).alias("contaminated"),
        zeroifnull("n_near_hit").alias("n_near_hit"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the columns unchanged."""
    scratch_dir = create_scratch_folder(docs.sparkSession, "index")
    index = PositionalIndex.build(docs, f"{scratch_dir}/segments")
    clean_docs = drop_documents(
        docs, find_benchmark_matches(index, benchmark, window_words, slop)
    )
    # The matching keys are already materialized, so delete the index, which is nearly corpus-sized.
    Location(docs.sparkSession, scratch_dir).remove()
    return clean_docs


def _iter_phrase_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[Phrases]:
    """Yield the distinct items' windows in blocks, materialized and then collected one at a time.

    Each block requires a scan of the index, so the block count depends only on the items' size in
    bytes, not on the number of input partitions.
    """
    ship_package(benchmark.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches([*batches])
        for block in chunk_by_weight(shard["bytes"].to_numpy(), block_bytes):
            phrases = Phrases.windows_of(
                shard["item_id"][block], shard["text"][block], window_words
            )
            yield pa.record_batch({"phrases": [pickle.dumps(phrases)]})

    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    items = items.withColumn("bytes", octet_length("item_id") + octet_length("text"))
    # Target 80% of the block size per shard so that it rarely overflows into a second block.
    num_shards = (items.agg(F.sum("bytes")).first()[0] or 0) * 5 // (
        4 * block_bytes
    ) + 1
    sharded = items.withColumn("share", pmod(xxhash64("item_id", "text"), num_shards))
    blocks = sharded.groupBy("share").applyInArrow(build_blocks, "phrases binary")
    stored = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "phrases"
    )
    for (block_id,) in stored.select("block").collect():
        (row,) = stored.filter(col("block") == block_id).collect()
        yield pickle.loads(row.phrases)


def _count_covered_words(spans: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("bigint").alias("n"), max_end.cast("bigint").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        return make_state(
            acc["n"] + max_end - greatest(acc["reached"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)["n"]
