"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Spark builds a histogram of piece
lengths, and the cutting-stock solver turns it into packing patterns. The pieces of each length
are then ranked and assigned to the matching slots in those patterns.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tippool.llm.corpus import text_or_empty
from tippool.llm.cutting_stock import plan_bins
from tippool.llm.tokens import shared_encoder
from tippool.llm.words import (
    chunk_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from tippool.llm.workers import ship_package
from tippool.operators.skew.joins import MAX_BROADCAST_ROWS
from tippool.storage.scratch import materialize

CAPACITY = 2048

_BLOCK_BYTES = 2**22
_ID_BYTES = 4
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"], pa.int64()
    )
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text produces only the EOS
    token. ``tokenizer_path`` is read on the driver and its contents are broadcast to the executors.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches):
        encoder = shared_encoder(tokenizer.value)
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _BLOCK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                yield _build_pieces_batch(
                    batch["doc_id"][chunk], with_eos, np.diff(offsets) + 1, capacity
                )

    text = make_valid_utf8(text_or_empty()).cast("binary")
    texts_df = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (token_counts + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths) * _ID_BYTES),
        }
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    num_buckets: int = 256,
    lane_bits: int = 10,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are
    materialised and joined back after assignment. Lengths are rounded up into ``num_buckets``
    buckets, costing about half a bucket width of padding per piece. Each bucket is ranked by hash
    across ``2 ** lane_bits`` sub-partitions (``lane``) to avoid skew from common lengths. The
    result does not depend on ``lane_bits`` or the input partitioning.
    """
    num_buckets = min(num_buckets, capacity)
    indexed_df = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("row"), struct("*").alias("piece")
    )
    materialized_df = materialize(indexed_df, "pieces")
    bucketed_df = materialized_df.select(
        "row",
        "piece.length",
        expr(f"(piece.length * {num_buckets} + {capacity - 1}) DIV {capacity}").alias(
            "size"
        ),
        xxhash64("piece.doc_id", "piece.start", "piece.length").alias("draw"),
    ).withColumn("lane", shiftright("draw", 64 - lane_bits))

    # At most num_buckets * 2 ** lane_bits rows, regardless of corpus size.
    counts_df = materialize(bucketed_df.groupBy("size", "lane").count(), "piece-counts")
    demand = np.zeros(num_buckets + 1, np.int64)
    for size, count in counts_df.groupBy("size").sum("count").collect():
        if not 1 <= (size or 0) <= num_buckets:
            raise ValueError(f"Every piece must be from 1 to {capacity} tokens long.")
        demand[size] = count
    placements_df = pieces.sparkSession.createDataFrame(_places(plan_bins(demand)))

    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    local_rank = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("draw")) - 1
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments_df = (
        bucketed_df.withColumn("in_lane", local_rank)
        .join(
            broadcast(counts_df.select("size", "lane", rank_offset.alias("earlier"))),
            ["size", "lane"],
        )
        .withColumn("rank", expr("earlier + in_lane"))
        .join(broadcast(placements_df), "size")
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("row", "sequence_id", "offset")
    )
    if demand.sum() <= MAX_BROADCAST_ROWS:
        assignments_df = broadcast(assignments_df)
    return materialized_df.join(assignments_df, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def _places(plan: list[tuple[np.ndarray, int]]) -> pa.Table:
    """Build a table that maps piece rank ranges to sequences, with one row per pattern and size."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern, num_sequences in plan:
        for size in np.flatnonzero(pattern):
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + num_sequences * pattern[size]
            rows.append(
                (size, first_rank, next_rank[size], pattern[size], first_sequence)
            )
        first_sequence += num_sequences
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, row)) for row in rows], _PLACEMENT_SCHEMA
    )


def assemble_sequences(
    assigned_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and ``piece_lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    length = when(bit_count("n") == 1, col("n")).otherwise(capacity).cast("int")
    padded_ids = rpad(
        token_ids, length * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("n").alias("n_tokens"),
        col("pieces.length").alias("piece_lengths"),
    )
