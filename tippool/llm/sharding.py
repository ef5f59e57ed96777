"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in expressions.

The first pass partitions the records into memory-sized buckets by a seeded hash. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a random permutation of the
corpus, which is split into shards of equal row counts. Every record crosses the network once.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    flatten,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tippool.llm.corpus import let, text_or_empty
from tippool.operators.skew.joins import broadcast_if_small
from tippool.operators.skew.numbering import number_rows
from tippool.storage.scratch import materialize

BUCKET_BYTES = 32 * 2**20

# Memory overhead per record in bytes, excluding its text.
_RECORD_OVERHEAD = 256
# Duplicates of a record are salted if they would fill more than this fraction of a bucket.
_SKEW_THRESHOLD = 0.125


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` partition of Parquet files, with rows sorted by ``slot``.
    """
    sharded = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. The order depends on the ids, the texts and the
    arguments, never on the input partitioning. Each duplicate row gets its own slot; rows that
    differ only in other columns are ordered arbitrarily.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records, key_stats = _assign_shuffle_keys(docs, seed, bucket_bytes)
    num_rows, total_bytes = (
        n or 1 for n in key_stats.agg(F.sum("copies"), F.sum("bytes")).first()
    )
    num_buckets = ceil(total_bytes / bucket_bytes)
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")

    # This unpartitioned window only sees one small row per bucket, i.e. per second-pass task.
    sizes = key_stats.groupBy(bucket).agg(F.sum("copies").alias("size"))
    offsets = sizes.withColumn(
        "start", F.sum("size").over(Window.orderBy("bucket")) - col("size")
    )
    positions = fisher_yates_positions(
        col("size").cast("int"), xxhash64(lit(seed), "bucket")
    )
    permutations = offsets.repartitionById(num_buckets, "bucket").withColumn(
        "places", positions
    )

    bucket_window = Window.partitionBy("bucket").orderBy(
        "draw", "record.doc_id", "record.text"
    )
    bucketed = records.select("*", bucket).repartitionById(num_buckets, "bucket")
    numbered = bucketed.withColumn("arrival", row_number().over(bucket_window))
    sharded = (
        numbered.join(permutations.hint("shuffle_hash"), "bucket")
        .selectExpr("record", "start + element_at(places, arrival) AS position")
        .withColumn("shard", expr(f"int(position * {shards} DIV {num_rows})"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {num_rows}L + {shards - 1}) DIV {shards}"),
        )
    )
    return sharded.select("record.*", "shard", "slot")


def fisher_yates_positions(size: Column, seed: Column) -> Column:
    """Return the final position of each of ``size`` items after a Fisher-Yates shuffle.

    Step i swaps position i with position ``xxhash64(seed, i) mod (i + 1)``. Spark arrays are
    immutable, so applying the swaps sequentially would copy the array at every step. Instead, note
    that an item stays at its position until a later step j selects it, and then moves to position
    j. Sorting the placements by position exposes these moves, and pointer doubling resolves each
    chain of moves. The result matches the sequential shuffle exactly, in O(n log n).
    """

    def make_placement(position: Column, step: Column, displaced: bool) -> Column:
        fields = (
            position.alias("place"),
            step.alias("step"),
            lit(displaced).alias("displaced"),
        )
        return struct(*fields)

    def make_swap(step: Column) -> Column:
        target = pmod(xxhash64(seed, step), step + 1).cast("int")
        return array(
            make_placement(target, step, False), make_placement(step, step, True)
        )

    def with_moves(placements: Column) -> Column:
        def with_move(entry: Column, index: Column) -> Column:
            next_entry = get(placements, index + 1)
            return entry.withField(
                "move", when(next_entry["place"] == entry["place"], next_entry["step"])
            )

        return transform(placements, with_move)

    def resolve_positions(placements: Column) -> Column:
        displaced = F.filter(placements, lambda entry: entry["displaced"])
        chain_ends = aggregate(
            sequence(lit(0), log2(size).cast("int")),
            transform(displaced, lambda entry: coalesce(entry["move"], entry["place"])),
            lambda pointers, _: transform(
                pointers, lambda position: pointers[position]
            ),
        )
        items = transform(
            F.filter(placements, lambda entry: ~entry["displaced"]),
            lambda entry: struct(
                *(entry[name].alias(name) for name in ("step", "place", "move"))
            ),
        )
        return let(
            chain_ends,
            lambda ends: transform(
                sort_array(items),
                lambda item: coalesce(ends[item["move"]], item["place"]),
            ),
        )

    swaps = transform(sequence(lit(0), size - 1), make_swap)
    return let(let(sort_array(flatten(swaps)), with_moves), resolve_positions)


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``record`` with its seeded key ``draw``, and ``copies`` and ``bytes`` per key."""
    records = docs.drop("shard", "slot").select(
        struct("*").alias("record"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        (octet_length(text_or_empty()).cast("bigint") + _RECORD_OVERHEAD).alias(
            "bytes"
        ),
    )
    totals = count("*").alias("copies"), F.sum("bytes").alias("bytes")
    key_stats = materialize(records.groupBy("draw").agg(*totals), "draws")
    is_hot_key = (col("copies") > 1) & (col("bytes") > _SKEW_THRESHOLD * bucket_bytes)
    if key_stats.filter(is_hot_key).isEmpty():
        return records, key_stats

    hot_keys = broadcast_if_small(key_stats.filter(is_hot_key).select("draw"))
    duplicates = number_rows(
        records.join(hot_keys, "draw", "left_semi"), ["draw"], "copy"
    )
    salted = duplicates.withColumn("draw", xxhash64("draw", "copy")).drop("copy")
    return (
        records.join(hot_keys, "draw", "left_anti").unionByName(salted),
        key_stats.filter(~is_hot_key).unionByName(
            salted.selectExpr("draw", "1L AS copies", "bytes")
        ),
    )
