"""Broadcast, skew-aware and Bloom filter joins against per-group lookup data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    This triggers a count, so the input should be materialized or cheap to compute.
    """
    return broadcast(df) if df.count() <= max_rows else df


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated by the join keys does not, so a large venue's whole day would go to one task.
    Adding the key hash to the join keys forces a separate shuffle on that side. No join hint is
    used, so Spark can still broadcast ``lookup`` if it is small enough.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("key_hash", key_hash)
    right = lookup.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def bloom_semi_join(
    df: DataFrame, lookup: DataFrame, key: str, words: int = 2**22
) -> DataFrame:
    """Run a selective semi-join on wide rows, shuffling only the candidate matches.

    Each lookup key sets four bits in a Bloom filter of at most ``words`` 64-bit words. The filter
    is broadcast to drop most non-matching rows map-side; an exact join removes false positives.
    """
    bloom_filter, word_index, mask_sql = _build_bloom_filter(lookup, key, words)
    # Derive the join key from the filter so the optimiser cannot move the exact join ahead of it.
    candidate_key = expr(f"if((~bloom_bits & ({mask_sql})) = 0, {key}, NULL)")
    return (
        df.join(broadcast(bloom_filter), word_index == col("bloom_word"))
        .withColumn("likely_key", candidate_key)
        .filter("likely_key IS NOT NULL")
        .join(lookup.select(col(key).alias("likely_key")), "likely_key", "semi")
        .select(*df.columns)
    )


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows that may match ``lookup``, without shuffling ``df``.

    The result can contain false positives, so an exact join must still follow.
    """
    return (
        _with_bloom_match(df, lookup, keys, words).filter("is_likely").drop("is_likely")
    )


def bloom_anti_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Anti-join wide, materialized rows, reading them twice but shuffling only candidate matches.

    Rows ruled out by a Bloom filter of the lookup keys skip the shuffle. The rest go through an
    exact join, so a saturated filter affects performance but not correctness.
    """
    non_matches = (
        _with_bloom_match(df, lookup, keys, words)
        .filter("NOT is_likely")
        .drop("is_likely")
    )
    candidates = bloom_prefilter(df, lookup, keys, words)
    return non_matches.unionByName(
        skew_join(candidates, lookup.select(*keys), keys, "anti")
    )


def _with_bloom_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], words: int
) -> DataFrame:
    """Add a non-null ``is_likely`` flag that is true for every row whose keys are in ``lookup``."""
    hashed, lookup = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (df, lookup)
    )
    bloom_filter, word_index, mask_sql = _build_bloom_filter(lookup, "key_hash", words)
    joined = hashed.join(
        broadcast(bloom_filter), word_index == col("bloom_word"), "left"
    )
    is_likely = expr(f"(~coalesce(bloom_bits, 0) & ({mask_sql})) = 0 AS is_likely")
    return joined.select(*df.columns, is_likely)


def _build_bloom_filter(
    lookup: DataFrame, key: str, words: int
) -> tuple[DataFrame, Column, str]:
    """Return a Bloom filter, plus the word index column and bit mask SQL used to probe it.

    The filter has one ``(bloom_word, bloom_bits)`` row per non-zero word.
    """
    word_index = pmod(F.hash(key), lit(words))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}) >> {6 * n} & 63))" for n in range(4)
    )
    bloom_filter = lookup.groupBy(word_index.alias("bloom_word")).agg(
        expr(f"bit_or({mask_sql}) AS bloom_bits")
    )
    return bloom_filter, word_index, mask_sql
