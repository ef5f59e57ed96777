"""A smoothed word-level unigram model, used as a baseline for other language models."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from tippool.llm.corpus import text_bytes
from tippool.llm.words import (
    WHITE_SPACE,
    Words,
    chunk_by_bytes,
    lengths_to_offsets,
    to_list_array,
    find_indices,
)
from tippool.llm.workers import release_freed_memory, ship_package
from tippool.storage.scratch import materialize

PSEUDO_COUNT = 0.1

# End-of-text token. It cannot collide with any word.
_END_TOKEN = b"\n"
_BLOCK_BYTES = 2**22
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramModel:
    """The materialized ``counts`` (``token``, ``n``) of a corpus, and their totals."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int


def count_unigrams(docs: DataFrame) -> UnigramModel:
    """Count words split on ASCII whitespace, with A-Z lowercased, plus one end token per text."""
    ship_package(docs.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_tokens(batch["text"])
            release_freed_memory()

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_batch_tokens, "token binary, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "unigrams"
    )
    end_token_count = when(col("token") == lit(_END_TOKEN), col("n"))
    totals = counts.agg(F.sum("n"), count("*"), F.sum(end_token_count)).first()
    return UnigramModel(counts, *(total or 0 for total in totals))


def score_with_unigrams(
    docs: DataFrame, model: UnigramModel, common_words: int = 2**22
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, its log10 probability.

    The end of a text counts as a token, and all unseen words share one pseudo-count. Short words
    with a relative frequency of at least ``1 / common_words`` are broadcast, which caps the
    broadcast at ``common_words`` rows. The rest are looked up by a join, which thus has no hot key.
    """
    ship_package(docs.sparkSession)
    is_common = col("n") >= model.tokens / common_words
    common_counts = model.counts.filter(
        is_common & (length("token") <= _MAX_COMMON_WORD_LENGTH)
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts.toArrow())

    @arrow_udf("words bigint, common_log_sum double, rare array<binary>")
    def look_up(texts: pa.Array) -> pa.Array:
        word_blocks = (
            Words.of(texts[block], WHITE_SPACE)
            for block in chunk_by_bytes(texts, _BLOCK_BYTES)
        )
        results = pa.concat_arrays(
            [
                _look_up_common_words(words, broadcast_counts.value)
                for words in word_blocks
            ]
        )
        release_freed_memory()
        return results

    passthrough_cols = docs.drop("text", "n_tokens", "n_known", "base_score").columns
    lookups = docs.select(
        monotonically_increasing_id().alias("row"),
        struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("others"),
        look_up(text_bytes()).alias("found"),
    )
    materialized = materialize(
        lookups.select("row", "others", "found.*"), "word-look-ups"
    )
    rare_stats = (
        materialized.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("known"),
            expr(f"sum(log10(n + {PSEUDO_COUNT}D)) AS log_sum"),
        )
    )
    scored = materialized.withColumn("rare", size("rare")).join(
        rare_stats, "row", "left"
    )
    num_unknown = col("rare") - zeroifnull("known")
    num_tokens = col("words") + 1
    log_counts = (
        col("common_log_sum")
        + zeroifnull("log_sum")
        + num_unknown * log10(PSEUDO_COUNT)
    )
    log_total = log10(model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    return scored.select(
        "others.*",
        num_tokens.alias("n_tokens"),
        (num_tokens - num_unknown - int(model.texts == 0)).alias("n_known"),
        (log_counts + log10(model.texts + PSEUDO_COUNT) - num_tokens * log_total).alias(
            "base_score"
        ),
    )


def _count_tokens(texts: pa.Array) -> pa.RecordBatch:
    words = [
        Words.of(texts[block], WHITE_SPACE).terms
        for block in chunk_by_bytes(texts, _BLOCK_BYTES)
    ]
    counts = pc.value_counts(
        pa.chunked_array([*words, pa.repeat(_END_TOKEN, len(texts))])
    )
    return pa.record_batch(counts.flatten(), ["token", "n"])


def _look_up_common_words(words: Words, common_counts: pa.Table) -> pa.StructArray:
    encoded = words.terms.dictionary_encode()
    indices = find_indices(encoded.dictionary, common_counts["token"])
    log_counts = np.zeros(len(indices))
    log_counts[indices >= 0] = np.log10(
        common_counts["n"].to_numpy()[indices[indices >= 0]] + PSEUDO_COUNT
    )
    term_ids = encoded.indices.to_numpy()
    is_rare = (indices < 0)[term_ids]
    columns = {
        "words": words.counts,
        "common_log_sum": np.bincount(
            words.owners, log_counts[term_ids], len(words.counts)
        ).astype(float),
        "rare": to_list_array(
            words.terms.filter(is_rare), lengths_to_offsets(is_rare)[words.bounds]
        ),
    }
    return pa.StructArray.from_arrays([*columns.values()], [*columns])
