"""Text scoring with online logistic context mixing (Mahoney, "Adaptive Weighing of Context Models
for Lossless Data Compression", 2005).

For each bit, the mixer computes a weighted sum of several predictors' logits. A gate selects the
weight set based on the position within the current word and whether the text is in a repeated
sequence. An adaptive probability map then calibrates the result against observed accuracy.

The weights and the map are updated online after every ``STEP_BYTES`` bytes. Each text starts from
the trained model, and each bit is predicted before it is observed. A score is therefore a true code
length, independent of the other texts being scored.
"""

from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tippool.llm.bit_predictors import (
    LOGIT_SCALE,
    NUM_PREDICTORS,
    STEP_BYTES,
    CachedNgramPredictor,
    NgramCaches,
    Predict,
    Tile,
    batch_texts_by_length,
)
from tippool.llm.context_counts import (
    CorpusCounts,
    Predictions,
    count_contexts,
    compress_deltas,
    iter_page_ranges,
    estimate_num_partitions,
)
from tippool.llm.corpus import text_bytes
from tippool.llm.workers import release_freed_memory, ship_package

_NUM_GATES = 10
# Typed bounds avoid a NumPy type conversion in every step.
_WORD_GATES = (np.int16(0), np.int16(_NUM_GATES - 2))
_REPEAT_GATE = np.int16(_NUM_GATES - 1)
_LEARNING_RATE = 0.001
_MAX_STEP_SIZE = 0.1

# Mixed logits are quantized to levels so that probabilities can be read from a lookup table.
_LEVELS_PER_UNIT, _TOP_LEVEL = 4, 48
_LEVELS = np.arange(-_TOP_LEVEL, _TOP_LEVEL + 1)
_PROBABILITIES = 1 / (1 + np.exp(-_LEVELS / _LEVELS_PER_UNIT))
# The probability map uses the mixer's output as a prior, weighted as this many observed bits.
_MAP_PRIOR_BITS = 512

_BLOCK_BYTES = 7 * 2**20
# Batching a whole block by length at once minimizes the number of idle lanes.
_GROUPED_BYTES = 2 * _BLOCK_BYTES
_WARM_UP_PASSES = 3


@dataclass(frozen=True)
class ContextModel:
    """Materialized corpus counts and initial mixer weights of shape ``[predictor, gate]``."""

    counts: CorpusCounts
    weights: np.ndarray


def train_context_model(docs: DataFrame, warm_up_texts: int = 256) -> ContextModel:
    """Count every context in the corpus under its own key and fit the initial mixer weights.

    Only the initial weights use a sample: ``warm_up_texts`` distinct texts of any length. Their
    counts are held out during fitting so that the mixer treats them as unseen data. For an empty
    corpus, the corpus predictors assign even odds to every bit.
    """
    counts = count_contexts(docs)
    sample = _sample_distinct_texts(docs, warm_up_texts)
    return ContextModel(
        counts, _fit_initial_weights(sample, counts.as_if_unseen(sample).predict)
    )


def score_with_context_model(
    docs: DataFrame, model: ContextModel, max_broadcast_events: int = 3 * 2**20
) -> DataFrame:
    """Add ``score``, the log10 probability of each text, and its ``bits_per_byte``.

    Texts are normalized by lowercasing A to Z, joining words with single spaces and appending an
    end marker that counts as one byte. A null or empty text consists of the end marker only.

    Predictions for up to ``max_broadcast_events`` frequent (context, byte) pairs are broadcast.
    Documents are shuffled into blocks, and each block fetches its remaining predictions by joining
    with the stored counts. ``max_broadcast_events`` therefore affects performance but not scores.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        model.counts.commonest(max_broadcast_events)
    )
    weights = model.weights
    num_pages = model.counts.pages

    def build_requests(block: pa.Table) -> pa.Table:
        release_freed_memory()
        missing = broadcast.value.lacking(_extract_texts(block))
        block_id = block["block"][0].as_py()
        rows = [
            (block_id, page, compress_deltas(missing[span]))
            for page, span in iter_page_ranges(missing, num_pages)
        ]
        row_type = pa.struct(
            {"block": pa.int32(), "page": pa.int32(), "events": pa.binary()}
        )
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        release_freed_memory()
        predict = partial(
            broadcast.value.predict, others=Predictions.answered(responses)
        )
        bits, sizes = compute_code_lengths(
            _extract_texts(block), weights, predict, broadcast.value.memos
        )
        return pa.table({"doc": block["doc"], "bits": bits, "size": sizes})

    doc_hash = xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns))
    blocks = docs.select(
        pmod(doc_hash, estimate_num_partitions(docs, _BLOCK_BYTES))
        .cast("int")
        .alias("block"),
        struct("*").alias("doc"),
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "block int, page int, events binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(
        model.counts.answer(requests).groupBy("block")
    )
    schema = (
        StructType([blocks.schema["doc"]]).add("bits", "double").add("size", "long")
    )
    columns = {name: col("doc")[name] for name in docs.columns}
    columns |= {
        "score": -log10(2) * col("bits"),
        "bits_per_byte": col("bits") / col("size"),
    }
    scored = cogrouped.applyInArrow(score_block, schema)
    return scored.select(*(column.alias(name) for name, column in columns.items()))


def compute_code_lengths(
    texts: pa.Array,
    weights: np.ndarray,
    predict: Predict,
    caches: NgramCaches | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits and the number of bytes encoded."""
    bits = np.zeros(len(texts))
    sizes = np.zeros(len(texts), np.int64)
    predictor = CachedNgramPredictor(predict, caches or NgramCaches())
    for rows, tiles in batch_texts_by_length(texts, block_bytes=_GROUPED_BYTES):
        mixers = _Mixers(weights, len(rows))
        for tile in tiles:
            active_rows = rows[: len(tile.lengths)]
            bits[active_rows] += mixers.read(tile, predictor)
            sizes[active_rows] += tile.lengths
    return bits, sizes


def _extract_texts(block: pa.Table) -> pa.Array:
    return (
        pc.struct_field(block["doc"], "text")
        .cast(pa.binary())
        .fill_null(b"")
        .combine_chunks()
    )


class _Mixers:
    """Mixer weights and probability maps for a vectorized batch of texts, one lane per text."""

    def __init__(self, weights: np.ndarray, num_lanes: int):
        # Gate and level indices are flattened across lanes.
        lane = np.arange(num_lanes)[:, None]
        self._first_gates = (lane * _NUM_GATES).repeat(STEP_BYTES)
        self._zero_levels = (
            (lane * len(_LEVELS) + _TOP_LEVEL).repeat(STEP_BYTES).astype(np.float32)
        )
        self._weights = np.tile(weights.astype(np.float32), num_lanes)
        self._errors = np.tile(1 - _PROBABILITIES, num_lanes).astype(np.float32)
        # Observed bit counts per level. A bit at level -n is a misprediction at level n.
        self._seen = np.zeros((num_lanes, len(_LEVELS)))

    def mean_weights(self) -> np.ndarray:
        return self._weights.reshape(NUM_PREDICTORS, -1, _NUM_GATES).mean(axis=1)

    def read(self, tile: Tile, predict: Predict | CachedNgramPredictor) -> np.ndarray:
        """Score a tile, updating the model after each step. Return the code length per lane."""
        bits = np.zeros(len(tile.lengths))
        for step in tile.steps(predict):
            num_lanes = len(step.lengths)
            gates = np.maximum(
                step.word_lengths.clip(*_WORD_GATES), step.in_repeat * _REPEAT_GATE
            )
            gates = gates.ravel().astype(np.intp)
            gates += self._first_gates[: len(gates)]
            levels = self._mix(step.logits, gates)
            bits[:num_lanes] += self._refine(levels, step.lengths)
        return bits

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Mix ``[predictor, bit, byte]`` inputs into quantized levels and take a gradient step."""
        scaled = self._weights * (_LEVELS_PER_UNIT / LOGIT_SCALE)
        mixed = np.einsum("pbn,pn->bn", inputs, scaled.take(gates, axis=1, mode="wrap"))
        np.rint(mixed.clip(-_TOP_LEVEL, _TOP_LEVEL, out=mixed), out=mixed)
        mixed += self._zero_levels[: len(gates)]
        levels = mixed.astype(np.intp)
        byte_grads = np.einsum(
            "pbn,bn->pn", inputs, self._errors.take(levels, mode="wrap")
        )
        grads = np.zeros_like(self._weights)
        for grad, byte_grad in zip(grads, byte_grads):
            np.add.at(grad, gates, byte_grad)
        self._weights += (grads * _LEARNING_RATE / LOGIT_SCALE).clip(
            -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )
        return levels

    def _refine(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each lane's code length under its probability map, then update the map."""
        seen = self._seen[: len(lengths)]
        step_counts = np.bincount(levels.ravel(), minlength=seen.size).reshape(
            seen.shape
        )
        # Exclude padding, which has no predictions and so is always counted at even odds.
        step_counts[:, _TOP_LEVEL] -= 8 * (STEP_BYTES - lengths)
        correct_counts = seen + _MAP_PRIOR_BITS * _PROBABILITIES
        calibrated = correct_counts / (correct_counts + correct_counts[:, ::-1])
        seen += step_counts
        return (step_counts * np.log(calibrated)).sum(axis=1) / -log(2)


def _sample_distinct_texts(docs: DataFrame, size: int) -> pa.Array:
    """Sample texts by lowest hash. Select the hashes first so only sampled texts are shuffled."""
    texts = docs.select(
        xxhash64(text_bytes()).alias("draw"), text_bytes().alias("text")
    )
    lowest_hashes = [
        row.draw for row in texts.select("draw").distinct().orderBy("draw").head(size)
    ]
    sampled_rows = texts.filter(col("draw").isin(lowest_hashes)).distinct().collect()
    return pa.array([bytes(row.text) for row in sorted(sampled_rows)], pa.binary())


def _fit_initial_weights(sample: pa.Array, predict: Predict) -> np.ndarray:
    weights = np.full((NUM_PREDICTORS, _NUM_GATES), 0.3, np.float32)
    for _ in range(_WARM_UP_PASSES):
        for rows, tiles in batch_texts_by_length(sample):
            mixers = _Mixers(weights, len(rows))
            for tile in tiles:
                mixers.read(tile, predict)
            weights = mixers.mean_weights()
    return weights
