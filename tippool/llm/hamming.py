"""Hamming-distance self-join of 64-bit fingerprints using the generalized pigeonhole principle.

Split the bits into m parts and give part i a threshold t[i] of -1 or more. If the thresholds sum
to ``distance - m + 1``, two fingerprints within ``distance`` differ in at most t[i] bits of some
part i (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018). Any such thresholds find
every pair, so each fingerprint uses those that minimize its estimated candidate count. Parts with
many near neighbors are skipped, and the others are searched with a larger radius.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tippool.llm.workers import ship_package
from tippool.operators.skew.joins import broadcast_if_small
from tippool.storage.scratch import materialize

FINGERPRINT_BITS = 64

# Maximum width of a cell, a slice of a part. Candidates are estimated from per-cell histograms.
_CELL_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 4.0
_PROBES_PER_BATCH = 2**20
_KEYED_SCHEMA = "part int, key bigint, fingerprint bigint"


@dataclass(frozen=True)
class PigeonholePartitioning:
    """The bit positions of each part, with a Hamming-distance histogram for each of its cells.

    ``nearby[part][cell][d, value]`` is the fraction of fingerprints whose cell differs from
    ``value`` in exactly d bits.
    """

    distance: int
    population: int
    parts: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate costs per ``[part, threshold + 1, fingerprint]``, assuming independent cells."""
        num_radii = self.distance + 1
        costs = np.zeros((len(self.parts), num_radii + 1, len(fingerprints)))
        for part, (bits, tables) in enumerate(zip(self.parts, self.nearby)):
            probs = np.eye(num_radii, 1)
            for cell, table in zip(_split_into_cells(bits), tables):
                cell_probs = table[:, _extract(fingerprints, cell)]
                probs = np.array(
                    [
                        (probs[: d + 1] * cell_probs[d::-1]).sum(0)
                        for d in range(num_radii)
                    ]
                )
            probes = np.array([[float(comb(len(bits), d))] for d in range(num_radii)])
            costs[part, 1:] = np.cumsum(
                self.population * probs + _PROBE_COST * probes, axis=0
            )
        return costs


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, lane_size: int = 1024
) -> DataFrame:
    """Return all pairs ``a < b`` of ``fingerprint`` values within ``distance`` bits.

    The input must be deduplicated and materialized. A pair appears once for each part that matches
    it. Buckets larger than ``lane_size`` are salted into sub-buckets (lanes) of about that size,
    and their probes are replicated to every lane.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    ship_package(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    partitioning = fit_pigeonhole_partitioning(fingerprints, distance)
    broadcast = fingerprints.sparkSession.sparkContext.broadcast(partitioning)
    parts = partitioning.parts

    def generate_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprint_arrays(batches):
            for part, bits in enumerate(parts):
                yield from _generate_probe_keys(values, part, bits, 0)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprint_arrays(batches):
            thresholds = allocate_thresholds(broadcast.value.costs(values))
            for part, bits in enumerate(parts):
                for threshold in np.unique(thresholds[part][thresholds[part] >= 0]):
                    yield from _generate_probe_keys(
                        values[thresholds[part] == threshold], part, bits, threshold
                    )

    index = fingerprints.mapInArrow(generate_index_entries, _KEYED_SCHEMA)
    lane_counts = index.groupBy("part", "key").agg(
        F.ceil(F.count("*") / lane_size).alias("lanes")
    )
    hot_keys = broadcast_if_small(
        materialize(lane_counts.filter("lanes > 1"), "crowded-buckets")
    )
    salted_index = index.join(hot_keys, ["part", "key"], "left").selectExpr(
        "part",
        "key",
        "pmod(xxhash64(fingerprint), coalesce(lanes, 1)) AS lane",
        "fingerprint AS a",
    )
    probes = fingerprints.mapInArrow(generate_probes, _KEYED_SCHEMA).join(
        hot_keys, ["part", "key"], "left"
    )
    probes = probes.selectExpr(
        "part",
        "key",
        "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane",
        "fingerprint AS b",
    )
    candidates = salted_index.join(probes, ["part", "key", "lane"])
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {distance}").select(
        "a", "b"
    )


def fit_pigeonhole_partitioning(
    fingerprints: DataFrame, distance: int
) -> PigeonholePartitioning:
    """Partition the bits and build histograms from counts aggregated over all fingerprints.

    Parts are kept wide enough that unrelated fingerprints rarely collide, so a large corpus gets
    fewer and wider parts.
    """
    moments = _aggregate_counts(
        fingerprints, _count_bit_cooccurrences, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    population = max(int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS]), 1)
    num_parts = max(2, min(distance + 1, FINGERPRINT_BITS // population.bit_length()))
    parts = group_correlated_bits(
        _compute_correlations(
            moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / population
        ),
        num_parts,
    )
    cells = [cell for bits in parts for cell in _split_into_cells(bits)]
    sizes = [2 ** len(cell) for cell in cells]

    def count_cell_values(values: np.ndarray) -> np.ndarray:
        counts = (
            np.bincount(_extract(values, c), minlength=n) for c, n in zip(cells, sizes)
        )
        return np.concatenate([*counts])

    probs = _aggregate_counts(fingerprints, count_cell_values, sum(sizes)) / population
    tables = (
        _build_distance_histogram(cell_probs, distance)
        for cell_probs in np.split(probs, np.cumsum(sizes))
    )
    histograms = [[next(tables) for _ in _split_into_cells(bits)] for bits in parts]
    return PigeonholePartitioning(distance, population, parts, histograms)


def group_correlated_bits(correlations: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Build equal-width parts by greedily adding the bit most correlated with the current part.

    This concentrates the skew in a few parts, which can then be skipped when probing.
    """
    strength = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), num_parts)):
        part = [
            unassigned.pop(
                int(strength[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    int(strength[np.ix_(unassigned, part)].sum(axis=1).argmax())
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost ``[part, fingerprint]`` thresholds that find every pair.

    ``costs`` comes from ``PigeonholePartitioning.costs``. A threshold t uses t + 1 units of a
    budget of ``distance + 1``. Dynamic programming finds the cheapest allocation of each budget to
    each prefix of the parts, vectorized over all fingerprints.
    """
    num_parts, num_options, num_rows = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        totals = [
            min_costs[units::-1] + costs[part, : units + 1]
            for units in range(num_options)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])

    allocation = np.zeros((num_parts, num_rows), np.int64)
    allocation[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_rows)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors returned by ``count_fn`` over all fingerprint batches."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(count_fn, _iter_fingerprint_arrays(batches)), np.zeros(size, np.int64)
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = fingerprints.mapInArrow(count_partition, "place bigint, n bigint")
    aggregated = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size)
    totals[aggregated["place"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def _iter_fingerprint_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together, including an extra, always-set last bit."""
    bits = np.column_stack(
        [values[:, None] >> np.arange(FINGERPRINT_BITS) & 1, np.ones(len(values))]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_correlations(joint_probs: np.ndarray) -> np.ndarray:
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal() + 1e-12)
    return covariances / np.outer(std_devs, std_devs)


def _split_into_cells(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / _CELL_BITS))


def _extract(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_distance_histogram(probs: np.ndarray, distance: int) -> np.ndarray:
    table = np.vstack([probs, np.zeros((distance, len(probs)))])
    for bit in range(len(probs).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(probs)) ^ (1 << bit)]
    return table


def _generate_probe_keys(
    values: np.ndarray, part: int, bits: np.ndarray, flips: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches pairing each fingerprint with all keys within ``flips`` bits of its part key."""
    masks = _build_flip_masks(len(bits), flips)
    batch_size = max(1, _PROBES_PER_BATCH // len(masks))
    for start in range(0, len(values), batch_size):
        batch = values[start : start + batch_size]
        keys = (_extract(batch, bits)[:, None] ^ masks).ravel()
        parts = np.full(len(keys), part, np.int32)
        yield pa.record_batch(
            {"part": parts, "key": keys, "fingerprint": batch.repeat(len(masks))}
        )


@cache
def _build_flip_masks(width: int, flips: int) -> np.ndarray:
    bit_subsets = (
        bits for count in range(flips + 1) for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.int64)
