"""SimHash fingerprints and search planning using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within Hamming distance d are then within the threshold in at least one partition. The
thresholds are otherwise unconstrained, so each fingerprint can skip (-1) a partition with many
candidates and use a larger search radius in one with few.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

N_BITS, SEED = 64, 42
SHINGLE_BATCH_SIZE = 2**16
HISTOGRAM_BITS = 18
MAX_BALL_SIZE = 1024
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each UTF-8 text. A bit is set if it is set in over half of the shingle hashes."""
    majority_bits = np.zeros((len(texts), N_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        if not words:
            continue
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
            np.uint64,
            n_shingles,
        )
        chunks = (
            hashes[start : start + SHINGLE_BATCH_SIZE]
            for start in range(0, n_shingles, SHINGLE_BATCH_SIZE)
        )
        majority_bits[row] = (
            2 * sum(unpack_bits(chunk).sum(axis=0, dtype=np.uint32) for chunk in chunks)
            > n_shingles
        )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, N_BITS)


def hamming_ball(mask: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` of the bits in `mask`, fewest flips first."""
    bits = [1 << bit for bit in range(N_BITS) if mask >> bit & 1]
    return np.array(
        [
            sum(subset)
            for n in range(radius + 1)
            for subset in itertools.combinations(bits, n)
        ],
        np.uint64,
    )


def hamming_ball_size(width: int, radius: int) -> int:
    """Return the size of the `hamming_ball` for a mask with `width` set bits."""
    return sum(math.comb(width, n) for n in range(radius + 1))


def choose_partition_count(
    n_fingerprints: int, max_distance: int, probe_cost: float
) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints.

    Fewer partitions require more probes but yield fewer candidates per probe.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        threshold_sum = max_distance - n_partitions + 1
        probes = [
            hamming_ball_size(width, (threshold_sum + i) // n_partitions)
            for i in range(n_partitions)
        ]
        return (
            sum(probes) * (probe_cost + n_fingerprints / 2**width)
            if max(probes) <= MAX_BALL_SIZE // 2
            else math.inf
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[int]:
    """Greedily group the most correlated bits into partition masks of near-equal width.

    `cooccurrence` counts how often two bits are both set. Grouping correlated bits confines the
    skew to a few partitions, which threshold allocation can then avoid.
    """
    rates = np.diag(cooccurrence) / max(n_fingerprints, 1)
    stddev = np.sqrt(rates * (1 - rates)) + 1e-9
    correlation = np.abs(
        cooccurrence / max(n_fingerprints, 1) - np.outer(rates, rates)
    ) / np.outer(stddev, stddev)
    unused, masks = list(range(N_BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        members: list[int] = []
        for _ in range(len(unused) // n_remaining):
            members.append(
                unused.pop(
                    int(
                        correlation[np.ix_(unused, members or unused)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        masks.append(sum(1 << bit for bit in members))
    return masks


def cells(projections: np.ndarray) -> np.ndarray:
    """Hash each fingerprint, already masked to a partition, to its histogram bucket."""
    return (
        (projections ^ (projections >> np.uint64(29))) * GOLDEN_RATIO_64
        >> np.uint64(N_BITS - HISTOGRAM_BITS)
    ).view(np.int64)


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find the lowest-cost thresholds for each fingerprint by dynamic programming over the partitions.

    `costs[i, t + 1]` holds each fingerprint's cost for threshold t in partition i. Threshold t uses
    t + 1 of a budget of d + 1, which must be fully allocated. The result has one row per partition.
    """
    n_partitions, n_options, n_rows = costs.shape
    min_costs = np.full((max_distance + 2, n_rows), np.inf)
    min_costs[0] = 0
    choices = np.zeros((n_partitions, *min_costs.shape), np.int64)
    for partition in range(n_partitions):
        for budget in range(max_distance + 1, -1, -1):
            allocations = np.arange(min(budget + 1, n_options))
            option_costs = (
                min_costs[budget - allocations] + costs[partition, allocations]
            )
            min_costs[budget], choices[partition, budget] = option_costs.min(
                axis=0
            ), option_costs.argmin(axis=0)
    remaining_budget = np.full(n_rows, max_distance + 1)
    thresholds = np.zeros((n_partitions, n_rows), np.int64)
    for partition in reversed(range(n_partitions)):
        thresholds[partition] = (
            choices[partition, remaining_budget, np.arange(n_rows)] - 1
        )
        remaining_budget -= thresholds[partition] + 1
    return thresholds


class ProbePlanner(NamedTuple):
    """Partition masks and search limits. One probe costs as much as `probe_cost` candidates."""

    masks: list[int]
    max_distance: int
    probe_cost: float
    max_candidates: float

    def probes(
        self, fingerprints: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, partition and key of every probe.

        `histograms` holds the estimated number of fingerprints per key, by partition and bucket.
        A fingerprint whose best plan still exceeds `max_candidates` gets a single row with partition -1.
        """
        costs = np.full(
            (len(self.masks), self.max_distance + 2, len(fingerprints)), np.inf
        )
        costs[:, 0] = 0
        for partition, mask in enumerate(self.masks):
            sizes = [
                hamming_ball_size(mask.bit_count(), radius)
                for radius in range(self.max_distance + 1)
            ]
            sizes = [size for size in sizes if size <= MAX_BALL_SIZE]
            total = np.zeros(len(fingerprints))
            projections = fingerprints & np.uint64(mask)
            for radius, shell in enumerate(
                np.split(hamming_ball(mask, len(sizes) - 1), sizes[:-1])
            ):
                for flips in shell:
                    total += histograms[partition].take(cells(projections ^ flips))
                costs[partition, radius + 1] = total + self.probe_cost * sizes[radius]
        thresholds = allocate_thresholds(costs, self.max_distance)

        n_candidates = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1)[
            :, 0
        ].sum(axis=0)
        parts = []
        for partition, mask in enumerate(self.masks):
            for radius in np.unique(thresholds[partition]):
                rows = np.flatnonzero(thresholds[partition] == radius)
                flips = hamming_ball(mask, radius)
                n_candidates[rows] -= self.probe_cost * len(flips)
                keys = ((fingerprints[rows, None] & np.uint64(mask)) ^ flips).ravel()
                parts.append(
                    (np.repeat(rows, len(flips)), np.full(len(keys), partition), keys)
                )
        exceeds_limit = n_candidates > self.max_candidates
        parts = [
            tuple(column[~exceeds_limit[part[0]]] for column in part) for part in parts
        ]
        parts.append(
            (
                np.flatnonzero(exceeds_limit),
                np.full(exceeds_limit.sum(), -1),
                fingerprints[exceeds_limit],
            )
        )
        rows, partitions, keys = map(np.concatenate, zip(*parts))
        return (
            fingerprints[rows].view(np.int64),
            partitions.astype(np.int32),
            keys.view(np.int64),
        )
