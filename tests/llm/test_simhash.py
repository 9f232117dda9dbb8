import itertools
import random

import numpy as np
import pytest
import xxhash

from marquee.llm import simhash
from marquee.llm.graph import connected_components
from marquee.llm.kernels import hamming
from marquee.llm.simhash import SimHashSettings
from tests.llm.brute_force import label_connected_components
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate fingerprints from random bit-flip walks, plus a dense cluster that varies in only 14 bits."""
    rng, values = random.Random(6), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(20):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    values.update(value ^ rng.getrandbits(14) << 50 for _ in range(150))
    return np.array(sorted(values), np.uint64)


def test_components_match_brute_force_and_deduplicate_to_one_document_each(spark, odd):
    words = generate_text(20, 700).split()
    extra_rows = []
    for step in range(80):
        words[step * 37 % len(words)] = f"edit{step}"
        extra_rows.append((1000 - step, " ".join(words)))
    ids, fingerprints = zip(
        *((row[0], fingerprint(row[1])) for row in EDGE_CASE_DOCUMENTS + extra_rows)
    )

    def is_near_duplicate(left: int, right: int) -> bool:
        return (left ^ right).bit_count() <= 2

    component_labels = label_connected_components(ids, fingerprints, is_near_duplicate)
    docs = odd.unionByName(make_corpus(spark, extra_rows), allowMissingColumns=True)
    assert collect_sorted_rows(simhash.near_duplicates(docs)) == sort_rows(
        zip(ids, (f"{fp:016x}" for fp in fingerprints), component_labels)
    )

    deduplicated = simhash.without_near_duplicates(docs)
    expected_ids = dict(
        zip(
            label_connected_components(fingerprints, fingerprints, is_near_duplicate),
            component_labels,
        )
    ).values()
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == sort_rows(
        zip(expected_ids)
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(max_candidates=3),
        SimHashSettings(max_distance=3, max_candidates=8),
    ],
)
def test_preserves_connectivity_in_dense_fingerprint_clusters(spark, settings):
    values = make_clustered_fingerprints().view(np.int64).tolist()
    fingerprints = spark.createDataFrame(zip(values), "fingerprint bigint")
    edges = {
        frozenset(edge)
        for edge in simhash.link_similar_fingerprints(fingerprints, settings).collect()
    }

    def is_near_duplicate(left: int, right: int) -> bool:
        return ((left ^ right) % 2**64).bit_count() <= settings.max_distance

    assert all(is_near_duplicate(*edge) for edge in edges)
    actual_labels = label_connected_components(
        values, values, lambda *pair: {*pair} in edges
    )
    assert actual_labels == label_connected_components(
        values, values, is_near_duplicate
    )


@pytest.mark.parametrize("n_partitions", [2, 3, 4])
def test_probes_cover_all_neighbours_regardless_of_estimates(n_partitions):
    fingerprints = make_clustered_fingerprints()
    bits = hamming.unpack_bits(fingerprints).astype(int)
    masks = hamming.group_bits(bits.T @ bits, len(fingerprints), n_partitions)
    estimates = (
        np.random.default_rng(0).random((n_partitions, 2**hamming.HISTOGRAM_BITS)) ** 40
        * 1e5
    )
    probes = hamming.ProbePlanner(masks, 2, 1.0, np.inf).probes(fingerprints, estimates)
    probed = set(
        zip(
            probes[0].view(np.uint64).tolist(),
            probes[1].tolist(),
            probes[2].view(np.uint64).tolist(),
        )
    )
    assert len(probed) > 3 * len(fingerprints)
    for a, b in itertools.permutations(fingerprints.tolist(), 2):
        if (a ^ b).bit_count() <= 2:
            assert any((a, i, b & mask) in probed for i, mask in enumerate(masks))


def test_allocated_thresholds_have_minimum_cost():
    costs = np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1)
    actual_costs = np.take_along_axis(
        costs, hamming.allocate_thresholds(costs, 3)[:, None] + 1, axis=1
    ).sum(axis=(0, 1))
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    assert actual_costs == pytest.approx(
        np.min(
            [
                costs[range(3), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    )


def test_correlated_bits_share_partition_and_large_corpora_use_wider_partitions():
    bits = np.random.default_rng(2).integers(0, 2, (2000, 64))
    bits[:, ::8] = bits[:, [0]]
    masks = hamming.group_bits(bits.T @ bits, len(bits), 3)
    assert sum(masks) == 2**64 - 1 and any(
        mask & 0x0101010101010101 == 0x0101010101010101 for mask in masks
    )
    assert [hamming.choose_partition_count(n, 2, 8.0) for n in (10**6, 10**10)] == [
        3,
        2,
    ]


def test_each_long_chain_forms_one_component(spark):
    labels = connected_components(
        spark.range(300).selectExpr("id AS a", "id + 1 AS b").where("a != 99")
    ).collect()
    assert (
        len(labels) == 301 and len({(row.node < 100, row.label) for row in labels}) == 2
    )
    assert all((row.node < 100) == (row.label < 100) for row in labels)


def test_empty_corpus_returns_no_rows(empty):
    assert simhash.near_duplicates(empty).collect() == []
