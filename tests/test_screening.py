"""Tests that prefiltering pairs in float32 saves work without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from marquee.kernels import tiles
from marquee.operators.similarity import UNLIMITED
from tests import brute_force


def assert_matches_exact_neighbours(left, right, floor, depth, excluded_pairs=()):
    queries, movies = (
        pa.table({"id": range(len(vectors)), "features": list(vectors)})
        for vectors in (left, right)
    )
    excluded = (
        pa.table(list(zip(*excluded_pairs)), ["id", "rid"]) if excluded_pairs else None
    )
    batches = tiles.dense_tile(
        queries, movies, excluded, floor=floor, depth=depth, counting=False
    )
    top_k = pa.Table.from_batches(batches).to_pylist()
    actual = [
        (row["id"], rank, *entry.values())
        for row in top_k
        for rank, entry in enumerate(row["recs"], 1)
    ]
    expected = brute_force.best_products(
        dict(enumerate(left)), dict(enumerate(right)), floor, depth, set(excluded_pairs)
    )
    assert actual and actual == expected


@pytest.fixture
def precisions(monkeypatch):
    """Record the dtype of each score matrix passed to the top-k accumulator."""
    original_add = tiles._TopKAccumulator.add
    dtypes = []

    def spy_add(accumulator, queries, movies, scores):
        dtypes.append(scores.dtype.name)
        original_add(accumulator, queries, movies, scores)

    monkeypatch.setattr(tiles._TopKAccumulator, "add", spy_add)
    return dtypes


def test_scores_indistinguishable_in_float32_are_ranked_exactly(precisions):
    rng = np.random.default_rng(1)
    left = rng.random((6, 50))
    right = rng.random(50) + rng.normal(scale=3e-8, size=(700, 50))
    assert_matches_exact_neighbours(
        left, right, 0.0, 5, [(0, rid) for rid in range(698)]
    )
    assert set(precisions) == {"float32"}


def test_scores_near_threshold_are_filtered_correctly():
    cosines = 0.6 + np.arange(-40, 41) * 2e-9
    assert_matches_exact_neighbours(
        np.array([[1.0, 0.0]]),
        np.column_stack([cosines, np.sqrt(1 - cosines**2)]),
        0.6,
        UNLIMITED,
    )


@pytest.mark.parametrize("scale", [1e-60, 1e-14, 1e14, 1e60])
def test_results_are_exact_at_extreme_magnitudes(scale):
    rng = np.random.default_rng(2)
    assert_matches_exact_neighbours(
        rng.normal(size=(5, 8)) * scale, rng.normal(size=(300, 8)) / scale, 0.0, 3
    )


def test_falls_back_to_float64_when_most_pairs_match(precisions, monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_ASKERS", 2)
    assert_matches_exact_neighbours(np.ones((6, 2)), np.ones((64, 2)), 0.6, UNLIMITED)
    assert precisions == ["float32", "float64", "float64"]
