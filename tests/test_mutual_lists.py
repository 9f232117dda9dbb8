"""Tests that untruncated similarity lists compare each pair of movie blocks only once."""

import numpy as np
import pytest

from marquee.operators import similarity
from tests.support import make_df


@pytest.mark.parametrize("n_columns", [5, 6])
def test_untruncated_lists_compute_about_half_of_all_dot_products(
    spark, monkeypatch, n_columns
):
    vectors = np.random.default_rng(3).normal(size=(300, 5))
    original_match = similarity.TileGrid.match
    pair_counts = []

    def spy_match(grid, kernel, queries, movies, *args):
        pair_counts.append(
            queries.select("row", "column").join(movies, ["row", "column"]).count()
        )
        return original_match(grid, kernel, queries, movies, *args)

    monkeypatch.setattr(similarity.TileGrid, "match", spy_match)
    movies = make_df(
        spark, "mid bigint, features array<double>", list(enumerate(vectors.tolist()))
    )
    neighbour_lists = similarity.find_cosine_neighbours(
        movies, tile_shape=(300, 300 // n_columns)
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T - np.eye(300)).round(9)
    assert sorted(row.mid for row in neighbour_lists) == list(range(300))
    for mid, recs in neighbour_lists:
        expected = [
            rid
            for rid in np.argsort(-cosines[mid], kind="stable")
            if cosines[mid, rid] > 0.6
        ]
        assert [entry.rid for entry in recs] == expected
        assert [entry.r for entry in recs] == pytest.approx(
            cosines[mid, expected], abs=2e-9
        )
    assert pair_counts[0] < 0.65 * 300**2
