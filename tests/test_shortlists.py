"""Tests that small top-k searches over a large movie block take one pass, keep cores busy and stay exact."""

import math

import numpy as np
import pytest

from marquee.kernels import tiles
from marquee.operators import als
from marquee.operators.similarity import TileGrid
from tests.support import get_executed_plan, make_df, collect_sorted_rows
from tests.test_screening import assert_matches_exact_neighbours


@pytest.mark.parametrize("floor", [0.0, 9.0])
@pytest.mark.parametrize("scale", [1e-14, 1.0, 1e14])
def test_small_top_k_skips_incremental_threshold_updates(monkeypatch, floor, scale):
    monkeypatch.delattr(tiles._TopKAccumulator, "add")
    rng = np.random.default_rng(1)
    left = rng.normal(size=(131, 8)) * scale
    right = rng.normal(size=(2_101, 8)) / scale
    left[5] = 0
    excluded_pairs = [
        (id_, int(rid))
        for id_ in (0, 130)
        for rid in np.argsort(-right @ left[id_])[:40]
    ]
    assert_matches_exact_neighbours(
        left,
        right,
        floor,
        3,
        excluded_pairs + [(1, rid) for rid in range(2, len(right))],
    )


def test_shortlist_keeps_scores_indistinguishable_in_float32(monkeypatch):
    monkeypatch.delattr(tiles._TopKAccumulator, "add")
    rng = np.random.default_rng(2)
    left = rng.random((6, 50))
    right = rng.random((3_000, 50))
    right[::300] = 1 + rng.normal(scale=3e-8, size=(10, 50))
    assert_matches_exact_neighbours(left, right, 0.0, 4)


def test_top_k_is_exact_when_ties_overflow_shortlist():
    assert_matches_exact_neighbours(
        np.ones((3, 2)), np.ones((3_000, 2)), 0.0, 4, [(0, 1)]
    )


@pytest.mark.parametrize("n_columns", [1, 5, 7, 13, 27])
def test_grid_sizing_avoids_underutilized_task_waves(spark, monkeypatch, n_columns):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    grid = TileGrid.covering(spark.range(15), spark.range(10 * n_columns), (10, 10))
    assert grid.n_columns == n_columns and grid.n_rows >= 2
    assert grid.n_tiles >= 0.75 * 12 * math.ceil(grid.n_tiles / 12)


def test_invalid_vectors_are_filtered_without_higher_order_functions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0, value, 2.0] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    valid_df = als.filter_valid_vectors(
        make_df(
            spark,
            "mid bigint, features array<double>",
            enumerate([[0.0, -1e308, 1e308], *invalid_vectors]),
        ),
        3,
    )
    assert collect_sorted_rows(valid_df.select("mid")) == [(0,)]
    assert "lambda" not in get_executed_plan(
        als.filter_valid_vectors(
            spark.range(1).selectExpr("array(double(id)) AS features"), 1
        )
    )
