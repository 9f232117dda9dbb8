"""Tests that ALS training frees the disk space used by completed steps."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from marquee.kernels import arrays
from marquee.operators import als
from marquee.session import CheckpointScope, get_checkpoint_dir
from tests import brute_force


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(20_000).selectExpr(
        "id % 2000 AS uid", "pmod(xxhash64(id), 500) AS mid", "id % 7 / 2 AS score"
    )


def get_scratch_file_sizes(spark) -> dict[Path, int]:
    """Return the sizes in bytes of the session's shuffle and checkpoint files, keyed by path."""
    get_checkpoint_dir(spark)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    paths = [
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    ]
    paths += Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
        "rdd-*/part-*"
    )
    sizes = {}
    for path in paths:
        try:
            sizes[path] = path.stat().st_size
        except FileNotFoundError:
            continue
    return sizes


def get_new_scratch_bytes(spark, baseline_files: dict[Path, int]) -> int:
    return sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in baseline_files
    )


def test_disk_usage_before_each_half_step_is_bounded_by_factor_size(
    spark, ratings, monkeypatch
):
    training_set = als.build_training_set(ratings)
    original_solve = als.RatingBlocks.solve
    disk_usage_samples = []
    baseline_files = get_scratch_file_sizes(spark)

    def solve_spy(*args):
        disk_usage_samples.append(get_new_scratch_bytes(spark, baseline_files))
        return original_solve(*args)

    monkeypatch.setattr(als.RatingBlocks, "solve", solve_spy)
    training_set.fit(als.Settings(iterations=3))
    assert 0 < max(disk_usage_samples) < 1.5 * (2000 + 500) * 50 * 8


def test_solving_blocks_in_multiple_waves_produces_same_model(spark, ratings):
    n_blocks = als.WAVE_BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism + 3
    training_set = als.build_training_set(ratings, 20_000 // n_blocks)
    settings = als.Settings(3, iterations=1)
    assert len(training_set.users.waves()) == 2
    multi_wave_factors, expected_factors = (
        brute_force.vectors(model.movies.collect())
        for model in (training_set.fit(settings), als.train(ratings, settings))
    )
    np.testing.assert_allclose(
        [multi_wave_factors[mid] for mid in expected_factors],
        list(expected_factors.values()),
    )


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    retained_df = CheckpointScope().keep(spark.range(100).repartition(3))
    baseline_files = get_scratch_file_sizes(spark)
    with CheckpointScope() as temp_scope:
        assert temp_scope.keep(retained_df.repartition(2)).count() == 100
        new_files = {
            path
            for path in get_scratch_file_sizes(spark).keys() - baseline_files.keys()
            if path.name.startswith("part-")
        }
    assert new_files and not any(path.exists() for path in new_files)
    assert retained_df.count() == 100


def test_trained_model_does_not_retain_ratings_on_disk(spark):
    ratings_df = spark.range(50_000).selectExpr(
        "id % 50 AS uid", "id % 47 AS mid", "sqrt(id) / 50 AS score"
    )
    baseline_files = get_scratch_file_sizes(spark)
    model = als.train(ratings_df, als.Settings(3, iterations=1))
    assert get_new_scratch_bytes(spark, baseline_files) < 50_000
    assert (
        model.users.count(),
        model.movies.count(),
        model.progress.first().n_rows,
    ) == (50, 47, 50_000)


def test_warm_start_joins_ratings_with_saved_factors_once(spark, ratings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    saved_factors = spark.range(400).selectExpr(
        "id AS mid", "array(1D, id / 400) AS features"
    )
    model = als.resume_training(
        ratings.mapInArrow(count_rows, ratings.schema),
        saved_factors,
        als.Settings(2, iterations=1),
    )
    assert model.progress.first().n_rows == ratings.where("mid < 400").count()
    assert rows_read.value == 20_000


def test_vector_serialization_round_trips():
    matrix = np.random.default_rng(1).normal(size=(9, 5))
    serialized = arrays.as_bytes(matrix)
    assert arrays.from_bytes(serialized[2:7]).to_pylist() == matrix[2:7].tolist()
    assert np.array_equal(
        arrays.as_matrix(pa.chunked_array([serialized[:4], serialized[4:]])), matrix
    )
