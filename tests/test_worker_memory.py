"""Tests that Python workers load a bounded number of vectors and release memory between tasks."""

import pyarrow as pa

from marquee.kernels import pieces
from marquee.operators import als


def test_fold_in_limits_vectors_per_task(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    original_solve = als.RatingBlocks.solve
    vector_counts = []

    def solve_spy(rating_blocks, *args):
        vector_counts.extend(
            row[0]
            for row in rating_blocks.blocks.selectExpr("size(partners)").collect()
        )
        return original_solve(rating_blocks, *args)

    monkeypatch.setattr(als.RatingBlocks, "solve", solve_spy)
    ratings = spark.range(150_000).selectExpr(
        "id % 500 AS uid", "id AS mid", "4.04D AS score"
    )
    user_factors = als.fold_in(
        ratings, ratings.selectExpr("mid", "array(1D) AS features")
    )
    assert user_factors.where("abs(features[0] - 4) < 1e-12").count() == 500
    assert sum(vector_counts) == 150_000 and max(vector_counts) <= 100_000


def test_releases_batches_after_concatenation_and_tile_after_processing(monkeypatch):
    baseline_bytes = pa.total_allocated_bytes()
    allocated_mb = []
    monkeypatch.setattr(
        pieces,
        "release_memory",
        lambda: allocated_mb.append(
            (pa.total_allocated_bytes() - baseline_bytes) / 1e6
        ),
    )

    def generate_batches():
        for input_index, query_id, n_rows in [(1, None, 125_000)] * 10 + [(0, 7, 1)]:
            query_ids = pa.repeat(pa.scalar(query_id, pa.int64()), n_rows)
            yield pa.record_batch(
                {"input": pa.repeat(input_index, n_rows), "turn": query_ids}
            )

    def iter_chunk_sizes(batches):
        yield from (
            [len(table) for table in chunk]
            for chunk in pieces.iter_tile_chunks(batches, 2)
        )

    assert list(pieces.tidy(iter_chunk_sizes)(generate_batches())) == [[1, 1_250_000]]
    start_mb, after_concat_mb, end_mb = allocated_mb
    assert start_mb < 1 and after_concat_mb < 25 and end_mb < 1
