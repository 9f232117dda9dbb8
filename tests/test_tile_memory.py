"""Tests that task memory stays bounded regardless of the number of queries and matches in a tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels import pieces, tiles
from marquee.kernels.arrays import as_vectors


def copies(n_rows):
    return pa.table(
        {
            "id": range(n_rows),
            "features": [[1.0, 0.0]] * n_rows,
            "cells": [[0]] * n_rows,
            "cell": [0] * n_rows,
        }
    )


def assert_complete_lists_in_small_batches(batches, n_rows):
    assert (
        max(len(pc.list_flatten(batch["recs"])) for batch in batches)
        <= tiles.CHUNK_MATCHES
    )
    matches = pa.Table.from_batches(batches)
    assert matches["id"].to_pylist() == list(range(n_rows))
    assert np.array_equal(
        pc.struct_field(pc.list_flatten(matches["recs"]), "rid"),
        np.tile(np.arange(n_rows), n_rows),
    )


def test_dense_tile_yields_long_match_lists_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_MATCHES", 2_000)
    batches = tiles.dense_tile(
        copies(300), copies(300), floor=0.6, depth=2**31 - 1, counting=False
    )
    assert_complete_lists_in_small_batches(list(batches), 300)


def test_probed_tile_yields_long_match_lists_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_MATCHES", 2_000)
    batches = tiles.probed_tile(copies(300), copies(300), floor=0.6, depth=2**31 - 1)
    assert_complete_lists_in_small_batches(list(batches), 300)


def test_each_query_chunk_includes_its_exclusions_and_all_movies(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 200)
    rows = [{"input": 1, "turn": None}] * 10 + [
        {"input": i, "turn": id_} for id_ in range(50) for i in (2, 0, 2)
    ]
    chunks = list(pieces.iter_tile_chunks(pa.Table.from_pylist(rows).to_batches(7), 3))
    assert [
        id_ for queries, *_ in chunks for id_ in queries["turn"].to_pylist()
    ] == list(range(50))
    for queries, movies, exclusions in chunks:
        assert len(queries) < 10 and len(movies) == 10
        assert np.array_equal(
            exclusions["turn"], np.repeat(queries["turn"].to_numpy(), 2)
        )


def test_match_lists_from_multiple_tiles_are_merged_across_batches(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 1)
    entries = [{"rid": 9, "r": 0.7}, {"rid": 3, "r": 0.7}, {"rid": 5, "r": 0.9}]
    rows = [
        {"id": id_, "depth": 2, "n_matches": 4, "recs": [entry]}
        for id_ in range(5)
        for entry in entries
    ]
    merged = pa.Table.from_batches(
        tiles.merged_lists(pa.Table.from_pylist(rows).to_batches(2))
    ).to_pylist()
    assert merged == [
        {"id": id_, "depth": 2, "n_matches": 12, "recs": entries[:0:-1]}
        for id_ in range(5)
    ]


def test_large_batch_of_match_lists_is_merged_in_chunks(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 20_000)
    partial_lists = [
        [{"rid": rid, "r": 0.7} for rid in range(start, 100, 2)] for start in (0, 1)
    ]
    rows = [
        {"id": id_, "depth": 2**31 - 1, "n_matches": 50, "recs": recs}
        for id_ in range(100)
        for recs in partial_lists
    ]
    batches = list(tiles.merged_lists([pa.RecordBatch.from_pylist(rows)]))
    assert max(batch.nbytes for batch in batches) < 2 * pieces.PIECE_BYTES
    assert_complete_lists_in_small_batches(batches, 100)


def test_presorted_movies_are_not_copied_per_query_chunk():
    vectors = np.random.default_rng(4).normal(size=(100_000, 50))
    movies = pa.table({"id": np.arange(len(vectors)), "features": as_vectors(vectors)})
    baseline_bytes = pa.total_allocated_bytes()
    batches = tiles.dense_tile(movies[:1], movies, floor=0.0, depth=3, counting=False)
    assert [entry["rid"] for entry in next(batches)["recs"][0].as_py()] == list(
        np.argsort(-vectors @ vectors[0])[:3]
    )
    assert pa.total_allocated_bytes() - baseline_bytes < movies.nbytes / 10
