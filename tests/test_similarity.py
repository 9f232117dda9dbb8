"""Tiled and approximate matching against brute force, on grids of many rows and columns."""

import math
import random
from collections import defaultdict
from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.kernels import overlaps, tiles
from marquee.operators import similarity
from marquee.operators.ranking import explode_lists
from marquee.operators.search import find_fuzzy_term_matches
from marquee.plans import scoring, scoring_sql
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)

SMALL_TILE_SHAPE = (7, 11)
ENTRY_SCHEMA_TEMPLATE = "{} bigint, rank int, rid bigint, r double"


def make_vector_df(spark, key, vectors):
    return make_df(
        spark,
        f"{key} bigint, features array<double>",
        ((id_, list(v)) for id_, v in vectors.items()),
    )


def make_tied_vectors(seed, n):
    """Small whole numbers, so that ties abound; a third of the vectors are copies of one."""
    matrix = np.random.default_rng(seed).integers(-2, 3, (n, 3)).astype(float)
    matrix[::3], matrix[1] = (1, 2, 0), 0
    return {(id_ - 5) * 2**40: vector for id_, vector in enumerate(matrix)}


def make_clustered_vectors(seed, n):
    centres = np.random.default_rng(0).normal(size=(12, 16))
    chance = np.random.default_rng(seed)
    return dict(
        enumerate(
            centres[chance.integers(0, 12, n)] + chance.normal(scale=0.5, size=(n, 16))
        )
    )


@pytest.mark.parametrize("tile_shape", [SMALL_TILE_SHAPE, similarity.TILE_SHAPE])
def test_best_products_skip_excluded_pairs_before_the_cut(spark, tile_shape):
    users = make_tied_vectors(1, 70)
    movies = make_tied_vectors(2, 40)
    seen = [(uid, mid) for uid in list(users)[:9] for mid in list(movies)[:37]] * 2 + [
        (0, 12345),
        (12345, 0),
    ]
    excluded = make_df(spark, "uid bigint, rid bigint", seen)
    inputs = (
        make_vector_df(spark, "uid", users),
        "uid",
        make_vector_df(spark, "mid", movies),
    )
    lists = similarity.top_k_dot_products(*inputs, 0.0, 5, excluded, tile_shape)
    expected = brute_force.best_products(users, movies, 0.0, 5, set(seen))
    assert_same_rows(
        explode_lists(lists),
        make_arrow_table(ENTRY_SCHEMA_TEMPLATE.format("uid"), expected),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(2, 20),
    st.integers(2, 150),
    st.integers(1, 12),
    st.sampled_from([0.0, 2.0]),
)
def test_a_tile_gives_the_same_lists_in_chunks_of_any_size(
    seed, n_users, n_movies, depth, floor
):
    users = make_tied_vectors(seed, n_users)
    movies = dict(reversed(make_tied_vectors(seed + 1, n_movies).items()))
    askers = pa.table(
        {
            "id": list(users),
            "features": list(users.values()),
            "cells": [[2, 0, 1]] * n_users,
        }
    )
    catalogue = pa.table(
        {
            "id": list(movies),
            "features": list(movies.values()),
            "cell": np.arange(n_movies) % 3,
        }
    )
    with mock.patch.multiple(tiles, CHUNK_ASKERS=3, CHUNK_MOVIES=37, CHUNK_PROBERS=7):
        for kernel in (partial(tiles.dense_tile, counting=False), tiles.probed_tile):
            lists = pa.Table.from_batches(
                kernel(askers, catalogue, floor=floor, depth=depth)
            ).to_pylist()
            entries = [
                (row["id"], rank, *entry.values())
                for row in lists
                for rank, entry in enumerate(row["recs"], 1)
            ]
            assert entries == brute_force.best_products(users, movies, floor, depth)


@pytest.mark.parametrize("depth", [3, similarity.UNLIMITED])
def test_cosine_lists_count_all_matches_whatever_their_depth(spark, depth):
    movies = make_tied_vectors(3, 45)
    units = brute_force.normalize_vectors(movies)
    everything = brute_force.best_products(
        units, units, 0.6, len(movies), {(mid, mid) for mid in movies}
    )
    lists = similarity.find_cosine_neighbours(
        make_vector_df(spark, "mid", movies),
        depth,
        tile_shape=SMALL_TILE_SHAPE,
        counting=True,
    )
    expected = [entry for entry in everything if entry[1] <= depth]
    assert_same_rows(
        explode_lists(lists.drop("n_matches")),
        make_arrow_table(ENTRY_SCHEMA_TEMPLATE.format("mid"), expected),
    )
    assert dict(lists.select("mid", "n_matches").collect()) == {
        mid: rank for mid, rank, *_ in everything
    }


def test_cosine_ignores_scale_and_must_exceed_the_floor(spark):
    movies = {1: [1e-200, 0.0], 2: [1e200, 1e200], 3: [0.0, 0.0], 4: [3.0, -4.0]}
    lists = similarity.find_cosine_neighbours(make_vector_df(spark, "mid", movies))
    assert collect_sorted_rows(explode_lists(lists).select("mid", "rid", "r")) == [
        (1, 2, 0.707106781),
        (2, 1, 0.707106781),
    ]


def test_best_overlaps_with_a_term_that_every_document_holds(spark):
    chance = random.Random(4)

    def bag():
        return {"common": 1.0} | {
            f"t{chance.randrange(30)}": float(chance.randint(1, 3)) for _ in range(3)
        }

    queries = {id_: bag() for id_ in range(1, 30)} | {30: {"unknown": 1.0}}
    query_rows = [
        (id_, *item, id_) for id_, bag in queries.items() for item in bag.items()
    ]
    documents = {id_: bag() for id_ in range(50)}
    schema = "id bigint, term string, weight double"
    lists = similarity.top_k_sparse_dot_products(
        make_df(spark, f"{schema}, depth int", query_rows),
        make_df(
            spark,
            schema,
            [(id_, *item) for id_, bag in documents.items() for item in bag.items()],
        ),
        tile_shape=SMALL_TILE_SHAPE,
    )
    expected = []
    for id_, query in queries.items():
        costs = sorted(
            (-sum(w * bag.get(term, 0) for term, w in query.items()), rid)
            for rid, bag in documents.items()
        )
        expected += [
            (id_, rank, rid, -cost)
            for rank, (cost, rid) in enumerate(costs[:id_], 1)
            if cost
        ]
    assert_same_rows(
        explode_lists(lists),
        make_arrow_table(ENTRY_SCHEMA_TEMPLATE.format("id"), expected),
    )


def make_tile_inputs(
    queries: dict, documents: dict, depth: int
) -> tuple[pa.Table, pa.Table]:
    holders = defaultdict(list)
    for id_, bag in documents.items():
        for term, weight in bag.items():
            holders[term].append({"id": id_, "weight": weight})
    asked = [
        (id_, term, weight, depth)
        for id_, bag in queries.items()
        for term, weight in bag.items()
    ]
    postings = pa.table({"term": list(holders), "holders": list(holders.values())})
    return pa.table(list(zip(*asked)), ["id", "term", "weight", "depth"]), postings


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.integers(1, 60),
    st.integers(1, 8),
    st.sampled_from([0.0, 3.0]),
    st.sampled_from([7, 10**6]),
)
def test_pruning_terms_changes_no_list(seed, n_documents, depth, floor, chunk):
    chance = random.Random(seed)

    def bag():
        return {
            f"t{term}": chance.randint(1, 2) * (1 + term) / 4
            for term in range(20)
            if chance.random() < 0.8**term
        }

    queries, documents = (
        {id_: {"t0": 0.25} | bag() for id_ in range(n)} for n in (6, n_documents)
    )
    with mock.patch.object(overlaps, "CHUNK_POSTINGS", chunk):
        batches = list(
            overlaps.sparse_tile(
                *make_tile_inputs(queries, documents, depth), floor=floor
            )
        )
    found = {
        row["id"]: [(-e["r"], e["rid"]) for e in row["recs"]]
        for batch in batches
        for row in batch.to_pylist()
    }
    for id_, query in queries.items():
        costs = sorted(
            (-sum(w * bag.get(term, 0) for term, w in query.items()), rid)
            for rid, bag in documents.items()
        )
        assert found.get(id_, []) == [
            entry for entry in costs[:depth] if -entry[0] > floor
        ]


def test_a_term_that_every_document_holds_does_not_make_every_pair_a_candidate():
    documents = {id_: {"the": 0.01, f"topic {id_ // 10}": 1.0} for id_ in range(2_000)}
    read, n_pairs = overlaps.Postings.read, []

    def counting(*arguments):
        n_pairs.append(len((scores := read(*arguments)).total))
        return scores

    with mock.patch.object(overlaps.Postings, "read", counting):
        lists = pa.Table.from_batches(
            overlaps.sparse_tile(*make_tile_inputs(documents, documents, 2), floor=0.0)
        )
    assert lists["recs"][-1].as_py() == [
        {"rid": 1_990, "r": 1.0001},
        {"rid": 1_991, "r": 1.0001},
    ]
    assert sum(n_pairs) <= 20 * len(documents)


def test_a_term_that_every_document_holds_sends_no_query_to_every_column(
    spark, monkeypatch
):
    terms = "inline(array(('the', 0.01D), (string(id DIV 2), 1D))) AS (term, weight)"
    documents = spark.range(200).selectExpr("id", terms)
    plan_visits = similarity._visits
    visits = []

    def recording(*arguments):
        visits.append(plan_visits(*arguments))
        return visits[0]

    monkeypatch.setattr(similarity, "_visits", recording)
    lists = similarity.top_k_sparse_dot_products(
        documents.selectExpr("*", "1 AS depth"), documents, tile_shape=(200, 10)
    )
    assert collect_sorted_rows(explode_lists(lists)) == [
        (id_, 1, id_ - id_ % 2, 1.0001) for id_ in range(200)
    ]
    assert visits[0].count() <= 2 * 200


def test_joining_on_thirds_finds_every_close_term(spark, duck):
    chance = random.Random(5)
    words = sorted(
        {"".join(chance.choices("ab", k=chance.randint(1, 10))) for _ in range(300)}
    )
    found = find_fuzzy_term_matches(
        *(make_df(spark, f"{name} string", zip(words)) for name in ("query", "term"))
    )
    every_pair = f"""
        SELECT query, term, 1 - levenshtein(query, term) / greatest(length(query), length(term)) AS r
        FROM unnest({words}) a(query), unnest({words}) b(term)
        WHERE levenshtein(query, term) <= CASE WHEN length(query) <= 2 THEN 0 WHEN length(query) <= 5 THEN 1 ELSE 2 END
    """
    assert_matches_sql(found, duck, every_pair)


def assert_high_recall(found, expected):
    """Entries are `(id, rid, r)`. None is wrong or repeated, and at least nine in ten are there."""
    truth = {(id_, rid): r for id_, rid, r in expected}
    assert len({entry[:2] for entry in found}) == len(found) >= 0.9 * len(truth) > 0
    assert all(math.isclose(r, truth[id_, rid], abs_tol=2e-9) for id_, rid, r in found)


def test_approximate_pairs_of_the_sample_site_are_true_and_symmetric(
    spark, sample_data
):
    folder = sample_data / "sf0.01"
    found = collect_sorted_rows(scoring.movie_similarity_approx(spark, str(folder)))
    assert_high_recall(
        found, connect_duckdb(folder).sql(scoring_sql.SIMILAR_MOVIE_PAIRS).fetchall()
    )
    assert set(found) == {(rid, mid, r) for mid, rid, r in found}


def test_approximate_lists_of_the_sample_site_are_true_and_ranked(spark, sample_data):
    folder = sample_data / "sf0.01"
    duck = connect_duckdb(folder)
    found = scoring.user_top_movies_approx(spark, str(folder)).toArrow()
    duck.register("found", found)
    reranked = f"""
        SELECT uid, rid, r, CAST(row_number() OVER (PARTITION BY uid ORDER BY r DESC, rid) AS INTEGER) AS rank
        FROM ({scoring_sql.POSITIVE_PREDICTIONS}) SEMI JOIN found USING (uid, rid) QUALIFY rank <= 20
    """
    assert_matches_sql(found, duck, reranked)
    ((recall, n_users),) = duck.sql(f"""
        SELECT count(found.r) / count(*), count(DISTINCT uid)
        FROM ({scoring_sql.USER_TOP_MOVIES}) LEFT JOIN found USING (uid, rid)
    """).fetchall()
    assert recall >= 0.9
    assert len(found["uid"].unique()) == n_users


def test_a_query_travels_as_one_row_per_column_whatever_its_terms(spark, monkeypatch):
    terms = spark.range(30).selectExpr("id", "explode(sequence(id, id + 9)) AS term")
    documents = terms.selectExpr("id", "string(term) AS term", "1D AS weight")
    match = similarity.TileGrid.match
    sent = []

    def recording(grid, kernel, askers, postings):
        sent.append(askers.count())
        return match(grid, kernel, askers, postings)

    monkeypatch.setattr(similarity.TileGrid, "match", recording)
    monkeypatch.setattr(similarity, "MASK_BITS", 2)
    lists = similarity.top_k_sparse_dot_products(
        documents.selectExpr("*", "1 AS depth"), documents, tile_shape=(100, 12)
    )
    assert collect_sorted_rows(explode_lists(lists)) == [
        (id_, 1, id_, 10.0) for id_ in range(30)
    ]
    assert max(sent) <= 3 * 30


@pytest.mark.parametrize("n_crowded", [0, 30])
def test_columns_pass_on_only_the_head_of_a_long_list_and_lose_nothing(
    spark, monkeypatch, n_crowded
):
    run, passed_on = similarity.TileGrid.run, []

    def recording(*arguments):
        passed_on.append(run(*arguments).selectExpr("sum(size(recs))").first()[0])
        return run(*arguments)

    monkeypatch.setattr(similarity.TileGrid, "run", recording)
    monkeypatch.setattr(
        similarity.TileGrid, "covering", lambda *_: similarity.TileGrid(1, 8)
    )
    columns = dict(
        spark.range(800)
        .select("id", similarity.TileGrid(1, 8).column_of("id"))
        .collect()
    )
    home = max(
        range(8), key=lambda column: (list(columns.values()).count(column), column)
    )
    # With the best documents crowded into the first column searched, the guess from there is too high.
    crowded = [id_ for id_, column in columns.items() if column == home][:n_crowded]
    weights = {id_: 1.0 + id_ // 3 + 1000 * (id_ in crowded) for id_ in columns}
    schema = "id bigint, term string, weight double"
    documents = make_df(
        spark, schema, [(id_, "word", weight) for id_, weight in weights.items()]
    )
    lists = similarity.top_k_sparse_dot_products(
        make_df(spark, f"{schema}, depth int", [(1, "word", 1.0, 60)]), documents
    )
    best = sorted(weights, key=lambda id_: (-weights[id_], id_))[:60]
    assert collect_sorted_rows(explode_lists(lists)) == [
        (1, rank, id_, weights[id_]) for rank, id_ in enumerate(best, 1)
    ]
    assert passed_on[1] < 4 * 60 and len(passed_on) == (3 if n_crowded else 2)
