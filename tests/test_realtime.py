"""Tests for real-time scoring on hand-computed cases and on data skewed by one user and one huge neighbour list."""

import random

import pytest

from marquee.operators import realtime
from marquee.operators.ranking import explode_lists
from marquee.plans import realtime as realtime_jobs
from marquee.plans import realtime_sql
from marquee.sources import tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    append_rows,
    collect_sorted_rows,
    settings,
)

CANDIDATE_ID = 99


def get_final_recommendations(spark, history, neighbours, rated=()):
    """Return one user's `(rid, r)` recommendations after applying the `(mid, score)` ratings in `history` in order."""
    events = make_df(
        spark,
        tables.RATING_EVENTS.schema,
        [(seq, 1, *rating, 0) for seq, rating in enumerate(history)],
    )
    ratings = make_df(
        spark, tables.RATINGS.schema, [(1, mid, None, None) for mid in rated]
    )
    recs = realtime.compute_final_recs(
        events, ratings, make_df(spark, tables.NEIGHBOURS.schema, neighbours)
    )
    return collect_sorted_rows(explode_lists(recs).select("rid", "r"))


def test_likes_boost_score_and_similarity_at_threshold_is_ignored(spark):
    neighbours = [
        (4, CANDIDATE_ID, 0.1),
        *((CANDIDATE_ID, mid, r) for mid, r in enumerate((0.8, 0.7, 0.9, 0.6), 1)),
    ]
    assert get_final_recommendations(
        spark, [(1, 5.0), (2, 4.0), (3, 3.0), (4, 5.0)], neighbours
    ) == [(CANDIDATE_ID, 4.166666667)]


def test_dislikes_can_make_score_negative(spark):
    assert get_final_recommendations(
        spark, [(1, 0.5)] * 4, [(1, CANDIDATE_ID, 0.7), (CANDIDATE_ID, 1, 0.7)]
    ) == [(CANDIDATE_ID, -1.65)]


def test_history_keeps_latest_21_events(spark):
    neighbours = [
        (3, CANDIDATE_ID, 0.7),
        (CANDIDATE_ID, 1, 1.0),
        (CANDIDATE_ID, 2, 1.0),
    ]
    assert get_final_recommendations(
        spark, [(1, 1.0), (2, 4.0), *[(3, 5.0)] * 20], neighbours
    ) == [(CANDIDATE_ID, 4.0)]


def test_rated_movies_are_excluded_before_top_20_limit(spark):
    neighbours = [
        pair
        for rid in range(1, 26)
        for pair in ((0, rid, 1 - rid / 100), (rid, 0, 1.0))
    ]
    assert get_final_recommendations(
        spark, [(0, 4.0)], neighbours, rated=(1, 2, 3)
    ) == [(rid, 4.0) for rid in range(4, 24)]


@pytest.mark.parametrize(("max_lookups", "n_unused"), [(100, 1), (0, 1), (0, 20)])
def test_scores_are_independent_of_lookup_strategy(spark, max_lookups, n_unused):
    unused_pairs = [(1, rid, 1.0) for rid in range(9, 9 + n_unused)]
    schema = "uid int, candidates array<struct<rid:bigint>>, history array<struct<mid:bigint,score:double>>"
    snapshots = make_df(
        spark,
        schema,
        [(1, [(8,), (9,)], [(1, 4.0), (2, 5.0)]), (2, [(9,)], [(1, 1.0)])],
    )
    neighbours = make_df(
        spark,
        tables.NEIGHBOURS.schema,
        [(8, 1, 0.75), (8, 2, 1.0), (9, 2, 0.75), *unused_pairs],
    )
    recs = realtime.score_candidates(
        snapshots, neighbours, "uid", max_lookups=max_lookups
    )
    assert collect_sorted_rows(explode_lists(recs)) == [(1, 1, 8, 5.0), (1, 2, 9, 3.75)]


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Write a skewed dataset and return its directory.

    Movie 0 has the whole catalogue as neighbours. User 1 has most of the events, and users 1 to 4 have
    already rated long prefixes of movie 0's neighbour list.
    """
    data_dir = tmp_path_factory.mktemp("lopsided")
    rng = random.Random(7)
    catalogue = range(1, 1_300)
    hot_key_rows = [(0, rid, 1 - rid // 3 / 2_000) for rid in catalogue]
    pairs = [(mid, rid) for mid in catalogue for rid in {0, *rng.sample(range(200), 8)}]
    other_rows = [(*pair, rng.choice([0.6, 0.7, 0.9])) for pair in pairs]
    append_rows(data_dir, tables.NEIGHBOURS, hot_key_rows + other_rows)
    rating_counts = {1: 110, 2: 120, 3: 1_000, 4: 1_290}
    append_rows(
        data_dir,
        tables.RATINGS,
        [
            (uid, mid, 3.0, 0)
            for uid, n in rating_counts.items()
            for mid in catalogue[:n]
        ],
    )
    users = [1] * 12 + [2, 3, 4, 5]
    rated_pairs = [
        (rng.choice(users), rng.choice([0, rng.randrange(200)])) for _ in range(400)
    ]
    events = [
        (seq, *pair, rng.randint(1, 10) / 2, rng.randrange(60))
        for seq, pair in enumerate(rated_pairs)
    ]
    append_rows(data_dir, tables.RATING_EVENTS, events)
    append_rows(
        data_dir,
        tables.USERS,
        [(f"user {uid}", uid, False, 0, None) for uid in set(users)],
    )
    requests = [
        (rng.randrange(-2, 130) * 500, "guess", f"user {rng.choice(users)}")
        for _ in range(600)
    ]
    append_rows(
        data_dir,
        tables.REQUESTS,
        [(id_, *request, None, 3, None) for id_, request in enumerate(requests)],
    )
    return data_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (realtime_jobs.unseen_candidates, realtime_sql.UNSEEN_CANDIDATES),
        (realtime_jobs.replay_realtime_scores, realtime_sql.REPLAYED_LISTS),
        (realtime_jobs.stream_lists_for_requests, realtime_sql.LISTS_AT_REQUEST_TIME),
    ],
    ids=["candidates", "replay", "requests"],
)
@pytest.mark.parametrize(
    "n_slices", [1, 32], ids=["longer than a stretch", "shorter than a history"]
)
def test_jobs_match_sql_on_skewed_data_for_any_partition_count(
    spark, lopsided, job, sql, n_slices
):
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_slices)}):
        assert_matches_sql(job(spark, str(lopsided)), connect_duckdb(lopsided), sql)


@pytest.mark.parametrize("n_users", [3_000, 10**6], ids=["broadcast", "shuffled"])
def test_large_neighbour_list_is_not_replicated_per_user(spark, n_users):
    # Replicating this list for every user would take 20 GB.
    recs_expr = "transform(sequence(id + 1, 200000), rid -> struct(rid AS rid, 1 / rid AS r)) AS recs"
    neighbour_lists = spark.range(1).selectExpr("id AS mid", recs_expr)
    triggers = spark.range(3_000).selectExpr("id AS uid", "id DIV 3000 AS mid")
    rated_pairs = spark.range(1, 701).selectExpr("7L AS uid", "id AS mid")
    candidates = realtime.generate_candidates(
        triggers, rated_pairs, neighbour_lists, n_users
    )
    assert collect_sorted_rows(candidates) == [
        (uid, rid + 700 * (uid == 7)) for uid in range(3_000) for rid in range(1, 21)
    ]
