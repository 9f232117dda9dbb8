"""Tests for search, blending and fallbacks on hand-computed cases, and that responses reflect the published tables."""

import math

import pytest

from marquee.operators import search, serving, statistics
from marquee.operators.ranking import explode_lists
from marquee.plans.search import search_postings
from marquee.sources import tables
from tests.support import make_df, collect_sorted_rows


def movie(mid: int, title: str, genres: str | None = None) -> tuple:
    return mid, title, *[None] * 5, genres, None, None


def test_bm25_accounts_for_term_frequency_and_title_length(spark):
    movies = make_df(
        spark,
        tables.MOVIES.schema,
        [movie(1, "Red red fox"), movie(2, "red"), movie(3, "blue sky")],
    )
    queries = make_df(spark, "request_id bigint, query_text string", [(7, "RED")])
    # The term appears in two of the three titles, and the average title length is two tokens.
    idf = math.log(1 + 1.5 / 2.5)
    short_title_score = pytest.approx(idf * 2.2 / 1.75)
    long_title_score = pytest.approx(idf * 4.4 / 3.65)
    hits = collect_sorted_rows(
        explode_lists(search.search(queries, search.build_record_postings(movies)))
    )
    assert hits == [(7, 1, 2, short_title_score), (7, 2, 1, long_title_score)]


def test_user_without_recs_falls_back_to_first_word_of_preferred_genre(spark):
    users = make_df(
        spark, tables.USERS.schema, [("new", -3, False, 0, ["Science fiction"])]
    )
    genre_recs = make_df(
        spark,
        tables.GENRE_LISTS.schema,
        [("Science", [(4, 5.0), (2, 4.5)]), ("Fiction", [(8, 5.0)])],
    )
    requests = serving.get_accounts_with_fallback_genre(users).selectExpr("*", "1 AS n")
    empty_recs = make_df(spark, tables.USER_LISTS.schema, [])
    assert collect_sorted_rows(
        serving.with_fallback(requests, empty_recs, genre_recs).select(
            "is_fallback", "mid"
        )
    ) == [(True, 4)]


def test_histogram_includes_five_star_bin(spark):
    histogram = statistics.build_star_histogram(
        make_df(spark, "uid bigint, score double", [(1, 0.5), (1, 5.0), (1, 5.0)])
    )
    assert [
        n for _, n in collect_sorted_rows(histogram.select("stars", "n_ratings"))
    ] == [1, 0, 0, 0, 0, 0, 0, 0, 0, 2]
