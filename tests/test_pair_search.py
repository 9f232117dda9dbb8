"""Tests for tiled pair lookups against an equivalent inner join."""

import random

import pytest

from marquee.operators import pair_search
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("n_entries", [0, 300])
def test_pair_lookup_matches_inner_join_including_duplicates(
    spark, monkeypatch, n_entries
):
    monkeypatch.setattr(pair_search, "TILE_BYTES", 1_600)
    rng = random.Random(2)
    ids = [None, 2**62, *range(-3, 20)]
    entries = [
        (*rng.choices(ids[:-2], k=2), float(value)) for value in range(n_entries)
    ]
    lookup_table = make_df(spark, "left bigint, right bigint, value double", entries)
    query_rows = [
        (key, *(rng.choices(ids, k=rng.randrange(6)) for _ in "lr"))
        for key in range(100)
    ]
    queries = make_df(
        spark,
        "seq int, lefts array<bigint>, rights array<bigint>",
        [*query_rows, (100, [1], None)],
    )
    actual = pair_search.with_matching_pairs(
        queries, ["seq"], "lefts", "rights", lookup_table, n_rows=100, width=3
    )
    pairs = queries.selectExpr("*", "explode(lefts) AS `left`").selectExpr(
        "*", "posexplode(rights) AS (place, `right`)"
    )
    expected = pairs.join(lookup_table, ["left", "right"]).select(
        "seq", "left", "place", "value"
    )
    assert_same_rows(actual.selectExpr("seq", "inline(found)"), expected)
