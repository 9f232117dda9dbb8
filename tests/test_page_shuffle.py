"""Tests that building lists shuffles only the requested accounts' ratings and joins terms to postings once."""

from marquee.operators import similarity
from tests.support import get_executed_plan, collect_sorted_rows


def get_shuffle_write_bytes(spark) -> int:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()


def test_postings_join_is_not_recomputed_for_each_grid_pass(spark, monkeypatch):
    original_match = similarity.TileGrid.match
    plans = []

    def spy_match(grid, kernel, queries, postings):
        plans.append(get_executed_plan(postings))
        return original_match(grid, kernel, queries, postings)

    monkeypatch.setattr(similarity.TileGrid, "match", spy_match)
    documents = spark.range(20).selectExpr("id", "string(id) AS term", "1D AS weight")
    top_k = similarity.top_k_sparse_dot_products(
        documents.selectExpr("*", "1 AS depth"), documents, tile_shape=(100, 12)
    )
    assert collect_sorted_rows(top_k.select("id", "recs.rid")) == [
        (id_, [id_]) for id_ in range(20)
    ]
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
