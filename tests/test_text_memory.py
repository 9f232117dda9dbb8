"""Tests that text matching uses bounded memory regardless of how many documents need common-term lookups."""

import tracemalloc

import pyarrow as pa

from marquee.kernels import overlaps


def test_common_term_lookup_has_bounded_peak_memory():
    rare_term_row = {
        "term": "rare",
        "holders": [{"id": id_, "weight": 9 + id_ / 1e6} for id_ in range(1_000)],
    }
    common_postings = [{"id": id_, "weight": 0.125} for id_ in range(2_000)]
    postings = pa.Table.from_pylist(
        [
            rare_term_row,
            *({"term": f"common {i}", "holders": common_postings} for i in range(24)),
        ]
    )
    terms = postings["term"].to_pylist()
    rows = [
        {"id": id_, "term": term, "weight": 1.0, "depth": 2}
        for id_ in range(250)
        for term in terms
    ]
    queries = pa.Table.from_pylist(rows)
    tracemalloc.start()
    try:
        matches = pa.Table.from_batches(
            overlaps.sparse_tile(queries, postings, floor=0.0)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        matches["recs"].to_pylist()
        == [[{"rid": 999, "r": 12.000999}, {"rid": 998, "r": 12.000998}]] * 250
    )
    assert peak_bytes < 60e6
