"""Tests that readers and writers buffer only a few similarity lists at a time, regardless of list length."""

import pyarrow.parquet as pq

from marquee.sources import tables
from marquee.sources.store import TableStore


def test_row_group_size_is_bounded_when_long_lists_follow_short_lists(spark, tmp_path):
    entry_expr = "named_struct('rid', xxhash64(id, place), 'r', 1 - place / 1e6D)"
    recs_expr = (
        f"transform(sequence(1, if(id < 100, 1, 40000)), place -> {entry_expr}) AS recs"
    )
    neighbour_lists = spark.range(0, 150, 1, 1).selectExpr("id AS mid", recs_expr)
    stored_lists = TableStore(spark, str(tmp_path)).replace(
        tables.NEIGHBOUR_LISTS, neighbour_lists
    )
    assert stored_lists.selectExpr("sum(size(recs))").first()[0] == 100 + 50 * 40_000
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    max_row_group_bytes = max(
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    )
    assert max_row_group_bytes < 1.5 * tables.NEIGHBOUR_LISTS.row_group_mb * 2**20
