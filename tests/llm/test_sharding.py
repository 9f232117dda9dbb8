import zlib
from collections import Counter, defaultdict

import pytest

from marquee.llm import sharding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_skewed_group_and_colocates_small_groups(spark):
    texts = [generate_text(i % 700, 5 + i % 700 % 90) for i in range(2100)] + [
        generate_text(-1, 50)
    ] * 1000
    assignments = sharding.assign_shards(make_corpus(spark, list(enumerate(texts))), 8)
    rows = assignments.collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.07
    )
    assert len(shards_by_text.pop(texts[-1])) >= 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_slots(rows)
    assert not uses_python_udf(assignments)


def test_edge_case_assignments_are_independent_of_partitioning(odd):
    assignments = sharding.assign_shards(odd, 3)
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_DOCUMENTS]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_sorted_rows(
        assignments.select("doc_id", "size", "text_crc32")
    ) == sort_rows(expected)
    assert_contiguous_slots(assignments.collect())
    assert collect_sorted_rows(
        sharding.assign_shards(odd.repartition(5), 3)
    ) == collect_sorted_rows(assignments)


def test_written_shards_contain_assigned_documents(spark, odd, tmp_path):
    sharding.write_shards(odd, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written.select("doc_id", "text")) == collect_sorted_rows(
        odd.select("doc_id", "text")
    )
    assignment_columns = "doc_id", "shard", "slot"
    assert collect_sorted_rows(
        written.select(*assignment_columns)
    ) == collect_sorted_rows(sharding.assign_shards(odd, 3).select(*assignment_columns))


def test_empty_corpus_returns_no_rows(empty):
    assert sharding.assign_shards(empty, 8).collect() == []
