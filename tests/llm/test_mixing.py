import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing, queries
from marquee.llm.ordering import with_running_totals
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
    uses_python_udf,
    split_words,
)


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        targets |= {
            source: min(
                budget_per_weight * weights.pop(source), 2 * source_sizes[source]
            )
            for source in capped_sources or list(weights)
        }
    return targets


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "id", "IF(id % 3 = 0, string(id % 7), NULL) AS kind"
    )
    totals, expected = Counter(), []
    for row_id, kind in df.collect():
        totals[kind] += row_id
        expected.append((row_id, kind, totals[kind]))
    assert collect_sorted_rows(
        with_running_totals(df, ["id"], ["kind"], total=F.col("id"))
    ) == sort_rows(expected)


def test_every_prefix_of_mix_matches_target_proportions(spark):
    sources = ["hot"] * 600 + ["mid"] * 300 + ["small"] * 20 + ["unwanted"] * 50
    docs = make_corpus(
        spark,
        [(i, "word " * (5 + i % 6), "en", source) for i, source in enumerate(sources)],
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("mid", 3.0), ("small", 9.0)], "source string, weight double"
    )
    mix = mixing.plan_mix(mixing.compute_document_sizes(docs), weights, budget=4000)
    mixed = mix.documents(docs, offset="offset")
    word_counts = Counter()
    for row in sorted(mixed.collect(), key=lambda row: row.offset):
        assert row.offset == word_counts.total()
        word_counts[row.source] += len(row.text.split())
        assert abs(word_counts["hot"] - word_counts["mid"] / 3) <= 10
    assert 3990 < word_counts.total() <= 4000
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        dict(word_counts, unwanted=0), abs=30
    )
    assert "Python" not in mixed._jdf.queryExecution().optimizedPlan().toString()


def test_edge_case_mix_matches_redistributed_targets_and_is_deterministic(odd):
    mix = queries.plan_standard_mix(odd)
    source_sizes = Counter()
    for _, text, _, source in EDGE_CASE_DOCUMENTS:
        source_sizes[source] += len(split_words(text))
    report = mix.report()
    rows = report.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and not uses_python_udf(report)
    assert {row.source: row.source_size for row in rows} == dict(source_sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_redistributed_targets(source_sizes)
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in rows
    )
    assert collect_sorted_rows(
        queries.plan_standard_mix(odd.repartition(5)).report()
    ) == collect_sorted_rows(report)

    mixed = mix.documents(odd)
    assert mixed.columns == odd.columns
    assert collect_sorted_rows(mixed.select("doc_id")) == sort_rows(
        (row.doc_id,) for row in rows for _ in range(row.copies)
    )
