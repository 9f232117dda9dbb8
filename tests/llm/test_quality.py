import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marquee.llm import quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_brute_force_and_only_base_check_applies_without_enough_labels(
    spark, odd
):
    rng = random.Random(1)
    extra_rows = [
        (100 + n, "".join(rng.choices(["a ", "b# ", "a\n", "\n"], [8, 1, 2, 1], k=n)))
        for n in range(5, 90)
    ]
    docs = odd.unionByName(make_corpus(spark, extra_rows), allowMissingColumns=True)
    report = quality.check_quality(
        docs, spark.createDataFrame([(7, None), (7, 1), (None, 0)], LABEL_SCHEMA)
    )
    expected_metrics = [
        (row[0], *compute_expected_metrics(row[1]))
        for row in EDGE_CASE_DOCUMENTS + extra_rows
    ]
    assert collect_sorted_rows(report.drop("failed_rules")) == sort_rows(
        (*row, not row[-1]) for row in expected_metrics
    )
    assert not uses_python_udf(report)


def test_certified_ranks_match_exact_binomial_tail(spark):
    def compute_exact_rank(n: int) -> int:
        tail, rank = Fraction(0), 0
        while (
            tail := tail + math.comb(n, rank) * Fraction(19 ** (n - rank), 20**n)
        ) <= Fraction(1, 80):
            rank += 1
        return rank

    sample_sizes = [0, 1, 85, 86, 200, 1000, 20_000]
    ranks = F.transform(
        F.lit(sample_sizes), lambda n: quality.certified_ranks(n, 0.05, 1 / 80)
    )
    assert spark.range(1).select(ranks).first()[0] == list(
        map(compute_exact_rank, sample_sizes)
    )


def test_per_stratum_cutoffs_retain_high_quality_documents(spark):
    rng = random.Random(2)

    def make_document(doc_id: int) -> tuple:
        stratum = None if doc_id % 2 else "markup"
        symbol_rate = (0.3 if stratum else 0.0) + (0.35 if doc_id % 7 == 0 else 0.02)
        return (
            doc_id,
            " ".join(
                word + "**" * (rng.random() < symbol_rate)
                for word in generate_text(doc_id).split()
            ),
            stratum,
            "web",
        )

    docs = make_corpus(spark, list(map(make_document, range(2400))))
    labels = spark.createDataFrame(
        [(i, int(i % 7 > 0)) for i in range(1200)], LABEL_SCHEMA
    )
    unlabelled = [
        row
        for row in quality.check_quality(docs, labels).collect()
        if row.doc_id >= 1200
    ]
    for stratum in (0, 1):
        high_quality_retained = [
            row.kept
            for row in unlabelled
            if row.doc_id % 2 == stratum and row.doc_id % 7
        ]
        low_quality_retained = [
            row.kept
            for row in unlabelled
            if row.doc_id % 2 == stratum and not row.doc_id % 7
        ]
        assert sum(high_quality_retained) / len(high_quality_retained) >= 0.95
        assert sum(low_quality_retained) / len(low_quality_retained) <= 0.05


def test_rejects_short_word_repetitions_missed_by_base_check(spark):
    def make_text(doc_id: int) -> str:
        # Deliberately corrupt every tenth text by repeating each word five times.
        return " ".join(
            word
            for word in generate_text(doc_id, 60).split()
            for _ in range(1 if doc_id % 10 else 5)
        )

    docs = make_corpus(spark, [(i, make_text(i)) for i in range(800)])
    labels = spark.createDataFrame(
        [(i, int(i % 10 > 0)) for i in range(500)], LABEL_SCHEMA
    )
    unlabelled = quality.check_quality(docs, labels).where("doc_id >= 500").collect()
    assert all(
        "stutters" in row.failed_rules and not row.kept
        for row in unlabelled
        if not row.doc_id % 10
    )
    assert sum(row.base_failed for row in unlabelled) < 10
    assert sum(row.kept for row in unlabelled) >= 0.95 * 270


def test_retention_guarantee_holds_when_class_distributions_overlap(spark):
    metric_exprs = (
        f"int(pmod(xxhash64(id, '{rule}'), 700) + 300 * (id % 2)) AS {rule}"
        for rule in quality.RULES
    )
    metrics = spark.range(40_000).selectExpr(
        "id AS doc_id", "id DIV 1000 AS stratum", "false AS base_failed", *metric_exprs
    )
    labels = metrics.selectExpr("doc_id", "1 - doc_id % 2 AS quality")
    retention_rates = dict.fromkeys(range(40), 1.0)
    for row in quality.calibrate_cutoffs(metrics, labels).collect():
        retention_rates[row.stratum] *= min(row.cutoff / 700, 1)
    assert min(retention_rates.values()) >= 0.95
    assert sum(retention_rates.values()) / 40 == pytest.approx(0.98, abs=0.015)


def test_empty_corpus_returns_no_rows(spark, empty):
    assert (
        quality.check_quality(empty, spark.createDataFrame([], LABEL_SCHEMA)).collect()
        == []
    )
