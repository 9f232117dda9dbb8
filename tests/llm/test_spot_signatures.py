import random

import pytest
import regex

from marquee.llm import spot_signatures
from marquee.llm.expressions import COMMON_WORDS
from marquee.llm.spot_signatures import SpotSignatures
from tests.llm.brute_force import label_connected_components
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
)


def compute_expected_signatures(
    text: str | None, chain_length: int = 2, distance: int = 1
) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    signatures = set()
    for position, word in enumerate(words):
        if word in COMMON_WORDS:
            content_words = [
                candidate
                for candidate in words[position : position + 60]
                if candidate not in COMMON_WORDS
            ]
            signatures.add(
                (word, *content_words[distance - 1 :: distance][:chain_length])
            )
    return signatures or {tuple(words)}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left) + len(right) - len(left & right))


@pytest.mark.parametrize("shape", [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(odd, shape):
    docs = odd.selectExpr("*", "concat('Menu | ', left(text, 400), ' of the') AS cut")
    similarities = spot_signatures.compare_versions(
        docs, ["cut"], spots=SpotSignatures(COMMON_WORDS, *shape)
    )
    assert not uses_python_udf(similarities)
    for row in similarities.collect():
        original_signatures = compute_expected_signatures(row.text, *shape)
        assert len(row.fingerprint) == len(original_signatures)
        assert row.near_cut == pytest.approx(
            jaccard(original_signatures, compute_expected_signatures(row.cut, *shape))
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_duplicate_clusters_match_brute_force(spark, odd, threshold):
    rng, extra_rows = random.Random(5), []
    for group_id in range(12):
        words = generate_text(100 + group_id, 20 + 12 * group_id).split()
        for _ in range(15):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(6)] = generate_text(
                rng.randrange(10**6), rng.randrange(12)
            ).split()
            extra_rows.append((rng.randrange(100, 10**9), " ".join(words)))
    ids, signature_sets = zip(
        *(
            (row[0], compute_expected_signatures(row[1]))
            for row in EDGE_CASE_DOCUMENTS + extra_rows
        )
    )
    cluster_labels = label_connected_components(
        ids, signature_sets, lambda left, right: jaccard(left, right) >= threshold
    )
    docs = odd.unionByName(make_corpus(spark, extra_rows), allowMissingColumns=True)
    expected = sort_rows(zip(ids, map(len, signature_sets), cluster_labels))
    assert (
        collect_sorted_rows(spot_signatures.cluster_duplicates(docs, threshold))
        == expected
    )


def test_empty_corpus_returns_no_rows(empty):
    assert spot_signatures.cluster_duplicates(empty).collect() == []
