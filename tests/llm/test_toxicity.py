import random

import pytest

from marquee.llm import queries, toxicity
from marquee.llm.corpus import read_labels
from tests.llm.support import make_corpus, generate_text, collect_sorted_rows

# Synthetic placeholders for toxic words.
INSULTS = ["zorkle", "zorkling", "blarg", "snivelpox"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [
        (i, generate_text(i) if i % 5 else generate_toxic_text(i))
        for i in range(100, 700)
    ]
    return toxicity.fit_toxicity_model(
        make_corpus(spark, [(i, generate_toxic_text(i)) for i in range(60)]),
        make_corpus(spark, unlabelled),
        0.2,
    )


def test_classifies_unseen_documents_without_negative_examples(spark, model):
    docs = make_corpus(
        spark,
        [
            (i, generate_toxic_text(i) if i % 2 else generate_text(i))
            for i in range(1000, 1200)
        ],
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in toxicity.score_toxicity(docs, model).collect()
    )


def test_drops_long_document_with_toxic_suffix_and_retains_edge_cases(
    spark, odd, model
):
    toxic_docs = make_corpus(
        spark, [(99, generate_text(1, 50_000) + " “Zorkle”, BLARG! snivelpox")]
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic_documents(odd.unionByName(toxic_docs, True), model)
    ) == collect_sorted_rows(odd)
    assert all(
        0 <= row.score < 0.5 for row in toxicity.score_toxicity(odd, model).collect()
    )


def test_scores_equal_prior_without_positive_examples(odd, empty):
    untrained_model = toxicity.fit_toxicity_model(empty, odd, 0.1)
    assert all(
        row.score == pytest.approx(0.1)
        for row in toxicity.score_toxicity(odd, untrained_model).collect()
    )
    assert toxicity.score_toxicity(empty, untrained_model).collect() == []


def test_held_out_recall_and_precision_on_sample_corpus(spark, sample_data):
    source = str(sample_data / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, source)
        .where("held_out")
        .join(read_labels(spark, source), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
