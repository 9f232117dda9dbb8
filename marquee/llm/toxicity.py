"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderators confirm toxic documents but rarely label non-toxic ones, so there are no negative examples.
Given the fraction of toxic documents in the corpus, unlabelled text can be used instead. The model
is fitted on a bounded sample; scoring is a single pass over the full texts, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import limit_arrow_batch_size, sample_texts, text_or_empty
from marquee.llm.kernels import positive_unlabelled
from marquee.llm.kernels.positive_unlabelled import Classifier
from marquee.llm.kernels.words import Vocabulary

THRESHOLD = 0.5


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 2_500,
    max_unlabelled: int = 10_000,
    bytes_per_document: int = 4_096,
) -> Classifier:
    """Fit a classifier on `confirmed` toxic documents and `unlabelled` ones, of which a fraction `prior` is toxic.

    Randomly samples at most `max_confirmed` and `max_unlabelled` full texts, capping each sample at its
    row limit times `bytes_per_document` bytes. If either is empty, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError(
            f"The share of toxic documents must lie between 0 and 1, not at {prior}."
        )
    confirmed_sample, unlabelled_sample = (
        sample_texts(docs, max_docs, max_docs * bytes_per_document).withColumn(
            "is_confirmed", F.lit(is_confirmed)
        )
        for docs, max_docs, is_confirmed in (
            (confirmed, max_confirmed, True),
            (unlabelled, max_unlabelled, False),
        )
    )

    def fit(sample: pa.Table) -> pa.Table:
        sorted_sample = sample.sort_by("lot")
        is_confirmed = pc.field("is_confirmed")
        texts = (
            sorted_sample.filter(predicate)["text"].combine_chunks()
            for predicate in (is_confirmed, ~is_confirmed)
        )
        vocabulary, weights = positive_unlabelled.fit(*texts, prior)
        return pa.table(
            {"features": [vocabulary.hashes.view(np.int64)], "weights": [weights]}
        )

    # Fit the bounded sample in a single task so that only the small model is collected to the driver.
    model_rows = (
        confirmed_sample.union(unlabelled_sample)
        .groupBy()
        .applyInArrow(fit, "features array<bigint>, weights array<double>")
        .collect()
    )
    if not model_rows:
        return positive_unlabelled.build_prior_classifier(prior)
    return Classifier(
        Vocabulary(np.array(model_rows[0].features, np.int64).view(np.uint64)),
        np.array(model_rows[0].weights),
    )


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 if score >= 0.5) for each input row.

    The score depends only on the text. A long text gets the score of its most toxic passage; null and
    empty texts score the same as texts with no informative words. Empty input gives an empty result.
    """
    scored = docs.select("doc_id", _toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.where(_toxicity_score(docs, model) < THRESHOLD)


def _toxicity_score(docs: DataFrame, model: Classifier) -> Column:
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    return predict_toxicity(text_or_empty())
