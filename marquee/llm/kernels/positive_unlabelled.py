"""A linear text classifier trained by non-negative positive-unlabelled learning (Kiryo et al., 2017).

Each text is split into overlapping passages. A passage's logit is the sum of its word and stem
weights divided by the square root of its length, plus a bias. Logits are max-pooled over passages,
so a long clean body or preamble does not dilute the prediction.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.llm.kernels.descent import adam, sigmoid
from marquee.llm.kernels.words import Vocabulary, TokenizedTexts, slabs

STEM_BYTES = (4, 5, 6, 7, 9)
PASSAGE_STRIDE = 128
# Smoothing term added to the passage length to limit the influence of a single word in a very short text.
LENGTH_PRIOR = 16


class PassageMatrix(NamedTuple):
    """A sparse passage-by-feature matrix with one entry per occurrence. `first` indexes each text's first passage."""

    passage: np.ndarray
    feature: np.ndarray
    scale: np.ndarray
    first: np.ndarray

    def logits(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and the index of its highest-scoring passage. The last weight is the bias."""
        if not len(self.first):
            return np.zeros(0), self.first
        scores = (
            np.bincount(self.passage, weights[self.feature], len(self.scale))
            * self.scale
        )
        max_scores = np.maximum.reduceat(scores, self.first)
        max_indices = np.flatnonzero(
            scores == np.repeat(max_scores, np.diff(self.first, append=len(scores)))
        )
        return (
            max_scores + weights[-1],
            max_indices[np.searchsorted(max_indices, self.first)],
        )

    def gradient(
        self, logit_grad: np.ndarray, top_passages: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Backpropagate the loss gradient from the text logits to the weights."""
        passage_grad = np.zeros(len(self.scale))
        passage_grad[top_passages] = logit_grad * self.scale[top_passages]
        return np.append(
            np.bincount(self.feature, passage_grad[self.passage], n_features),
            logit_grad.sum(),
        )


class Classifier(NamedTuple):
    """A linear classifier holding the selected features and their weights, with the bias last."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1. A score of 0.5 or higher indicates a positive."""
        return pa.array(
            sigmoid(vectorize_passages(texts, self.vocabulary).logits(self.weights)[0])
        )


def build_prior_classifier(prior: float) -> Classifier:
    """Build a constant classifier that predicts the class prior for every text."""
    return Classifier(
        Vocabulary(np.zeros(0, np.uint64)), np.array([np.log(prior / (1 - prior))])
    )


def fit(
    positives: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    l2_penalty: float = 1e-6,
    n_steps: int = 150,
) -> Classifier:
    """Minimise prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)) under the sigmoid loss.

    The second term estimates the risk on negatives, which have no labels. An estimate over half a standard error
    below zero indicates overfitting to the positives, so that step performs gradient ascent on this term alone.
    """
    if not len(positives) or not len(unlabelled):
        return build_prior_classifier(prior)
    vocabulary, lift = _select_features(positives, unlabelled, prior)
    x_positive = vectorize_passages(positives, vocabulary)
    x_unlabelled = vectorize_passages(unlabelled, vocabulary)
    tolerance = 0.5 * np.sqrt(prior * (1 - prior) / len(unlabelled))

    def compute_positive_rate_and_grad(
        matrix: PassageMatrix, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits, top_passages = matrix.logits(weights)
        scores = sigmoid(logits)
        return scores.mean(), matrix.gradient(
            scores * (1 - scores) / len(scores), top_passages, len(vocabulary)
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        recall, recall_grad = compute_positive_rate_and_grad(x_positive, weights)
        positive_rate, positive_rate_grad = compute_positive_rate_and_grad(
            x_unlabelled, weights
        )
        negative_risk = positive_rate - prior * recall
        negative_risk_grad = positive_rate_grad - prior * recall_grad
        grad = (
            -negative_risk_grad
            if negative_risk < -tolerance
            else negative_risk_grad - prior * recall_grad
        )
        return grad + l2_penalty * weights

    # The loss is non-convex, so initialise the weights such that a few high-lift words make a passage positive.
    initial_weights = np.append(15 * lift**2, -4.0)
    learning_rates = np.append(np.full(len(lift), 0.3), 0.05)
    return Classifier(
        vocabulary, adam(compute_gradient, initial_weights, n_steps, learning_rates)
    )


def vectorize_passages(texts: pa.Array, vocabulary: Vocabulary) -> PassageMatrix:
    """Build the passage feature matrix. Texts are split into segments, and each adjacent pair forms a passage."""
    parts, passage_offset = [], 0
    for batch in slabs(texts):
        tokens = TokenizedTexts(batch)
        n_passages = np.maximum(tokens.counts // PASSAGE_STRIDE - 1, 1)
        starts = passage_offset + np.cumsum(n_passages) - n_passages
        token_indices, features = _find_feature_occurrences(tokens, vocabulary)
        row = tokens.row[token_indices]
        position = token_indices - (np.cumsum(tokens.counts) - tokens.counts)[row]
        segment = position * (n_passages[row] + 1) // tokens.counts[row]
        in_first_half = segment < n_passages[row]
        in_second_half = segment > 0
        passages = np.concatenate(
            [
                (starts[row] + segment)[in_first_half],
                (starts[row] + segment - 1)[in_second_half],
            ]
        )
        scale = np.repeat(
            (2 * tokens.counts / (n_passages + 1) + LENGTH_PRIOR) ** -0.5, n_passages
        )
        parts.append(
            (
                passages,
                np.concatenate([features[in_first_half], features[in_second_half]]),
                scale,
                starts,
            )
        )
        passage_offset += n_passages.sum()
    return PassageMatrix(*map(np.concatenate, zip(*parts)))


def _extract_features(
    tokens: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(tokens.row)), tokens.hashes()
    yield from map(tokens.stems, STEM_BYTES)


def _find_feature_occurrences(
    tokens: TokenizedTexts, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and feature index of each occurrence of an in-vocabulary feature."""
    matches = [
        (indices, *vocabulary.find(hashes))
        for indices, hashes in _extract_features(tokens)
    ]
    return np.concatenate(
        [indices[hits] for indices, hits, _ in matches]
    ), np.concatenate([ids for *_, ids in matches])


def _distinct_features_per_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted feature hashes of each batch, deduplicated within each text."""
    for batch in slabs(texts):
        tokens = TokenizedTexts(batch)
        token_indices, hashes = map(np.concatenate, zip(*_extract_features(tokens)))
        order = np.argsort(hashes + tokens.row[token_indices].view(np.uint64))
        hashes = hashes[order]
        rows = tokens.row[token_indices[order]]
        yield hashes[
            (np.diff(hashes, prepend=~hashes[:1]) != 0)
            | (np.diff(rows, prepend=-1) != 0)
        ]


def _select_features(
    positives: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    min_z: float = 3.5,
    min_lift: float = 0.4,
) -> tuple[Vocabulary, np.ndarray]:
    """Return the features that are significantly more frequent among positives, and their lift.

    By Bayes' rule, a text with the feature is positive with probability prior * P(feature | positive) /
    P(feature). Lift rescales this probability so that the prior maps to 0 and certainty to 1.
    """
    hashes, positive_counts = np.unique(
        np.concatenate(list(_distinct_features_per_text(positives))), return_counts=True
    )
    candidates = Vocabulary(hashes[positive_counts > 2])
    positive_counts = positive_counts[positive_counts > 2]
    unlabelled_counts = sum(
        np.bincount(candidates.find(h)[1], minlength=len(candidates))
        for h in _distinct_features_per_text(unlabelled)
    )
    share = len(positives) / (len(positives) + len(unlabelled))
    z = (positive_counts - share * (positive_counts + unlabelled_counts)) / np.sqrt(
        share * (1 - share) * (positive_counts + unlabelled_counts)
    )
    precision = (
        prior
        * positive_counts
        / len(positives)
        * len(unlabelled)
        / (unlabelled_counts + 1)
    )
    lift = ((precision - prior) / (1 - prior)).clip(0, 1)
    is_selected = (z >= min(min_z, 0.7 * z.max(initial=0))) & (lift >= min_lift)
    return Vocabulary(candidates.hashes[is_selected]), lift[is_selected]
