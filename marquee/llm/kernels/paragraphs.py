"""Licence detection in paragraphs using multinomial logistic regression on word n-grams and template matching."""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.kernels.descent import adam
from marquee.llm.kernels.words import (
    GOLDEN_RATIO_64,
    Vocabulary,
    TokenizedTexts,
    mix64,
    slabs,
)

NO_LICENCE, UNKNOWN = 0, 1
MAX_NGRAM_LENGTH = 3
# A paragraph must share roughly this many bigrams with a longer template to count as a partial match.
MIN_SHARED_BIGRAMS = 6
NOTICE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "match": pa.float64(),
    }
)


class Notice(NamedTuple):
    """A text span classified as a licence notice."""

    start: int
    end: int
    family: str
    probability: float
    match: float


class Presence(NamedTuple):
    """A sparse binary paragraph-by-n-gram matrix, sorted by paragraph."""

    row: np.ndarray
    feature: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, paragraphs: pa.Array, vocabulary: Vocabulary) -> "Presence":
        """Build the matrix from each paragraph's in-vocabulary n-grams."""
        matches = (
            (rows, *vocabulary.find(ngrams))
            for rows, ngrams in TokenizedTexts(paragraphs).ngrams(MAX_NGRAM_LENGTH)
        )
        entries = np.sort(
            np.concatenate(
                [rows[indices] << 32 | features for rows, indices, features in matches]
            )
        )
        entries = entries[np.diff(entries, prepend=-1) != 0]
        return cls(entries >> 32, entries & 0xFFFFFFFF, len(paragraphs))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return a row of class logits for each paragraph. The last row of `weights` is the bias."""
        return (
            _grouped_sums(self.row, weights.take(self.feature, axis=0), self.n_rows)
            + weights[-1]
        )


class ParagraphModel(NamedTuple):
    """A licence classifier with per-family templates. The classes are no licence, unknown, and each licence family.

    A family predicted with probability below `abstain_below` is reported as unknown.
    """

    classes: list[str]
    vocabulary: Vocabulary
    weights: np.ndarray
    abstain_below: float
    templates: dict[str, list[str]]

    def notices(self, texts: pa.Array, min_match: float) -> pa.Array:
        """Detect single-line and line-wrapped licence notices in each text, with their best template match scores."""
        results: list[list[Notice]] = []
        for batch in slabs(texts):
            line_lists = pc.split_pattern(batch, "\n")
            lines = line_lists.flatten()
            rows = line_lists.value_parent_indices().to_numpy()
            starts = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
            starts = starts[:-1] - starts[line_lists.offsets.to_numpy()[rows]]
            candidates_by_row: list[list[tuple[range, Notice]]] = [
                [] for _ in range(len(batch))
            ]
            for n_lines, (first_lines, paragraphs) in enumerate(
                self._paragraphs(lines, rows), 1
            ):
                probs = softmax(
                    Presence.of(paragraphs, self.vocabulary).logits(self.weights)
                )
                for i in np.flatnonzero(probs[:, NO_LICENCE] < 0.5):
                    line = first_lines[i]
                    paragraph = paragraphs[i].as_py()
                    notice = Notice(
                        starts[line],
                        starts[line] + len(paragraph),
                        *self._verdict(paragraph, probs[i])
                    )
                    candidates_by_row[rows[line]].append(
                        (range(line, line + n_lines), notice)
                    )
            results += [
                _merge_notices(candidates, min_match)
                for candidates in candidates_by_row
            ]
        return pa.array(results, pa.list_(NOTICE_TYPE))

    def _paragraphs(
        self, lines: pa.Array, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the first-line indices and text of candidate paragraphs spanning one line, then two, and so on.

        Lines are joined if the bigram across the break is in the vocabulary, which includes all template bigrams.
        A candidate grows until its inner lines are as long as the longest template, when no template can span it.
        """
        first_lines = np.arange(len(lines))
        paragraphs = lines
        tokens = TokenizedTexts(lines)
        hashes = tokens.hashes()
        ends = np.cumsum(tokens.counts)
        is_wrapped = np.zeros(len(lines), bool)
        breaks = np.flatnonzero(
            (rows[:-1] == rows[1:]) & (tokens.counts[:-1] > 0) & (tokens.counts[1:] > 0)
        )
        matched, _ = self.vocabulary.find(
            mix64(hashes[ends[breaks] - 1] * GOLDEN_RATIO_64 + hashes[ends[breaks]])
        )
        is_wrapped[breaks[matched]] = True
        max_words = TokenizedTexts(
            pa.array(sum(self.templates.values(), []))
        ).counts.max()
        last_lines = first_lines
        while len(first_lines):
            yield first_lines, paragraphs
            can_extend = is_wrapped[last_lines] & (
                ends[last_lines] - ends[first_lines] < max_words
            )
            first_lines = first_lines[can_extend]
            last_lines = last_lines[can_extend] + 1
            parts = paragraphs.filter(can_extend), lines.take(last_lines)
            paragraphs = pc.binary_join_element_wise(
                *parts, pa.scalar("\n", lines.type)
            )

    def _verdict(self, paragraph: str, probs: np.ndarray) -> tuple[str, float, float]:
        label = UNKNOWN + probs[UNKNOWN:].argmax()
        if label == UNKNOWN or probs[label] < self.abstain_below:
            return self.classes[UNKNOWN], float(1 - probs[NO_LICENCE]), 0.0
        family = self.classes[label]
        return (
            family,
            float(probs[label]),
            max(
                bigram_overlap(paragraph, template)
                for template in self.templates[family]
            ),
        )


def build_ngram_vocabulary(texts: pa.Array) -> Vocabulary:
    """Build a vocabulary of all n-grams in the texts."""
    return Vocabulary(
        np.concatenate(
            [ngrams for _, ngrams in TokenizedTexts(texts).ngrams(MAX_NGRAM_LENGTH)]
        )
    )


def fit(
    paragraphs: pa.Array,
    labels: np.ndarray,
    vocabulary: Vocabulary,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised log loss."""
    examples = Presence.of(paragraphs, vocabulary)
    n_classes = labels.max() + 1
    feature_order = np.argsort(examples.feature)
    targets = np.eye(n_classes, dtype=np.float32)[labels]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (softmax(examples.logits(weights)) - targets) / len(labels)
        grad = _grouped_sums(
            examples.feature[feature_order],
            errors[examples.row[feature_order]],
            len(weights),
        )
        grad[:-1] += l2_penalty * weights[:-1]
        grad[-1] = errors.sum(axis=0)
        return grad

    return adam(
        compute_gradient,
        np.zeros((len(vocabulary) + 1, n_classes), np.float32),
        n_steps=100,
        rate=0.4,
    )


def calibrate(
    logits: np.ndarray, labels: np.ndarray, miss_rate: float
) -> tuple[float, float]:
    """Return the temperature that minimises log loss on held-out examples, and the abstention threshold.

    At that threshold, at most a fraction `miss_rate` of unknown licences is misclassified as a known family.
    """
    rows = np.arange(len(labels))
    temperature = min(
        np.geomspace(0.25, 4, 33),
        key=lambda t: -np.log(softmax(logits / t)[rows, labels] + 1e-9).sum(),
    )
    max_family_probs = softmax(logits / temperature)[
        labels == UNKNOWN, UNKNOWN + 1 :
    ].max(axis=1)
    return float(temperature), float(
        np.nextafter(np.quantile(max_family_probs, 1 - miss_rate, method="higher"), 1)
    )


def bigram_overlap(paragraph: str, template: str) -> float:
    """Return the fraction of the shorter text's bigrams found in the other. Single-word templates use unigrams."""
    terms, template_terms = (
        re.findall(r"[^\W_]+", text.lower()) for text in (paragraph, template)
    )
    if len(template_terms) > 1:
        terms = zip(terms, terms[1:])
        template_terms = zip(template_terms, template_terms[1:])
    terms = set(terms)
    template_terms = set(template_terms)
    return len(terms & template_terms) / min(
        len(template_terms), max(len(terms), MIN_SHARED_BIGRAMS)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _merge_notices(
    candidates: list[tuple[range, Notice]], min_match: float
) -> list[Notice]:
    """Merge a text's overlapping candidate notices, which must be ordered by ascending line count.

    A candidate is confirmed if its match score is at least `min_match`. Overlapping confirmed candidates of the
    same family are merged, except that one fully containing another is dropped. An unconfirmed candidate is kept
    only if it shares no lines with another notice.
    """
    confirmed: list[Notice] = []
    stops_by_family: dict[str, dict[int, int]] = defaultdict(dict)
    covered_lines: set[int] = set()
    for lines, notice in candidates:
        stops = stops_by_family[notice.family]
        if notice.match >= min_match and not any(
            stops[line] <= lines.stop for line in lines if line in stops
        ):
            stops[lines.start] = lines.stop
            confirmed.append(notice)
            covered_lines.update(lines)
    merged: list[Notice] = []
    for notice in sorted(confirmed, key=lambda notice: (notice.family, notice.start)):
        if (
            merged
            and merged[-1].family == notice.family
            and notice.start < merged[-1].end
        ):
            best = max(
                merged[-1],
                notice,
                key=lambda notice: (notice.match, notice.probability),
            )
            merged[-1] = best._replace(start=merged[-1].start, end=notice.end)
        else:
            merged.append(notice)
    for lines, notice in candidates:
        if covered_lines.isdisjoint(lines):
            merged.append(notice)
            covered_lines.update(lines)
    return sorted(merged)


def _grouped_sums(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sums[groups[starts]] = np.add.reduceat(rows, starts)
    return sums
