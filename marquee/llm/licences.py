"""Detect licence notices in documents.

A classifier labels each paragraph (a line, or several lines of wrapped licence text) with a licence
family, "unknown" or "none". It is trained on public licence texts mixed with paragraphs from the
corpus. A prediction is confirmed only if the paragraph also matches one of that family's
templates. Scanning is a single pass over the full texts, with no shuffle.
"""

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import (
    limit_arrow_batch_size,
    collect_texts,
    sample_texts,
    text_or_empty,
)
from marquee.llm.kernels import paragraphs
from marquee.llm.kernels.paragraphs import ParagraphModel, Presence
from marquee.llm.licence_texts import (
    HARD_NEGATIVES,
    NAMES,
    NOTICE_TEMPLATES,
    OTHER_NAMES,
    PASSAGES,
)

TEMPLATES = {
    family: NAMES.get(family, []) + PASSAGES.get(family, [])
    for family in sorted(NAMES | PASSAGES)
}
CLASSES = ["none", "unknown", *TEMPLATES]
# Corpus paragraphs containing these terms may be notices, so they are excluded from the negative examples.
LEGAL_TERM_PATTERN = re.compile(
    r"licen[cs]|copyright|rights|rechte|droits|derechos|permission|warrant|redistrib",
    re.I,
)
# Licence names with the identifying word removed.
GENERIC_NAMES = [
    "",
    "License",
    "License, Version 2.0",
    "Public License 2.0",
    "Public Licence, v. 3.0",
    "Software License",
]
WRAPPED_LINE_WORDS = 12


def fit_licence_model(
    docs: DataFrame,
    max_documents: int = 400,
    max_bytes: int = 2**20,
    miss_rate: float = 0.05,
    seed: int = 0,
) -> ParagraphModel:
    """Train and calibrate the classifier, using a bounded sample of `docs` (which may be empty) as negative examples.

    Calibration uses newly generated examples, including unknown licences held out from training.
    At most a fraction `miss_rate` of those is misclassified as a known family.
    """
    texts = collect_texts(
        sample_texts(docs, max_documents, max_bytes, seed)
    ).to_pylist()
    negative_lines = [
        line
        for text in texts
        for line in text.split("\n")
        if not LEGAL_TERM_PATTERN.search(line)
    ]
    rng = random.Random(seed)

    def build_dataset(
        unknown_names: list[str], background: list[str], n_variants: int
    ) -> tuple[pa.Array, np.ndarray]:
        examples, labels = zip(
            *_generate_examples(unknown_names, background or [""], n_variants, rng)
        )
        return pa.array(examples), np.array([CLASSES.index(label) for label in labels])

    vocabulary = paragraphs.build_ngram_vocabulary(
        pa.array([text for text, _ in _generate_licence_texts(OTHER_NAMES[::2], rng)])
    )
    weights = paragraphs.fit(
        *build_dataset(OTHER_NAMES[::2], negative_lines[::2], 2), vocabulary
    )
    held_out, labels = build_dataset(OTHER_NAMES[1::2], negative_lines[1::2], 1)
    logits = Presence.of(held_out, vocabulary).logits(weights)
    temperature, abstain_threshold = paragraphs.calibrate(logits, labels, miss_rate)
    return ParagraphModel(
        CLASSES, vocabulary, weights / temperature, abstain_threshold, TEMPLATES
    )


def scan_licences(
    docs: DataFrame, model: ParagraphModel, min_match: float = 0.8
) -> DataFrame:
    """Return one row per input row, with doc_id and its `notices` in order of appearance.

    Each notice has start and end offsets in code points, a family or "unknown", the calibrated probability
    of that family (for "unknown", of being any licence), its best template match score from 0 to 1, and a
    confirmed flag set if that score reaches `min_match`. Ties go to the first class. Null and empty
    texts have no notices, duplicate rows get identical notices, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(
        "array<struct<start: int, end: int, family: string, probability: double, match: double>>"
    )
    def detect_notices(texts: pa.Array) -> pa.Array:
        return model.notices(texts, min_match)

    flagged_notices = F.transform(
        "notices",
        lambda notice: notice.withField("confirmed", notice["match"] >= min_match),
    )
    return docs.select(
        "doc_id", detect_notices(text_or_empty()).alias("notices")
    ).withColumn("notices", flagged_notices)


def _generate_examples(
    unknown_names: list[str], background: list[str], n_variants: int, rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield labelled background lines, then licence texts randomly augmented with word dropout and background text."""
    yield from ((line, "none") for line in background)
    for text, label in _generate_licence_texts(unknown_names, rng):
        for _ in range(n_variants):
            words = text.split()
            if len(words) > 8 and rng.random() < 0.2:
                del words[rng.randrange(len(words))]
            if rng.random() < 0.4:
                words.insert(rng.choice([0, len(words)]), rng.choice(background))
            yield " ".join(words), label


def _generate_licence_texts(
    unknown_names: list[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    for family, names in (NAMES | {"unknown": unknown_names}).items():
        yield from (
            (template.format(name), family)
            for name in names
            for template in NOTICE_TEMPLATES
        )
        yield from ((name, family) for name in names if " " in name)
    yield from (
        (template.format(name), "unknown")
        for name in GENERIC_NAMES
        for template in NOTICE_TEMPLATES[:-1]
    )
    for family, passages in (PASSAGES | {"none": HARD_NEGATIVES}).items():
        for words in map(str.split, passages):
            # Licence files are hard-wrapped, so a line may contain any span of a passage.
            starts = [
                rng.randrange(max(len(words) - WRAPPED_LINE_WORDS, 0) + 1)
                for _ in NOTICE_TEMPLATES
            ]
            yield from (
                (" ".join(words[start : start + WRAPPED_LINE_WORDS]), family)
                for start in starts
            )
            yield " ".join(words), family
            # A single word is not evidence of a licence, so label it as a negative.
            yield from ((word, "none") for word in words)
