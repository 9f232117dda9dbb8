"""Credential detection and redaction.

Regular expressions detect secrets with known formats. To find the rest, every long token is scored by
two character-level Markov chains, one for random strings and one for ordinary identifiers, and is flagged
if the log-likelihood ratio favours the first. Scanning is a single projection with no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import sample_texts, text_or_empty
from marquee.llm.expressions import json_literal, let, prefix_scan
from marquee.operators.joins import union_all

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = r"[0-9a-f]{32,}"
TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
SECRET_KINDS = ["assign", "access", "hex", "random"]

# A space marks the start and end of a token.
MARKOV_STATES = string.ascii_letters + string.digits + "+/_- "
N_CODES = 128

# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
]
# Common words in source code identifiers, paths and URLs.
CODE_WORDS = """
    account add application array async backup base buffer build by cache check class client column com config
    connection context controller count create current data database date default delete display document download
    error event exception execute factory field file filter find format from function get group handler header http id
    image index info input instance interface item java job json key length library list load local lock log manager
    map max message method model module name network new next number object option output package page parameter parse
    path process project property provider public query queue read request resource response result run schema search
    server service session set settings size source start state status stream string system table task test text
    thread time type update user util value version view window work write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each transition between ASCII codes.

    A token of at least `min_length` characters is a secret if its summed log ratio reaches `threshold`.
    The default requires odds of 10,000 to 1, since long ordinary tokens are far more common than keys.
    """

    log_ratios: list[float]
    threshold: float = math.log(10_000)
    min_length: int = 16

    def log_ratio(self, token: Column) -> Column:
        """Return ln P(token | random) - ln P(token | ordinary)."""
        lookup = json_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(lookup, transition),
        )


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.01
) -> RandomnessModel:
    """Fit both Markov chains to labelled samples with the columns token and is_random.

    Transition probabilities are mixed with a uniform distribution of weight `smoothing`, so no single unseen
    transition dominates. Rows with a null are ignored. A model fitted on no samples detects nothing.
    """
    bigrams = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", F.explode(_encode_transitions(F.col("token")))
    )
    counts = Counter(
        {
            (is_random, bigram): n
            for is_random, bigram, n in bigrams.groupBy(*bigrams.columns)
            .count()
            .collect()
        }
    )
    state_totals: Counter[tuple[bool, int]] = Counter()
    for (is_random, bigram), n in counts.items():
        state_totals[is_random, bigram // N_CODES] += n

    def log_probability(is_random: bool, bigram: int) -> float:
        uniform = 1 / len(MARKOV_STATES)
        observed = (counts[is_random, bigram] + uniform) / (
            state_totals[is_random, bigram // N_CODES] + 1
        )
        return math.log((1 - smoothing) * observed + smoothing * uniform)

    log_ratios = (
        log_probability(True, bigram) - log_probability(False, bigram)
        for bigram in range(N_CODES**2)
    )
    return RandomnessModel([round(ratio, 4) for ratio in log_ratios])


def build_labelled_tokens(
    docs: DataFrame, max_documents: int = 500, max_bytes: int = 4 * 2**20
) -> DataFrame:
    """Build weakly labelled training data for `fit_randomness_model` from a bounded sample of the corpus.

    Regex matches and synthetic strings from common key alphabets are labelled random. All other tokens
    are labelled ordinary, as are numbers and identifiers generated from corpus words or `CODE_WORDS`.
    """
    spark = docs.sparkSession
    sample = sample_texts(docs, max_documents, max_bytes)
    text = F.col("text")
    matched_secrets = sample.select(
        F.explode(_find_pattern_spans(text)["value"]).alias("token")
    )
    clean_text = F.regexp_replace(
        text, f"{ACCESS_KEY_PATTERN}|{LONG_HEX_PATTERN}|{ASSIGNMENT_PATTERN}", " "
    )
    corpus_words = sample.select(
        F.regexp_extract_all(clean_text, F.lit(f"{TOKEN_CHAR_PATTERN}+"), 0).alias(
            "words"
        )
    )
    code_words = _random_sequences(
        spark, F.lit(CODE_WORDS), n_sequences=500, length=100
    ).toDF("words")
    tokens = corpus_words.union(code_words).select(
        F.explode(F.concat("words", _build_identifiers(F.col("words")))).alias("token")
    )
    negatives = tokens.union(
        spark.range(5_000).selectExpr("right(string(xxhash64(id)), int(id % 18) + 1)")
    )

    alphabet = F.split(
        F.get(F.lit(KEY_ALPHABETS), (F.col("id") % len(KEY_ALPHABETS)).cast("int")), ""
    )
    synthetic_keys = _random_sequences(
        spark, alphabet, n_sequences=14_000, length=32
    ).toDF("characters")
    positives = matched_secrets.union(
        synthetic_keys.select(F.array_join("characters", ""))
    )
    return union_all(
        positives.withColumn("is_random", F.lit(True)),
        negatives.withColumn("is_random", F.lit(False)),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_assignments: bool = False
) -> DataFrame:
    """Return doc_id and spans per input row, where spans is an array of (kind, start, end) sorted by start, then kind.

    Offsets are zero-based, end-exclusive and in code points. The kinds are assign (a value assigned to a
    password, token or key), access (an access key id), hex (32 or more hex digits) and random (a token
    detected only by the model). Spans of different kinds may overlap. Null and empty texts have no
    spans. Texts are scanned in full regardless of length. Empty input returns no rows.

    With `whole_assignments`, an assign span starts at the variable name instead of the value.
    """

    def to_output_span(span: Column) -> Column:
        kind = F.get(F.lit(SECRET_KINDS), span["kind"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.select(
        "doc_id",
        F.transform(
            _find_spans(text_or_empty(), model, whole_assignments), to_output_span
        ).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with `mask`, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        def rebuild_text(characters: Column, max_ends: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(characters, start + 1, end - start), "")

            def mask_segment(span: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                return F.when(
                    span["start"] >= prev_end,
                    F.concat(slice_text(prev_end, span["start"]), F.lit(mask)),
                )

            suffix = slice_text(F.array_max(max_ends), F.size(characters))
            return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

        ends = prefix_scan(spans["end"], F.greatest)
        redacted = let(
            F.split("text", ""),
            lambda characters: let(
                ends, lambda max_ends: rebuild_text(characters, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(_find_spans(text_or_empty(), model), redact_spans)
    )


def _find_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return all regex and model detections as a sorted array of (start, kind index, end, value)."""
    tokens = _matches(
        text, f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{model.min_length},}}"
    )
    flagged_tokens = F.filter(
        tokens, lambda token: model.log_ratio(token["value"]) >= model.threshold
    )

    def pack_span(match: Column) -> Column:
        return F.shiftleft(match["end"].cast("long"), 32) + F.length(match["value"])

    def unpack_span(packed: Column) -> Column:
        end = F.shiftright(packed, 32).cast("int")
        length = (packed % 2**32).cast("int")
        return _make_span("random", end - length, end, F.lit(None).cast("string"))

    def add_model_spans(pattern_spans: Column) -> Column:
        model_only = F.array_except(
            F.transform(flagged_tokens, pack_span),
            F.transform(pattern_spans, pack_span),
        )
        return F.sort_array(
            F.concat(pattern_spans, F.transform(model_only, unpack_span))
        )

    return let(_find_pattern_spans(text, whole_matches), add_model_spans)


def _find_pattern_spans(text: Column, whole_matches: bool = False) -> Column:
    def extract_spans(kind: str, pattern: str, group: int = 0) -> Column:
        def match_to_span(match: Column) -> Column:
            value = F.regexp_extract(match["value"], pattern, group)
            span_text = match["value"] if whole_matches else value
            return _make_span(
                kind, match["end"] - F.length(span_text), match["end"], value
            )

        return F.transform(_matches(text, pattern), match_to_span)

    assignments = F.filter(
        extract_spans("assign", ASSIGNMENT_PATTERN, 2),
        lambda s: F.length(s["value"]) >= MIN_ASSIGNED_LENGTH,
    )
    return F.concat(
        assignments,
        extract_spans("access", ACCESS_KEY_PATTERN),
        extract_spans("hex", LONG_HEX_PATTERN),
    )


def _make_span(kind: str, start: Column, end: Column, value: Column) -> Column:
    kind_index = F.lit(SECRET_KINDS.index(kind))
    return F.struct(
        start.alias("start"),
        kind_index.alias("kind"),
        end.alias("end"),
        value.alias("value"),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return each match as (value, end). Spark provides no offsets, so they are prefix sums of match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition (bigram) in a token as a single integer."""
    characters = F.split(F.concat(F.lit(" "), token, F.lit(" ")), "")
    return let(
        F.transform(
            characters,
            lambda character: F.least(F.ascii(character), F.lit(N_CODES - 1)),
        ),
        lambda codes: F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: F.get(codes, i) * N_CODES + code,
        ),
    )


def _build_identifiers(words: Column) -> Column:
    """Join each word and the next two into an identifier, cycling through common naming conventions."""

    def build_identifier(_: Column, i: Column) -> Column:
        phrase = F.lower(
            F.concat_ws(" ", *(F.get(words, i + offset) for offset in range(3)))
        )
        styles = [
            (F.initcap(phrase), ""),
            (phrase, "_"),
            (F.upper(phrase), "_"),
            (phrase, "-"),
            (phrase, "/"),
        ]
        style_index = i % len(styles)
        return F.coalesce(
            *(
                F.when(style_index == n, F.replace(cased, F.lit(" "), F.lit(sep)))
                for n, (cased, sep) in enumerate(styles)
            )
        )

    return F.transform(words, build_identifier)


def _random_sequences(
    spark: SparkSession, choices: Column, n_sequences: int, length: int
) -> DataFrame:
    def sample_sequence(options: Column) -> Column:
        positions = F.sequence(F.lit(1), F.lit(length))
        return F.transform(
            positions,
            lambda pos: F.get(options, F.pmod(F.hash("id", pos), F.size(options))),
        )

    return spark.range(n_sequences).select(let(choices, sample_sequence))
