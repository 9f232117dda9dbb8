"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule is a ratio between 0 and 1 that is high in low-quality text. Its cutoff is calibrated per
stratum, such as a language, on labelled holdout documents that were not used to design the rules.

Suppose a stratum has n good labelled documents, and rule j rejects only above its r_j-th highest
value among them. By the theory of tolerance regions (Wilks 1941, Tukey 1947), the probability that the
rules jointly reject more than a fraction `alpha` of all good documents is at most the binomial tail
P(Bin(n, alpha) < sum of r_j). The tail is therefore an exact test of that rank budget across all rules.
The budget is increased while the test passes, at a level divided by the number of strata (Bonferroni).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.corpus import text_or_empty
from marquee.llm.expressions import COMMON_WORDS, WORD_PATTERN, let, words
from marquee.operators.joins import with_join_hint, skew_join
from marquee.session import reliable_checkpoint

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# In priority order: a stratum with too few labels to certify every rule uses only the first ones.
RULES = (
    "symbols",
    "uncommon_words",
    "capitals",
    "duplicate_lines",
    "non_letters",
    "stutters",
    "repeated_words",
)
GRID_STEPS = 1000


def check_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    alpha: float = 0.05,
    delta: float = 0.05,
) -> DataFrame:
    """Apply the quality rules and return doc_id, `COUNT_COLUMNS`, base_failed, kept and failed_rules per input row.

    A document fails the base check if it has under 20 words, or over 30% of them are in repeated passages.
    Null and empty texts always fail. Of the good documents that pass, the rules reject at most a fraction
    `alpha` in every stratum, with confidence 1 - `delta`. `labels` has doc_id and quality (1 is good).

    Null is treated as its own stratum. Strata with too few labels for a guarantee get only the base
    check. Null labels are ignored, and a value tied with an accepted one is accepted. Duplicate rows
    get the same result and count once in calibration. Empty input returns no rows.
    """
    metrics = reliable_checkpoint(compute_quality_metrics(docs, stratum))
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    cutoffs = reliable_checkpoint(
        calibrate_cutoffs(metrics, labels, alpha, delta)
        .groupBy("stratum")
        .agg(cutoff_map)
    )
    with_cutoffs = skew_join(metrics, with_join_hint(cutoffs), "stratum", "left")
    failed_rules = F.concat_ws(
        ",",
        *(F.when(F.col(rule) >= F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES),
    )
    is_kept = ~F.col("base_failed") & (failed_rules == "")
    return with_cutoffs.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute each document's stratum, counts, base check result and per-rule ratios in thousandths.

    The counts cover words, code points in words, the symbols #*$%&|<>, lines that contain a word and
    duplicate an earlier line, and words inside any 8-gram that occurs more than once.
    The stutters rule counts words that equal the preceding word.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id",
        F.struct(F.col(stratum).alias("value")).alias("stratum"),
        text_or_empty().alias("text"),
        words(text_or_empty()).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    count_exprs = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^\p{L}\s\p{M}]"),
        "n_common": F.size(F.filter(tokens, lambda word: word.isin(COMMON_WORDS))),
        "n_stutters": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
    }
    counts = tokenized.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    ratios = {
        "symbols": ("n_symbols", "word_chars"),
        "uncommon_words": ("n_words - n_common", "n_words"),
        "capitals": ("n_capitals", "word_chars"),
        "duplicate_lines": ("n_dup_lines", "n_lines"),
        "non_letters": ("n_non_letters", "word_chars"),
        "stutters": ("n_stutters", "n_words"),
        "repeated_words": ("n_repeat_words", "n_words"),
    }
    return counts.selectExpr(
        "doc_id",
        "stratum",
        *COUNT_COLUMNS,
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        *(
            f"int({GRID_STEPS} * ({numer}) DIV greatest({denom}, 1)) AS {rule}"
            for rule, (numer, denom) in ratios.items()
        ),
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, alpha: float = 0.05, delta: float = 0.05
) -> DataFrame:
    """Return stratum, rule, cutoff (the lowest rejected value) and the counts of good and bad documents rejected.

    Each rule uses the certified cutoff that best separates the labels, placed midway to the next lower
    observed value. Rules that would reject no more bad documents than good ones are omitted.
    """
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    holdout = (
        metrics.where("NOT base_failed")
        .select("doc_id", "stratum", *RULES)
        .distinct()
        .join(doc_labels, "doc_id")
    )
    bins = holdout.unpivot(["stratum", "good"], list(RULES), "rule", "step").groupBy(
        "stratum", "rule", "step"
    )
    histogram = reliable_checkpoint(
        bins.agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
        )
    )

    strata = (
        histogram.where(F.col("rule") == RULES[0])
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    significance = delta / max(strata.count(), 1)
    rank_budgets = strata.select(
        "stratum", certified_ranks(F.col("n_good"), alpha, significance).alias("ranks")
    )
    rule_position = F.array_position(F.lit(list(RULES)), F.col("rule"))
    rule_budget = F.floor((F.col("ranks") + len(RULES) - rule_position) / len(RULES))

    descending_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        F.ceil((F.col("step") + F.lead("step").over(descending_window)) / 2)
        .cast("int")
        .alias("cutoff"),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    certified = candidates.join(rank_budgets, "stratum").where(
        (F.col("good_rejected") < rule_budget) & (gain > 0)
    )
    best = F.max(
        F.struct(gain.alias("gain"), "cutoff", "good_rejected", "bad_rejected")
    ).alias("best")
    return (
        certified.groupBy("stratum", "rule")
        .agg(best)
        .select("stratum", "rule", "best.*")
        .drop("gain")
    )


def certified_ranks(n_good: Column, alpha: float, significance: float) -> Column:
    """Return the largest r with P(Bin(n_good, alpha) < r) <= significance < 1/2, summing the tail in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + F.log((n_good - k + 1) / k) + math.log(alpha / (1 - alpha))
        )
        log_cdf = F.greatest(acc["tail"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["tail"] - log_pmf))
        )
        n_passed = acc["passed"] + (acc["tail"] <= math.log(significance)).cast("int")
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("tail"), n_passed.alias("passed")
        )

    log_pmf_zero = n_good * math.log1p(-alpha)
    initial = F.struct(
        log_pmf_zero.alias("term"), log_pmf_zero.alias("tail"), F.lit(0).alias("passed")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.floor(n_good * alpha) + 1), initial, add_term
    )["passed"]


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_duplicate_coverage(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda ngram, i: F.struct(ngram.alias("text"), i.alias("at"))
            )
        )
        n_covered = let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    ngram_starts = F.sequence(F.lit(1), F.size(tokens) - WINDOW_WORDS + 1)
    all_ngrams = F.transform(
        ngram_starts,
        lambda start: F.array_join(F.slice(tokens, start, WINDOW_WORDS), " "),
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, let(all_ngrams, count_duplicate_coverage)
    ).otherwise(0)
