"""Smoothed unigram baseline for evaluating language models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import text_or_empty
from marquee.llm.vocabulary import most_frequent_words, word_counts
from marquee.operators.joins import skew_join
from marquee.session import reliable_checkpoint

SMOOTHING = 0.5


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_head_words: int = 2**19,
    **extra_cols: Column
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score and `extra_cols` for each row of `docs`.

    Tokens are the ASCII-lowercased words plus an end token; a null text has only the end token. The
    score sums log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is the token's count, N the total token
    count and V the vocabulary size in `train_docs`. Counts are exact: the most frequent words are
    broadcast, which removes the hot keys from the join that looks up the rest.
    """

    def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a batch's tokens and their row indices. Words are never empty, so the empty string is the end token."""
        split = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        )
        raw_tokens = split.flatten().view(pa.binary())
        is_word = pc.binary_length(raw_tokens).to_numpy() > 0
        tokens = pa.concat_arrays(
            [raw_tokens.filter(is_word), pa.array([b""] * len(texts), pa.binary())]
        )
        return tokens.dictionary_encode(), np.append(
            split.value_parent_indices().filter(is_word), np.arange(len(texts))
        )

    def count_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        tokens, _ = tokenize(texts)
        return tokens.dictionary, np.bincount(tokens.indices)

    counts = reliable_checkpoint(word_counts(train_docs, count_tokens))
    n_train, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    head = most_frequent_words(counts, max_head_words).toArrow()
    head_broadcast = docs.sparkSession.sparkContext.broadcast(
        (head["word"].combine_chunks(), head["count"].to_numpy())
    )

    @F.arrow_udf("n_tokens bigint, log_counts double, rare array<binary>")
    def score_head_words(texts: pa.Array) -> pa.Array:
        (tokens, row_indices), (head_words, head_counts) = (
            tokenize(texts),
            head_broadcast.value,
        )
        # The extra last slot is a dummy target for head words that don't occur in this batch.
        vocab_counts = np.zeros(len(tokens.dictionary) + 1, np.int64)
        vocab_counts[pc.index_in(head_words, tokens.dictionary).fill_null(-1)] = (
            head_counts
        )
        token_counts = vocab_counts[tokens.indices]
        rare_indices = np.flatnonzero(token_counts == 0)
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        rare_by_row = pa.ListArray.from_arrays(
            np.searchsorted(row_indices[rare_indices], np.arange(len(texts) + 1)),
            tokens.take(rare_indices).dictionary_decode(),
        )
        columns = (
            np.bincount(row_indices),
            np.bincount(row_indices, np.log10(token_counts + SMOOTHING)),
            rare_by_row,
        )
        return pa.StructArray.from_arrays(columns, ["n_tokens", "log_counts", "rare"])

    extra_exprs = [column.alias(name) for name, column in extra_cols.items()]
    head_scores = docs.select(
        "doc_id",
        *extra_exprs,
        score_head_words(text_or_empty().cast("binary")).alias("_head"),
    )
    head_scores = reliable_checkpoint(
        head_scores.withColumn("_row", F.monotonically_increasing_id())
    )

    # Rare words were scored as out-of-vocabulary above; correct the score for those seen in training.
    rare_words = skew_join(
        head_scores.select("_row", F.explode("_head.rare").alias("word")),
        counts,
        "word",
    )
    correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
    corrections = rare_words.groupBy("_row").agg(
        correction.alias("_gain"), F.count("*").alias("_n_found")
    )
    log_total = math.log10(n_train + SMOOTHING * (n_distinct + 1))
    return head_scores.join(corrections, "_row", "left").select(
        "doc_id",
        "_head.n_tokens",
        F.expr("_head.n_tokens - size(_head.rare) + coalesce(_n_found, 0)").alias(
            "n_known"
        ),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (
            F.expr("_head.log_counts + coalesce(_gain, 0)")
            - F.col("_head.n_tokens") * log_total
        ).alias("base_score"),
        *extra_cols,
    )
