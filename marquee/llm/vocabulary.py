"""Exact corpus word counts, and a vocabulary of the most frequent words that is small enough to broadcast."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import (
    LEVELS_PER_DOUBLING,
    limit_arrow_batch_size,
    text_or_empty,
)


def word_counts(docs: DataFrame, count_fn: Callable[[pa.Array], Sequence]) -> DataFrame:
    """Return each distinct word (as bytes) and its count. `count_fn` computes both columns for a batch of UTF-8 texts.

    Counts are partially aggregated before the shuffle, so each task emits a single row for a frequent word.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(count_fn(batch[0])), ["word", "count"])
            for batch in batches
        )

    batch_counts = docs.select(text_or_empty().cast("binary")).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return batch_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent_words(
    counts: DataFrame, max_words: int, max_word_bytes: int = 64
) -> DataFrame:
    """Return up to `max_words` of the most frequent short words. A count histogram sets the cutoff, avoiding a sort."""
    short_words = counts.where(F.length("word") <= max_word_bytes)
    bucket_expr = F.floor(F.log2("count") * LEVELS_PER_DOUBLING)
    min_bucket, remaining = math.inf, max_words
    for bucket, n_words in sorted(
        short_words.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            break
        min_bucket = bucket
    return short_words.where(bucket_expr >= min_bucket)
