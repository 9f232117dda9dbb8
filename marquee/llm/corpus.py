"""Helpers for reading a corpus and for selecting and sampling its documents."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.expressions import deterministic_uniform
from marquee.sources.files import HadoopFileSystem

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 2**20
SMALL_FILE_BYTES = 16 * 2**20
N_FOLDS = 5
LEVELS_PER_DOUBLING = 32


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the corpus from a directory: doc_id, text, lang, source and n_chars.

    A small corpus with fewer files than cores is repartitioned, since the processing cost per byte is high.
    """
    path = f"{source}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = (
        len(docs.inputFiles()) < n_cores
        and HadoopFileSystem(spark, path).size(path) < n_cores * SMALL_FILE_BYTES
    )
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read labels for a subset of documents: doc_id, plus quality and toxic as 0, 1 or null."""
    return spark.read.parquet(f"{source}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def fold_id() -> Column:
    """Assign each document to one of five deterministic holdout folds. A null id gets -1 (no fold)."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS, F.lit(-1)
    )


def identity(*extra_columns: str) -> Column:
    """Build a compact document key that distinguishes texts even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_columns).alias("digest")
    )


def join_documents(selected: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each row of `selected` to the full `document` whose `key` matches the row's `identity`.

    Operators select documents by key alone, so this is the only time the texts are shuffled.
    """
    keyed = docs.select(key.alias("identity"), F.struct("*").alias("document"))
    return keyed.dropDuplicates(["identity"]).join(selected, "identity")


def sample_texts(
    docs: DataFrame, max_documents: int, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of full texts for model fitting, limited by count and total bytes.

    Rows are deduplicated. Texts larger than a tenth of `max_bytes` are skipped.
    """
    candidates = docs.select(
        deterministic_uniform(F.lit(seed), "doc_id", text_or_empty()).alias("lot"),
        text_or_empty().alias("text"),
    )
    candidates = candidates.where(F.octet_length("text") <= max_bytes // 10)
    # A log-scale histogram of the random values finds the cutoff in one pass, however small the sampling fraction.
    bucket = F.floor(F.log2(F.col("lot") + 2.0**-53) * LEVELS_PER_DOUBLING)
    histogram = candidates.groupBy(bucket).agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    cutoff = -math.inf
    for bucket_id, n_rows, n_bytes in sorted(histogram.collect()):
        max_documents = max_documents - n_rows
        max_bytes = max_bytes - n_bytes
        if min(max_documents, max_bytes) < 0:
            break
        cutoff = bucket_id
    return candidates.where(bucket <= cutoff).distinct()


def collect_texts(sample: DataFrame) -> pa.Array:
    """Collect the texts of a bounded sample to the driver, in an order independent of partitioning."""
    return sample.toArrow().sort_by("lot")["text"].combine_chunks()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
