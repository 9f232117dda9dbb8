"""Score texts by their likelihood under a context-mixing language model of the corpus.

Training texts are shuffled and partitioned across learners. Each trains online in a single pass, and
Spark sums their results by shard. Context counts stay in a table whose shard count scales with the
corpus. Code lengths of the most frequent (head) events are broadcast; all other events are shuffled to
their shard for scoring. Junk and foreign-language text have high bits per byte, and boilerplate low.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import limit_arrow_batch_size, text_or_empty
from marquee.llm.kernels import context_mixing
from marquee.llm.kernels.context_mixing import (
    CONTEXT_MASKS,
    Counts,
    TrainingState,
    Head,
)
from marquee.session import reliable_checkpoint

# A small corpus is still split across up to this many learners, to avoid training on a single core.
BASE_LEARNERS = 6
SECTIONS_PER_LEARNER = 2
KEYS_PER_ROW = 2**16
EVENTS_AT_ONCE = 2**19
SHARD_SCHEMA = "section int, part int, data binary"
# Parts of a shard: per-predictor counts, per-predictor short-context counts, the mixer vector, and events to score.
N_PREDICTORS = len(CONTEXT_MASKS)
SHORT = N_PREDICTORS
MIXER = 2 * N_PREDICTORS
ASKED = 2 * N_PREDICTORS + 1


class ModelShards(NamedTuple):
    """Sharded counts, and a broadcast `Predictor` holding the short-context counts and mixer shared by all shards."""

    counts: DataFrame
    n_sections: int
    shared: Broadcast


class Model(NamedTuple):
    """A trained model, with a broadcast `Head` that avoids shuffling its most frequent events."""

    sections: ModelShards
    head: Broadcast


def train_mixer(
    docs: DataFrame,
    bytes_per_learner: int = 2**26,
    max_learners: int = 2**14,
    max_head_events: int = 2**21,
) -> Model:
    """Train a model on all texts. The result is independent of the input partitioning.

    Once `max_learners` is reached, each learner gets more text. Null texts are treated as empty and duplicate
    rows all count. Empty input gives a model of eight bits per byte. `max_head_events` does not affect scores.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.xxhash64("doc_id", text_or_empty()).alias("lot"),
        text_or_empty().cast("binary").alias("text"),
    )
    learners_needed = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 1
    ) / bytes_per_learner
    n_learners = min(
        max(
            math.ceil(learners_needed),
            min(math.ceil(learners_needed * BASE_LEARNERS**2), BASE_LEARNERS),
        ),
        max_learners,
    )
    n_shards = SECTIONS_PER_LEARNER * max(math.ceil(learners_needed), n_learners)
    shuffled_df = texts.repartitionById(
        n_learners, F.pmod("lot", F.lit(n_learners)).cast("int")
    ).sortWithinPartitions("lot")

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = context_mixing.train_online(
            text for batch in batches for text in batch["text"].to_pylist()
        )
        for predictor, counts in enumerate(state.counts):
            yield from _serialize_shard_rows(predictor, *counts, n_shards)
        vector_keys = np.arange(len(state.vector), dtype=np.uint64) << np.uint64(32)
        yield from _serialize_shard_rows(
            MIXER, vector_keys, state.vector.astype(np.float64), n_shards
        )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_counts_by_part(batches)
        counts = [totals[predictor] for predictor in range(N_PREDICTORS)]
        for predictor, predictor_counts in enumerate(counts):
            is_short = context_mixing.is_short_context(predictor_counts.keys, predictor)
            yield from _serialize_shard_rows(
                predictor, *predictor_counts.only(~is_short), n_shards
            )
            yield from _serialize_shard_rows(
                SHORT + predictor, *predictor_counts.only(is_short), n_shards
            )
        yield from _serialize_shard_rows(MIXER, *totals[MIXER], n_shards)
        yield from _serialize_shard_rows(
            ASKED,
            *context_mixing.most_frequent_events(counts, max_head_events // n_shards),
            n_shards
        )

    def build_head_batch(
        events: np.ndarray, frequencies: np.ndarray, costs: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "event": events.view(np.int64),
                "times": frequencies.astype(np.float32),
                "cost": costs,
            }
        )

    partials_df = _partition_by_shard(
        shuffled_df.mapInArrow(train_partition, SHARD_SCHEMA), n_shards
    )
    parts_df = reliable_checkpoint(
        partials_df.mapInArrow(aggregate_shard, SHARD_SCHEMA)
    )
    shared_counts = _sum_counts_by_part(
        parts_df.where(F.col("part").between(SHORT, MIXER))
        .toArrow()
        .sort_by("part")
        .to_batches()
    )
    merged_state = TrainingState()
    merged_state.counts = [shared_counts[part] for part in range(SHORT, MIXER)]
    merged_state.vector[shared_counts[MIXER].keys >> np.uint64(32)] = shared_counts[
        MIXER
    ].times
    broadcast = docs.sparkSession.sparkContext.broadcast
    shards = ModelShards(
        parts_df.where(F.col("part") < SHORT),
        n_shards,
        broadcast(merged_state.predictor()),
    )

    head_df = _score_events_by_shard(
        parts_df.where(F.col("part") == ASKED),
        shards,
        build_head_batch,
        "event bigint, times float, cost float",
    )
    events, frequencies, costs = (
        column.to_numpy() for column in head_df.toArrow().columns
    )
    return Model(shards, broadcast(Head.of(events.view(np.uint64), frequencies, costs)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Return one row per input row, with doc_id and the columns added by `with_log_likelihood`.

    Scoring does not update the model, so identical texts always get the same score. A null or empty
    text is scored as just the end-of-text marker. Texts are never truncated. Empty input returns no rows.
    """
    partial_scores_df = reliable_checkpoint(
        docs.select(
            "doc_id", score_head_events(docs.sparkSession, model).alias("begun")
        )
    )
    return with_log_likelihood(partial_scores_df, "begun", model)


def score_head_events(spark: SparkSession, model: Model) -> Column:
    """Return the first scoring stage as a struct: a row ID, the code length of the head events, and the rare events.

    Checkpoint the column before `with_log_likelihood`, which reads it twice and needs stable row IDs.
    """
    limit_arrow_batch_size(spark)
    head = model.head

    @F.arrow_udf("n_bytes bigint, n_bits double, rare binary")
    def code_length(texts: pa.Array) -> pa.Array:
        n_bytes, n_bits, rare_events = head.value.code_lengths(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [n_bytes, n_bits, pa.array(rare_events, pa.binary())],
            ["n_bytes", "n_bits", "rare"],
        )

    return F.struct(
        F.monotonically_increasing_id().alias("row"),
        code_length(text_or_empty().cast("binary")).alias("own"),
    )


def with_log_likelihood(df: DataFrame, head_col: str, model: Model) -> DataFrame:
    """Replace `head_col`, from `score_head_events`, with `score` (log10 probability), `n_bytes` and `bits_per_byte`.

    Text is normalized to words separated by single spaces, with A to Z lowercased and an end-of-text marker appended.
    """
    n_shards = model.sections.n_sections
    row_id = F.col(head_col)["row"].alias("_row")
    head_score = F.col(head_col)["own"]

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed_events = batch["rare"].to_pylist()
            events = np.frombuffer(b"".join(packed_events), np.uint64)
            row_ids = np.repeat(
                batch["_row"].to_numpy(), [len(data) // 8 for data in packed_events]
            )
            order = np.argsort(events)
            yield from _serialize_shard_rows(
                ASKED, events[order], row_ids[order], n_shards
            )

    def sum_bits_by_row(
        _: np.ndarray, row_ids: np.ndarray, costs: np.ndarray
    ) -> pa.RecordBatch:
        encoded_ids = pa.array(row_ids.view(np.int64)).dictionary_encode()
        return pa.record_batch(
            {
                "_row": encoded_ids.dictionary,
                "bits": np.bincount(encoded_ids.indices, costs),
            }
        )

    queries_df = df.select(row_id, head_score["rare"].alias("rare")).mapInArrow(
        build_queries, SHARD_SCHEMA
    )
    rare_bits_df = _score_events_by_shard(
        queries_df, model.sections, sum_bits_by_row, "_row bigint, bits double"
    )
    head_bits_df = df.select(
        "*",
        row_id,
        head_score["n_bytes"].alias("_n_bytes"),
        head_score["n_bits"].alias("_head_bits"),
    ).drop(head_col)
    joined_df = head_bits_df.join(
        rare_bits_df.groupBy("_row").agg(F.sum("bits").alias("_rare_bits")),
        "_row",
        "left",
    )
    n_bytes = F.col("_n_bytes")
    n_bits = F.expr("_head_bits + coalesce(_rare_bits, 0)")
    columns = {
        "score": -n_bits * math.log10(2),
        "n_bytes": n_bytes,
        "bits_per_byte": n_bits / n_bytes,
    }
    return joined_df.withColumns(columns).drop(
        "_row", "_n_bytes", "_head_bits", "_rare_bits"
    )


def _score_events_by_shard(
    queries_df: DataFrame,
    shards: ModelShards,
    build_batch: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Score events on their shards. `build_batch` turns events, their attached values and their bit costs into rows."""
    shared = shards.shared

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value._replace(counts=list(shared.value.counts))
        for part, chunks in _deserialize_shard_rows(batches):
            if part != ASKED:
                model.counts[part] = Counts.total(
                    itertools.starmap(Counts, chunks)
                ).plus(model.counts[part])
            else:
                yield from (
                    build_batch(events, values, model.costs(events))
                    for events, values in _coalesce_chunks(chunks)
                )

    return _partition_by_shard(
        shards.counts.unionByName(queries_df), shards.n_sections
    ).mapInArrow(score_partition, schema)


def _partition_by_shard(parts_df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition to one partition per shard, sorted so that counts precede the events to score."""
    return parts_df.repartitionById(n_shards, "section").sortWithinPartitions("part")


def _serialize_shard_rows(
    part: int, keys: np.ndarray, values: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Serialize sorted keys and 8-byte values to rows by shard. Delta encoding and byte shuffling aid compression."""
    if not len(keys):
        return
    shard_ids = context_mixing.sections(keys, n_shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    row_shard_ids = []
    data = []
    for key_indices in np.split(order, np.cumsum(np.bincount(shard_ids))):
        for start in range(0, len(key_indices), KEYS_PER_ROW):
            chunk_indices = key_indices[start : start + KEYS_PER_ROW]
            pairs = np.column_stack(
                [
                    np.diff(keys[chunk_indices], prepend=np.uint64(0)),
                    values[chunk_indices].view(np.uint64),
                ]
            )
            row_shard_ids.append(shard_ids[chunk_indices[0]])
            data.append(zstandard.compress(pairs.view(np.uint8).T.copy().data, 1))
    yield pa.record_batch(
        {
            "section": np.int32(row_shard_ids),
            "part": np.full(len(data), part, np.int32),
            "data": data,
        }
    )


def _deserialize_shard_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Group consecutive rows by part, yielding the part and each row's keys and values (viewed as float64)."""

    def decode_row(row: dict) -> tuple[np.ndarray, np.ndarray]:
        pairs = (
            np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.uint64)
        )
        return np.cumsum(pairs[:, 0]), pairs[:, 1].view(np.float64)

    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (part, map(decode_row, group))
        for part, group in itertools.groupby(rows, lambda row: row["part"])
    )


def _sum_counts_by_part(batches: Iterator[pa.RecordBatch]) -> dict[int, Counts]:
    """Sum the serialized counts for each part."""
    totals: dict[int, Counts] = defaultdict(Counts)
    for part, chunks in _deserialize_shard_rows(batches):
        totals[part] = Counts.total(itertools.starmap(Counts, chunks)).plus(
            totals[part]
        )
    return totals


def _coalesce_chunks(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate chunks into larger batches, so that an event shared by many texts is scored fewer times."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= EVENTS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
