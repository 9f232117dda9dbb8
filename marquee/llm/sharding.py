"""Size-balanced sharding using sample-based range partitioning.

Documents are sorted by a hash of their text, which randomises their order and makes duplicate texts
adjacent. Quantiles of a size-weighted sample split that order into many small ranges. The ranges are
then measured exactly, oversized ones are resampled and split again, and consecutive ranges are grouped
into shards. Tasks process ranges, never a whole shard.
"""

import bisect
import itertools
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marquee.llm.corpus import text_or_empty
from marquee.llm.expressions import json_literal, range_index, deterministic_uniform
from marquee.operators.joins import shuffle_partitions
from marquee.session import reliable_checkpoint

MIN_ID = -(2**63)


class SortKey(NamedTuple):
    """A position in the document sort order: text hash, then document id."""

    key: int
    id: int


@dataclass(frozen=True)
class RangePartitionSettings:
    """Range partitioning granularity. About `samples_per_range` keys are sampled per range, regardless of corpus size.

    A range is oversized if it exceeds `overfull` times its target size. A shard boundary may move by up
    to a fraction `slack` of the shard size to keep duplicate texts together.
    """

    ranges_per_shard: int = 64
    samples_per_range: int = 16
    overfull: float = 2.0
    slack: float = 0.03


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    settings: RangePartitionSettings = RangePartitionSettings(),
) -> DataFrame:
    """Return doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and zero-based slot within the shard per input row.

    Duplicate texts share a shard unless that would unbalance the shards. Rows with the same id and text
    always do, in consecutive slots. A null text has size 1 and checksum 0, and null ids sort first.
    Texts are never split, so shards can be uneven or empty if there are few. Empty input returns no rows.
    """
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    metadata = reliable_checkpoint(
        docs.select("doc_id", _document_size(), checksum, _sort_key())
    )
    sharded = _with_shard_and_slot(metadata, metadata, n_shards, settings)
    return sharded.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    settings: RangePartitionSettings = RangePartitionSettings(),
) -> None:
    """Write the documents as Parquet to `path/shard=N`, using the same assignment as `assign_shards`.

    The path must not already exist. Existing shard and slot columns are replaced.
    """
    metadata = reliable_checkpoint(docs.select(_document_size(), _sort_key()))
    keyed_docs = docs.drop("shard", "slot").select(
        _sort_key(), F.struct("*").alias("document")
    )
    sharded = _with_shard_and_slot(keyed_docs, metadata, n_shards, settings)
    sharded.select("document.*", "shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _document_size() -> Column:
    return (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")


def _sort_key() -> Column:
    tiebreaker = F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_ID))
    # Halve the hash so that a boundary at key + 1 cannot overflow.
    return F.struct(
        F.shiftright(F.xxhash64(text_or_empty()), 1).alias("key"),
        tiebreaker.alias("id"),
    ).alias("position")


def _range(boundaries: list[SortKey]) -> Column:
    boundary_dicts = [boundary._asdict() for boundary in boundaries]
    return range_index(
        F.col("position"), boundary_dicts, "struct<key:bigint,id:bigint>"
    ).alias("range")


def _with_shard_and_slot(
    df: DataFrame, metadata: DataFrame, n_shards: int, settings: RangePartitionSettings
) -> DataFrame:
    """Add shard and slot columns to `df`, given its sort keys and sizes in `metadata`."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_ranges = max(
        n_shards * settings.ranges_per_shard, 4 * shuffle_partitions(metadata)
    )
    boundaries, range_stats = _compute_balanced_ranges(metadata, n_ranges, settings)
    shards = _assign_ranges_to_shards(
        boundaries, [stats.bytes for stats in range_stats], n_shards, settings.slack
    )
    slot_offsets = []
    shard_row_counts = [0] * n_shards
    for shard, stats in zip(shards, range_stats):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += stats.rows

    sharded = df.select("*", _range(boundaries)).withColumn(
        "shard", F.get(json_literal(shards, "array<int>"), "range")
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("shard", "range").orderBy("position"))
        - 1
    )
    return sharded.withColumn(
        "slot",
        F.get(json_literal(slot_offsets, "array<bigint>"), "range") + index_in_range,
    )


def _compute_balanced_ranges(
    metadata: DataFrame, n_ranges: int, settings: RangePartitionSettings
) -> tuple[list[SortKey], list[Row]]:
    """Start from one range and split until no splittable range is oversized. Return the boundaries and range stats."""
    boundaries: list[SortKey] = []
    range_stats = _collect_range_stats(metadata, boundaries)
    target_bytes = range_stats[0].bytes / n_ranges
    for attempt in itertools.count():
        oversized = [
            i
            for i, stats in enumerate(range_stats)
            if stats.bytes - stats.largest > settings.overfull * target_bytes
        ]
        if not oversized:
            break
        rows_to_split = metadata.select("*", _range(boundaries)).where(
            F.col("range").isin(oversized)
        )
        sample = _weighted_sample(
            rows_to_split, target_bytes / settings.samples_per_range, attempt
        )
        new_boundaries = _choose_split_points(
            sample, target_bytes, inside_groups=attempt > 0
        ).difference(boundaries)
        if not new_boundaries:
            break
        boundaries = sorted(new_boundaries.union(boundaries))
        range_stats = _collect_range_stats(metadata, boundaries)
    return boundaries, range_stats


def _collect_range_stats(metadata: DataFrame, boundaries: list[SortKey]) -> list[Row]:
    aggregates = (
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    range_stats = (
        metadata.select("size", _range(boundaries)).groupBy("range").agg(*aggregates)
    )
    stats_by_range = {stats.range: stats for stats in range_stats.collect()}
    return [
        stats_by_range.get(i, Row(rows=0, bytes=0, largest=0))
        for i in range(len(boundaries) + 1)
    ]


def _weighted_sample(
    metadata: DataFrame, bytes_per_sample: float, seed: int
) -> list[Row]:
    """Sample sort keys in proportion to size and return them sorted, each weighted by the bytes it represents."""
    sampled = metadata.where(
        deterministic_uniform(F.lit(seed), "position") * bytes_per_sample
        < F.col("size")
    )
    weight = F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("weight")
    return sorted(sampled.groupBy("range", "position").agg(weight).collect())


def _choose_split_points(
    sample: list[Row], target_bytes: float, inside_groups: bool
) -> set[SortKey]:
    """Choose a split point wherever a range's cumulative sample weight crosses a multiple of `target_bytes`."""
    split_points = set()
    for _, range_rows in itertools.groupby(sample, lambda row: row.range):
        cumulative_bytes = 0.0
        for _, (key, doc_id), weight in range_rows:
            if (
                cumulative_bytes + weight
            ) // target_bytes > cumulative_bytes // target_bytes:
                split_points.add(SortKey(key, MIN_ID))
                if inside_groups:
                    split_points.update(
                        (SortKey(key, doc_id), SortKey(key + 1, MIN_ID))
                    )
            cumulative_bytes += weight
    return split_points


def _assign_ranges_to_shards(
    boundaries: list[SortKey], sizes: list[int], n_shards: int, slack: float
) -> list[int]:
    """Group consecutive ranges into shards, balancing their byte sizes as evenly as possible."""
    byte_offsets = [0, *itertools.accumulate(sizes)]
    shard_bytes = byte_offsets[-1] / n_shards
    all_splits = list(range(len(byte_offsets)))
    group_aligned_splits = [
        0,
        *(i + 1 for i, boundary in enumerate(boundaries) if boundary.id == MIN_ID),
        len(sizes),
    ]

    def find_nearest_split(splits: list[int], target: float) -> tuple[float, int]:
        pos = bisect.bisect(splits, target, key=byte_offsets.__getitem__)
        return min(
            (abs(byte_offsets[split] - target), split)
            for split in splits[max(pos - 1, 0) : pos + 1]
        )

    shard_splits = []
    for shard in range(1, n_shards):
        min_error, nearest_split = find_nearest_split(all_splits, shard * shard_bytes)
        aligned_error, aligned_split = find_nearest_split(
            group_aligned_splits, shard * shard_bytes
        )
        shard_splits.append(
            aligned_split
            if aligned_error <= min_error + slack * shard_bytes
            else nearest_split
        )
    shard_splits.sort()
    return [bisect.bisect(shard_splits, i) for i in range(len(sizes))]
