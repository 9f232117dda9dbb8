"""SimHash near-duplicate removal, using an exact Hamming search based on the generalised pigeonhole principle.

Only distinct fingerprints are searched, so a group of exact duplicates costs the same as one document.
Correlated bits are grouped into partitions, histograms estimate the number of fingerprints per key, and
thresholds are allocated per fingerprint. Probes are joined to the index and the candidate pairs are verified.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import (
    limit_arrow_batch_size,
    join_documents,
    identity,
    text_or_empty,
)
from marquee.llm.expressions import json_literal
from marquee.llm.graph import connected_components, relabel_nodes, with_min_doc_id
from marquee.llm.kernels import hamming
from marquee.operators.joins import skew_join, repartition_for_fanout
from marquee.session import reliable_checkpoint


@dataclass(frozen=True)
class SimHashSettings:
    """Documents match if the fingerprints of their `shingle_words`-word shingles differ in at most `max_distance` bits.

    The other settings affect only the plan, never the result. `probe_cost` is the cost of a probe in candidates.
    `max_candidates` is the threshold for hot fingerprints, which are linked by a meet-in-the-middle search instead.
    """

    shingle_words: int = 3
    max_distance: int = 2
    probe_cost: float = 8.0
    max_candidates: float = 2_000.0


def near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id (its component's smallest id) per input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle. Null and blank texts have fingerprint zero and are matched like any other. A bit set in
    exactly half of the shingles is 0. Duplicate rows share a component, and a component with only null
    ids has a null component_id. Empty input returns no rows.
    """
    components = reliable_checkpoint(
        _assign_components(docs, settings).select(
            "identity.doc_id", "fingerprint", "group"
        )
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return with_min_doc_id(components, "group", "component_id").select(
        "doc_id", hex_fingerprint, "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to one full row per `near_duplicates` component, keeping the smallest id (nulls last)."""
    canonical = F.min(F.struct(F.isnull("identity.doc_id"), "identity"))[
        "identity"
    ].alias("identity")
    return join_documents(
        _assign_components(docs, settings).groupBy("group").agg(canonical),
        docs,
        identity(),
    ).select("document.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (a, b) that connect all `fingerprint` values within the maximum Hamming distance, and no others."""
    if not 0 <= settings.max_distance < hamming.N_BITS:
        raise ValueError(
            f"The distance must be from 0 to 63 bits, not {settings.max_distance}."
        )
    distinct_df = reliable_checkpoint(
        repartition_for_fanout(
            fingerprints.select("fingerprint").distinct(), "fingerprint"
        )
    )
    masks, estimates = _plan_partitions(distinct_df, settings)
    probes = reliable_checkpoint(
        _generate_probes(distinct_df, masks, estimates, settings)
    )

    keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(mask))
            for mask in _to_signed_int64(masks)
        )
    )
    index = distinct_df.select(
        F.col("fingerprint").alias("b"), F.posexplode(keys).alias("partition", "key")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    matches = skew_join(probes, index, ["partition", "key"]).where(
        distance.between(1, settings.max_distance)
    )
    return matches.select("a", "b").union(
        _link_meet_in_the_middle(
            probes.where("partition < 0").select("a"), settings.max_distance
        )
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's identity, fingerprint and connected component label (`group`)."""
    limit_arrow_batch_size(docs.sparkSession)
    shingle_words = settings.shingle_words

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(hamming.compute_fingerprints(texts, shingle_words))

    fingerprint = simhash(text_or_empty().cast("binary")).alias("fingerprint")
    fingerprints = reliable_checkpoint(
        docs.select(identity().alias("identity"), fingerprint)
    )
    labels = connected_components(link_similar_fingerprints(fingerprints, settings))
    return relabel_nodes(
        fingerprints.withColumn("group", F.col("fingerprint")), "group", labels
    )


def _plan_partitions(
    distinct_df: DataFrame, settings: SimHashSettings
) -> tuple[list[int], np.ndarray]:
    """Return each bit partition's mask and its estimated fingerprints per key, indexed by histogram cell."""
    n_fingerprints = distinct_df.count()
    n_cells = 2**hamming.HISTOGRAM_BITS

    def count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = hamming.unpack_bits(fingerprints).astype(np.float64)
        return (bits.T @ bits).astype(np.int64)

    n_partitions = hamming.choose_partition_count(
        n_fingerprints, settings.max_distance, settings.probe_cost
    )
    masks = hamming.group_bits(
        _sum_counts(distinct_df, count_bit_cooccurrences), n_fingerprints, n_partitions
    )

    def build_histograms(fingerprints: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(
                    hamming.cells(fingerprints & np.uint64(mask)), minlength=n_cells
                )
                for mask in masks
            ]
        )

    # A cell covers many keys, so attribute its full excess over the uniform expectation to each of them.
    expected = np.array([[n_fingerprints / 2 ** mask.bit_count()] for mask in masks])
    excess = (
        _sum_counts(distinct_df, build_histograms)
        - np.maximum(expected, n_fingerprints / n_cells)
    ).clip(min=0)
    return masks, (expected + excess).astype(np.float32)


def _sum_counts(
    distinct_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by `count_fn` over all fingerprints."""
    total = count_fn(np.zeros(0, np.uint64))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_fn(batch[0].to_numpy().view(np.uint64)) for batch in batches)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    cell_totals = (
        distinct_df.mapInArrow(count_batches, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return total


def _generate_probes(
    distinct_df: DataFrame,
    masks: list[int],
    estimates: np.ndarray,
    settings: SimHashSettings,
) -> DataFrame:
    planner = hamming.ProbePlanner(
        masks, settings.max_distance, settings.probe_cost, settings.max_candidates
    )
    broadcast_estimates = distinct_df.sparkSession.sparkContext.broadcast(estimates)

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = planner.probes(
                batch[0].to_numpy().view(np.uint64), broadcast_estimates.value
            )
            yield pa.record_batch(list(columns), ["a", "partition", "key"])

    return distinct_df.mapInArrow(plan_probes, "a bigint, partition int, key bigint")


def _link_meet_in_the_middle(hot_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect hot fingerprints (column a) at a cost linear in their number, regardless of how many are similar.

    Two fingerprints match if some point is within floor(max_distance / 2) bits of one and ceil(max_distance / 2)
    bits of the other. Fingerprints that share a point link to one representative near it, rather than pairwise.
    Neighbours that are not hot find the hot fingerprints through their own probes.
    """
    flip_masks = json_literal(
        _to_signed_int64(
            hamming.hamming_ball(2**hamming.N_BITS - 1, (max_distance + 1) // 2)
        ),
        "array<bigint>",
    )
    is_near: Column = F.bit_count("flips") <= max_distance // 2
    expanded = hot_df.withColumn("flips", F.explode(flip_masks)).withColumn(
        "point", F.col("a").bitwiseXOR(F.col("flips"))
    )
    buckets = expanded.groupBy("point").agg(
        F.min(F.when(is_near, F.col("a"))).alias("b"), F.collect_list("a").alias("all")
    )
    return buckets.select(F.explode("all").alias("a"), "b").where("a != b")


def _to_signed_int64(values: list[int] | np.ndarray) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()
