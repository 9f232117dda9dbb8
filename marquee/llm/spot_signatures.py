"""Document fingerprints from spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word (the anchor) plus a chain of the content words that follow it. Anchors are
frequent in prose and rare in menus and lists, so signatures capture a page's main content rather
than its boilerplate. Document similarity is the Jaccard index of the two signature sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import text_or_empty
from marquee.llm.expressions import COMMON_WORDS, let
from marquee.llm.graph import connected_components, relabel_nodes, with_min_doc_id
from marquee.operators.joins import skew_join
from marquee.session import reliable_checkpoint

TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Relax pruning bounds by this much so that rounding errors never drop a pair at the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSignatures:
    """Signature extractor that chains `chain_length` content words after each anchor, with stride `distance`."""

    anchors: Sequence[str] = tuple(COMMON_WORDS)
    chain_length: int = 2
    distance: int = 1

    def of(self, text: Column) -> Column:
        """Return the text's fingerprint: the sorted, distinct 64-bit hashes of its signatures.

        Case and punctuation are ignored, and chains are truncated at the end of the text. A text with
        no anchors, including a null or empty one, uses its full token sequence as its only signature.
        """
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
        )
        return let(tokens, self._of_tokens)

    def _of_tokens(self, tokens: Column) -> Column:
        anchors = list(self.anchors)
        anchor_positions = F.array_compact(
            F.transform(tokens, lambda token, i: F.when(token.isin(anchors), i))
        )

        def build_signatures(content_words: Column) -> Column:
            def hash_signature(position: Column, anchors_before: Column) -> Column:
                offsets = range(
                    self.distance - 1, self.distance * self.chain_length, self.distance
                )
                chain = (
                    F.get(content_words, position - anchors_before + offset)
                    for offset in offsets
                )
                return F.xxhash64(F.concat_ws(" ", F.get(tokens, position), *chain))

            return F.sort_array(
                F.array_distinct(F.transform(anchor_positions, hash_signature))
            )

        fallback = F.array(F.xxhash64(F.array_join(tokens, " ")))
        extracted = let(
            F.filter(tokens, lambda token: ~token.isin(anchors)), build_signatures
        )
        return let(
            extracted,
            lambda signatures: F.when(F.size(signatures) > 0, signatures).otherwise(
                fallback
            ),
        )


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard index of two fingerprints, or 0 if it is below `at_least`.

    The length ratio is an upper bound on the index, so pairs whose lengths differ too much are skipped.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def jaccard(n_shared: Column) -> Column:
        similarity = n_shared / (min_size + max_size - n_shared)
        return F.when(similarity >= at_least, similarity).otherwise(0.0)

    return F.when(
        min_size / max_size >= at_least,
        let(F.size(F.array_intersect(left, right)), jaccard),
    ).otherwise(0.0)


def length_partition(fingerprint: Column, threshold: float) -> Column:
    """Bucket a fingerprint by length so that pairs meeting `threshold` fall in the same or adjacent buckets."""
    return F.floor(
        F.log(F.size(fingerprint)) / (ROUNDING_TOLERANCE - math.log(threshold))
    )


def is_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two fingerprints meet `threshold`, comparing only those in the same or adjacent length buckets."""
    are_adjacent = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    return are_adjacent & (jaccard_similarity(left, right, at_least=threshold) > 0)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as 16 hex digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    threshold: float = 0.8,
    spots: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Compare each row's text with the alternative versions in `version_cols`.

    Adds the text's `fingerprint` and `length_partition` and, for each version v, `v_fingerprint`, the
    similarity `near_v`, and `v_matches` (whether it meets the threshold). Existing columns with those
    names are overwritten. Null texts count as empty and so match each other. Rows are processed independently.
    """
    fingerprint = F.col("fingerprint")
    source_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in version_cols
    }
    compared = docs.withColumns(
        {name: spots.of(F.col(text_col)) for name, text_col in source_cols.items()}
    )
    compared = compared.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in version_cols
        }
    )
    match_flags = {
        f"{name}_matches": is_similar(
            fingerprint, F.col(f"{name}_fingerprint"), threshold
        )
        for name in version_cols
    }
    return compared.withColumns(
        match_flags | {"length_partition": length_partition(fingerprint, threshold)}
    )


def cluster_duplicates(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSignatures = SpotSignatures()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_signatures and class_id (the cluster's minimum id) per input row.

    Documents with a similarity of at least `threshold` are linked, with no false negatives. Identical
    fingerprints, such as those of duplicate rows or null and empty texts, are deduplicated before
    matching. A cluster with only null ids has a null class_id. Empty input gives an empty result.
    """
    fingerprints = docs.select("doc_id", spots.of(text_or_empty()).alias("fingerprint"))
    fingerprints = reliable_checkpoint(
        fingerprints.withColumn("digest", F.md5(F.to_json("fingerprint")))
    )
    sets = reliable_checkpoint(
        fingerprints.dropDuplicates(["digest"]).withColumn(
            "set", F.monotonically_increasing_id()
        )
    )
    set_ids = sets.select("digest", "set", F.size("fingerprint").alias("n_signatures"))
    members = skew_join(fingerprints.select("doc_id", "digest"), set_ids, "digest")
    sets = sets.select("set", "fingerprint")
    labelled = reliable_checkpoint(
        relabel_nodes(
            members, "set", connected_components(_link_similar_sets(sets, threshold))
        )
    )
    return with_min_doc_id(labelled, "set", "class_id").select(
        "doc_id", "n_signatures", "class_id"
    )


def _link_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return enough verified edges (a, b) to connect all similar sets.

    Each set in a posting list is first compared with one representative, which resolves a large cluster
    of near-duplicates in linear time. A second pass compares only sets from different clusters.
    """
    postings = reliable_checkpoint(_prefix_postings(sets, threshold))
    representatives = postings.groupBy("list").agg(F.min("set").alias("b"))
    initial_edges = reliable_checkpoint(
        _verify_candidates(
            skew_join(postings.toDF("list", "a"), representatives, "list"),
            sets,
            threshold,
        )
    )

    members = reliable_checkpoint(
        relabel_nodes(
            postings.withColumn("family", F.col("set")),
            "family",
            connected_components(initial_edges),
        )
    )
    clusters = members.select("list", F.col("family").alias("other")).distinct()
    probes = (
        skew_join(members, clusters, "list")
        .where("family < other")
        .select("list", "other", "set")
    )
    cross_cluster_pairs = skew_join(
        probes.toDF("list", "family", "a"),
        members.withColumnRenamed("set", "b"),
        ["list", "family"],
    )
    return initial_edges.union(_verify_candidates(cross_cluster_pairs, sets, threshold))


def _prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of (list, set) rows, where a list covers one signature in two adjacent length buckets.

    Uses prefix filtering: similar sets must share one of their rarest signatures, so only those are
    indexed. Most sets have enough unique signatures to produce no postings.
    """
    suffix_length = (
        F.ceil(F.size("fingerprint") * (threshold - ROUNDING_TOLERANCE)).cast("int") - 1
    )
    bucket = length_partition(F.col("fingerprint"), threshold)
    entries = sets.select(
        "set",
        suffix_length.alias("n_spared"),
        bucket.alias("band"),
        F.explode("fingerprint").alias("spot"),
    )
    shared_entries = skew_join(
        entries, entries.groupBy("spot").count().where("count > 1"), "spot"
    )
    prefix_length = F.greatest(F.count("*").cast("int") - F.col("n_spared"), F.lit(0))
    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "spot"))), 1, prefix_length
    ).alias("rarest")
    prefixes = (
        shared_entries.groupBy("set", "n_spared", "band")
        .agg(rarest)
        .select("set", "band", F.inline("rarest"))
    )
    posting_keys = F.array(
        *(F.struct("spot", (F.col("band") + offset).alias("band")) for offset in (0, 1))
    )
    return prefixes.select(F.explode(posting_keys).alias("list"), "set")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.where("a != b").select("a", "b").distinct()
    fingerprint_pairs = skew_join(
        skew_join(pairs, sets.toDF("a", "left"), "a"), sets.toDF("b", "right"), "b"
    )
    return fingerprint_pairs.where(
        is_similar(F.col("left"), F.col("right"), threshold)
    ).select("a", "b")
