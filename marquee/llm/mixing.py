"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count through that document, divided by the source's weight. Sorting all
queues by that time interleaves the sources in proportion to their weights throughout the mix, which
is then truncated at the budget. An exhausted source's share is redistributed to the others.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import join_documents, identity, text_or_empty
from marquee.llm.expressions import words
from marquee.llm.ordering import with_running_totals
from marquee.operators.joins import with_join_hint, skew_join
from marquee.session import reliable_checkpoint


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sources` has source, source_size, weight and target. `schedule` has one row per sampled copy of
    a document, with its epoch and its starting word offset in the mix.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return one row per input row: doc_id, size, source_size, target, taken (size * copies), copies, source."""
        copies_df = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        doc_stats_df = self.sizes.join(copies_df, "row", "left").fillna({"copies": 0})
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        report_df = _join_sources(doc_stats_df, self.sources)
        return report_df.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
        )

    def documents(self, docs: DataFrame, offset: str | None = None) -> DataFrame:
        """Return one row per sampled copy from `docs`, the documents that the plan was built from.

        If `offset` is given, add or replace a column of that name with each row's starting offset in the mix.
        """
        sampled_df = join_documents(
            self.schedule.select("identity", "offset"), docs, identity("source")
        )
        if offset is None:
            return sampled_df.select("document.*")
        return sampled_df.select(
            F.col("document").withField(offset, F.col("offset")).alias("placed")
        ).select("placed.*")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint each document's word count, so that planning a mix never reads the texts."""
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    return reliable_checkpoint(
        docs.select(row_id, identity("source").alias("identity"), "source", size)
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return the total word count per source, as source and source_size. Null is treated as its own source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of up to `budget` words from the output of `compute_document_sizes` and `weights` (source, weight).

    Documents are sampled whole, at most `max_epochs` times. The mix ends before the first one that exceeds
    the budget, so a source misses its target by about one document. Sources without a positive weight are
    excluded. Empty and null texts count as zero words and are scheduled normally. Duplicate rows are
    separate documents, finish-time ties are broken by the shuffle key, and empty input gives an empty mix.
    """
    sources = reliable_checkpoint(
        _with_targets(_join_sources(source_sizes(sizes), weights), budget, max_epochs)
    )
    epochs_df = sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    shuffled_df = epochs_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "identity")
    )
    queued_df = with_running_totals(
        shuffled_df, ["epoch", "lot", "row"], per=["source"], queued=F.col("size")
    )

    weighted_df = _join_sources(queued_df, sources.select("source", "weight")).where(
        "weight > 0"
    )
    finish_time = (F.col("queued") / F.col("weight")).alias("finish")
    finish_times_df = weighted_df.select(
        "row", "identity", "size", "epoch", "lot", finish_time
    )
    interleaved_df = with_running_totals(
        finish_times_df, ["finish", "lot", "row"], served=F.col("size")
    )
    offset = (F.col("served") - F.col("size")).alias("offset")
    return MixPlan(
        sizes,
        sources,
        interleaved_df.where(F.col("served") <= budget).select(
            "row", "identity", "epoch", offset
        ),
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = with_join_hint(sources.withColumnRenamed("source", "_source"))
    return skew_join(
        df, lookup_df, F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's target word count, assuming that documents could be split at any point.

    Sources are exhausted in order of capacity divided by weight. For each source, assuming all earlier ones
    are exhausted gives a lower bound on the virtual time at which the budget is reached; the largest is exact.
    """
    capacity = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight").cast("double")
    active_df = sources.where(weight > 0).withColumn("lasts", -capacity / weight)
    remaining_df = with_running_totals(
        active_df, ["lasts", "source"], supply_left=capacity, weight_left=weight
    )
    total_capacity = remaining_df.agg(F.max("supply_left")).first()[0] or 0.0
    end_time = (
        remaining_df.agg(
            F.max(
                (budget - total_capacity + F.col("supply_left")) / F.col("weight_left")
            )
        ).first()[0]
        or 0.0
    )
    target = F.when(weight > 0, F.least(capacity, weight * end_time)).otherwise(0.0)
    return sources.select("source", "source_size", "weight", target.alias("target"))
