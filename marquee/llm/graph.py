"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import skew_join
from marquee.session import reliable_checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in `input_edges` (a, b) with its connected component, ignoring self-loops.

    Each iteration points every node at its neighbour with the lowest random rank, applies one step of
    pointer jumping, and contracts nodes with the same target. This shrinks even a long chain by a
    constant factor, so it takes O(log n) iterations. Each label is a node in its component.
    """
    edges = _checkpoint_and_reset_stats(input_edges.where("a != b").select("a", "b"))
    merges = []
    while not edges.isEmpty():
        merges.append(
            _checkpoint_and_reset_stats(_merge_targets(edges, seed=len(merges)))
        )
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", merges[-1]), "b", merges[-1]
        ).where("a != b")
        edges = _checkpoint_and_reset_stats(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    labels = merges.pop() if merges else edges.toDF("node", "label")
    while merges:
        labels = _checkpoint_and_reset_stats(
            relabel_nodes(merges.pop(), "label", labels)
        )
    return labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = skew_join(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def with_min_doc_id(df: DataFrame, label_column: str, output_column: str) -> DataFrame:
    """Add `output_column` with the minimum doc_id among rows with the same label."""
    return skew_join(
        df,
        df.groupBy(label_column).agg(F.min("doc_id").alias(output_column)),
        label_column,
    )


def _checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and discard its size estimate.

    A checkpoint inherits the estimate, and a join multiplies the estimates of its inputs. Without a reset, the
    number of digits would triple on every iteration until the estimate alone exhausted driver memory.
    """
    spark = df.sparkSession
    jdf = reliable_checkpoint(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
    )
    pointers = endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("label"))
    return relabel_nodes(pointers, "label", pointers)
