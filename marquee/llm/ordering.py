"""Distributed running totals over a global sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import shuffle_partitions
from marquee.session import reliable_checkpoint


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], per: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a column for each entry in `values`, holding its inclusive running total within each `per` group.

    `order_by` must be unique within a group. Rows are range-partitioned, so a large group is spread
    across many tasks, and each partition's sums are offset by the total of the preceding partitions.
    """
    n_partitions = shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(n_partitions, *per, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Spark resamples the range boundaries on every action, so checkpoint to keep them stable.
    partitioned_df = reliable_checkpoint(partitioned_df).withColumn(
        "_group", F.struct(F.lit(0).alias("_all"), *per)
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in values)
    )
    offsets_df = totals_df.select(
        "_group",
        "_range",
        F.when(F.count("*").over(preceding_window) > 0, offsets).alias("_start"),
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df.where("_start IS NOT NULL")),
        ["_group", "_range"],
        "left",
    )

    running_window = (
        Window.partitionBy("_range", *per)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            F.sum(value).over(running_window)
            + F.coalesce(F.col("_start")[name], F.lit(0))
        ).alias(name)
        for name, value in values.items()
    )
    return joined_df.repartitionById(n_partitions, "_range").select(
        *df.columns, *running_totals
    )
