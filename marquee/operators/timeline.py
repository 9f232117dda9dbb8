"""Skew-resistant lookback windows over each key's timeline.

A window partitioned by key would sort each timeline in a single task. Instead, rows are first range-partitioned
into slices of equal size. Windows run within each slice, and a small summary of the earlier slices is carried
over. The broadcast tables have one row per slice, so their size is bounded by the number of shuffle partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import shuffle_partitions
from marquee.operators.ranking import array_or_empty, top_per_key
from marquee.session import reliable_checkpoint

MAX_CHUNK_ROWS = 256


def with_recent(df: DataFrame, key: str, item_col: str, n: int) -> DataFrame:
    """Add `recent`: the current and previous `n - 1` values of `item_col`, newest first. Items must sort by time.

    Also adds `stretch`, a chunk ID shared by at most `MAX_CHUNK_ROWS` consecutive rows of the key.
    """
    sliced = _range_partition(df, key, item_col)
    keys = [key, "_slice"]
    latest_rows = top_per_key(
        _get_boundary_rows(sliced, key), keys, [F.desc(item_col)], n
    )
    tails = latest_rows.groupBy(*keys).agg(F.collect_list(item_col).alias("tail"))
    recent_tails = F.collect_list("tail").over(
        Window.partitionBy(key).orderBy("_slice").rowsBetween(1 - n, 0)
    )
    carry_over = tails.withColumn(
        "carry", F.slice(F.sort_array(F.flatten(recent_tails), asc=False), 1, n)
    )
    slice_window = Window.partitionBy(*keys).orderBy(item_col)
    local_items = F.collect_list(item_col).over(slice_window.rowsBetween(1 - n, 0))
    row_number = F.row_number().over(slice_window)
    windowed = _repartition_by_slice(sliced).withColumns(
        {"own": local_items, "place": row_number}
    )
    return _with_carry_over(windowed, carry_over, key).select(
        *df.columns,
        F.slice(F.concat(F.reverse("own"), array_or_empty("carry")), 1, n).alias(
            "recent"
        ),
        F.expr(
            f"shiftleft(bigint(_slice), 32) + place DIV {MAX_CHUNK_ROWS} AS stretch"
        ),
    )


def build_timeline_chunks(df: DataFrame, key: str, item_col: str, n: int) -> DataFrame:
    """Return one row per key and chunk ID (`stretch`).

    `timeline` holds the chunk's `n_own` items and the `n - 1` items that precede them, newest first.
    """
    chunk_items = F.sort_array(F.collect_list(item_col), asc=False)
    timeline = F.concat(chunk_items, F.slice(F.min("recent"), 2, n - 1)).alias(
        "timeline"
    )
    return (
        with_recent(df, key, item_col, n)
        .groupBy(key, "stretch")
        .agg(F.size(chunk_items).alias("n_own"), timeline)
    )


def with_latest(df: DataFrame, key: str, time_col: str, item_col: str) -> DataFrame:
    """Add `latest`: the last non-null `item_col` as of the row's `time_col`. Items must sort by time."""
    sliced = _range_partition(df, key, time_col)
    keys = [key, "_slice"]
    tails = (
        _get_boundary_rows(sliced, key)
        .groupBy(*keys)
        .agg(F.max(item_col).alias("tail"))
    )
    carry_over = tails.withColumn(
        "carry", F.max("tail").over(Window.partitionBy(key).orderBy("_slice"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    windowed = _repartition_by_slice(sliced).withColumn(
        "own", F.max(item_col).over(running_window)
    )
    return _with_carry_over(windowed, carry_over, key).select(
        *df.columns, F.coalesce("own", "carry").alias("latest")
    )


def _range_partition(df: DataFrame, key: str, order_col: str) -> DataFrame:
    partitioned = df.repartitionByRange(shuffle_partitions(df), key, order_col)
    # Range bounds are sampled, so checkpoint to ensure that both downstream branches see the same slices.
    return reliable_checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    return sliced.repartitionById(shuffle_partitions(sliced), "_slice")


def _get_boundary_rows(sliced: DataFrame, key: str) -> DataFrame:
    """Return the rows of each slice's last key, the only key that can continue into the next slice."""
    last_keys = sliced.groupBy("_slice").agg(F.max(key).alias(key))
    return sliced.join(F.broadcast(last_keys), [key, "_slice"], "left_semi")


def _with_carry_over(sliced: DataFrame, carry_over: DataFrame, key: str) -> DataFrame:
    """Join each slice's `carry` onto the next slice.

    Range bounds come from actual rows, so only the last slice can be empty.
    """
    shifted = carry_over.selectExpr(key, "_slice + 1 AS _slice", "carry")
    return sliced.join(F.broadcast(shifted), [key, "_slice"], "left")
