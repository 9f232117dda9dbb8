"""Join, lookup and shuffle helpers that keep partitions balanced under key skew."""

import functools

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marquee.session import checkpoint_and_clean_shuffle

# A hash table of this many narrow rows takes about 150 MB.
MAX_HASH_JOIN_ROWS = 2_000_000
MAX_FILTER_KEYS = 20_000
MAX_TASKS = 100_000


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and the next operator doesn't rely on the join's partitioning. A lookup just aggregated by
    the join key, or a downstream operator on the same key, would force the hot key into one task.
    """
    return _clear_partitioning(df.join(_clear_partitioning(lookup), on, how))


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Clear the plan's output partitioning without moving data, by coalescing to more partitions than exist."""
    return df.coalesce(2**31 - 1)


def with_join_hint(lookup: DataFrame, max_rows: int = MAX_HASH_JOIN_ROWS) -> DataFrame:
    """Hint the cheapest join strategy for the lookup's size. This runs a count, so `lookup` should be cheap to compute.

    Uses a broadcast join up to `max_rows` rows, or a shuffle hash join up to that many per shuffle
    partition, which avoids sorting the other side. Anything larger falls back to a sort-merge join.
    """
    n_rows = lookup.count()
    lookup = _clear_partitioning(lookup)
    if n_rows <= max_rows:
        return F.broadcast(lookup)
    return (
        lookup.hint("shuffle_hash")
        if n_rows <= max_rows * shuffle_partitions(lookup)
        else lookup
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that expands each row into many.

    AQE sizes partitions by input bytes and would otherwise coalesce these into too few.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an integer `group_col` below `n_groups`, assigning groups to tasks round-robin to avoid hash collisions."""
    n_tasks = min(n_groups, MAX_TASKS)
    task_col = f"{group_col}_task"
    partitioned = df.withColumn(
        task_col, F.expr(f"int({group_col} % {n_tasks})")
    ).repartitionById(n_tasks, task_col)
    return partitioned.groupBy(task_col, group_col)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if it is unset."""
    spark = df.sparkSession
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in `keys_df`. Duplicates in `keys_df` don't affect the result."""
    return skew_join(
        df, keys_df.select(*keys).distinct(), list(keys), "left_semi"
    ).select(*df.columns)


def adaptive_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Like `semi_join`, but materialize the keys eagerly to avoid shuffling a large `df` when there are few keys."""
    lookup = with_join_hint(
        checkpoint_and_clean_shuffle(keys_df.select(*keys).distinct())
    )
    return skew_join(df, lookup, list(keys), "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys don't occur in `keys_df`. Null keys never match."""
    return skew_join(
        df, keys_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*df.columns)


def pushdown_filter(
    keys_df: DataFrame, key: str, max_keys: int = MAX_FILTER_KEYS
) -> Column:
    """Build a predicate that lets a Parquet scan skip data with none of the integer or string keys in `keys_df`.

    It is an IN list for up to `max_keys` keys and always true beyond that, so use it only to pre-filter a join.
    """
    keys = [
        row[0] for row in keys_df.select(key).dropna().distinct().take(max_keys + 1)
    ]
    if not 0 < len(keys) <= max_keys:
        return F.lit(bool(keys))
    # One SQL string is far faster to send to the JVM than thousands of literals. Hex-encode strings to avoid escaping.
    literals = (
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in keys
    )
    return F.expr(f"{key} IN ({', '.join(literals)})")


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. If `fill_missing` is set, fill missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, fill_missing), dfs
    )
