"""Batched lookups of many id pairs per row in a large table, without shuffling one row per pair."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.kernels.pair_search import search_tile
from marquee.operators.similarity import TileGrid

# Per-task targets: the number of input rows processed, and the lookup table bytes held in memory.
TILE_ROWS = 1_000_000
TILE_BYTES = 96 * 2**20


def with_matching_pairs(
    rows: DataFrame,
    keys: list[str],
    lefts: str,
    rights: str,
    lookup_table: DataFrame,
    n_rows: int,
    width: int,
    window: tuple[str, int] | None = None,
) -> DataFrame:
    """Add `found`: the `lookup_table` entries that pair an id in the array `lefts` with one in the array `rights`.

    Each match is a struct `(left, place, value)`, where `place` is the 0-based index in `rights`. A row is returned
    once per lookup table partition that its `lefts` map to, with `lefts` filtered to the ids in that partition.

    Args:
        keys: Columns that uniquely identify a row, used for hash partitioning.
        lookup_table: Three columns: the left id, the right id and a value, which is a number or a struct of numbers.
        n_rows: Approximate row count.
        width: Approximate number of `lefts` per row.
        window: An array column with a `start` offset in `rights` for each of the `lefts`, and the window length.
            If given, each left id is matched only within its window, and matches also include `start`.
    """
    lookup_table = (
        lookup_table.toDF("id", "key", "value")
        .dropna(subset=["id", "key"])
        .withColumn("id", F.col("id").cast("bigint"))
    )
    value_type = lookup_table.schema["value"].dataType
    entry_bytes = 8 * (1 + len(getattr(value_type, "fields", [value_type])))
    n_columns = max(1, math.ceil(lookup_table.count() * entry_bytes / TILE_BYTES))
    n_tiles = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_rows * min(width, n_columns) / TILE_ROWS,
    )
    grid = TileGrid(math.ceil(n_tiles / n_columns), n_columns)

    rows = rows.withColumn(lefts, F.col(lefts).cast("array<bigint>"))
    probe_rows = rows.withColumn("id", F.xxhash64(*keys)).withColumns(
        {"row": grid.row_of("id"), "column": F.lit(0)}
    )
    if n_columns > 1:
        probe_rows = probe_rows.withColumn("homes", F.transform(lefts, grid.column_of))
        probe_rows = probe_rows.withColumn(
            "column", F.explode(F.array_distinct("homes"))
        )
        array_columns = [lefts, window[0]] if window else [lefts]
        filtered_arrays = {
            name: F.filter(name, lambda _, i: F.col("homes")[i] == F.col("column"))
            for name in array_columns
        }
        probe_rows = probe_rows.withColumns(filtered_arrays).drop("homes")
    entries_by_id = lookup_table.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("entries")
    )
    entries_by_id = entries_by_id.withColumns(
        {"row": grid.each_row(), "column": grid.column_of("id")}
    )

    matches_type = f"array<struct<left:bigint,place:int,value:{value_type.simpleString()}{',start:int' if window else ''}>>"
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*rows.dtypes, ("found", matches_type)]
    )
    search_fn = partial(
        search_tile, lefts=lefts, rights=rights, kept=rows.columns, window=window
    )
    return grid.run(search_fn, schema, probe_rows, entries_by_id)
