"""Exact top-k similarity search between queries and movies, without materializing the cross join.

Queries are hash-partitioned into the rows of a grid and movies into its columns. Each task processes one
tile: it keeps the movies in memory, scores the queries in chunks and emits only top-k candidates. Only
vectors and short lists are shuffled; nothing is broadcast, and no skewed key can overload a task.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.kernels.arrays import normalised
from marquee.kernels.overlaps import coded_tile, sparse_tile
from marquee.kernels.pieces import BUILD_SIDE_INPUT, tidy, iter_tile_chunks
from marquee.kernels.tiles import (
    ROUNDING_UNIT,
    LISTS_SCHEMA,
    dense_tile,
    merged_lists,
    mutual_tile,
)
from marquee.operators.joins import with_join_hint, skew_join, union_all
from marquee.operators.ranking import array_or_empty
from marquee.session import checkpoint_and_clean_shuffle

# Two movies are similar if their cosine similarity exceeds this threshold.
SIMILARITY_THRESHOLD = 0.6
UNLIMITED = 2**31 - 1
# Queries and movies per tile. Each side is replicated once per tile of the other, so large tiles minimize shuffle.
# Only the movies are held in memory, which takes 40 MB at 50 factors.
TILE_SHAPE = (500_000, 100_000)
TEXT_TILE_SHAPE = (500_000, 50_000)
# Extra grid rows are added only while core utilization would be below this fraction.
MIN_UTILIZATION = 0.75
# Documents that average more terms than this count as multiple slots when sizing a tile.
TERMS_PER_SLOT = 100
# Width of the bitmask that encodes a set of grid columns. Columns that share a bit are probed together.
MASK_BITS = 64
# An estimated score threshold should admit ESTIMATE_MULTIPLIER * depth matches, plus ESTIMATE_MARGIN per grid column.
ESTIMATE_MULTIPLIER = 1.5
ESTIMATE_MARGIN = 4


@dataclass(frozen=True)
class TileGrid:
    """A two-dimensional partitioning of queries and movies into tiles."""

    n_rows: int
    n_columns: int

    @classmethod
    def covering(
        cls,
        queries: DataFrame,
        movies: DataFrame,
        tile_shape: tuple[int, int],
        size: str = "count(*)",
    ) -> Self:
        """Return the smallest grid whose tiles fit `tile_shape` and whose task waves use most of the cores.

        `size` is the SQL aggregate that measures each side. Tiles have similar run times, so having
        slightly more tiles than cores would double the total time.
        """
        (n_queries,), (n_movies,) = (
            queries.selectExpr(size).union(movies.selectExpr(size)).collect()
        )
        n_columns = max(1, math.ceil(n_movies / tile_shape[1]))
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        for n_slots in itertools.count(n_cores, n_cores):
            grid = cls(n_slots // n_columns, n_columns)
            if (
                grid.n_rows * tile_shape[0] >= n_queries
                and grid.n_tiles >= MIN_UTILIZATION * n_slots
            ):
                return grid

    @property
    def n_tiles(self) -> int:
        """The number of tiles, each of which is one task."""
        return self.n_rows * self.n_columns

    def row_of(self, key: Column | str) -> Column:
        """Hash a query key to its grid row."""
        return F.pmod(F.xxhash64(key), F.lit(self.n_rows))

    def column_of(self, key: Column | str) -> Column:
        """Hash a movie key to its grid column."""
        return F.pmod(F.xxhash64(key), F.lit(self.n_columns))

    def each_row(self) -> Column:
        """Replicate a record across all grid rows."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.n_rows - 1)))

    def each_column(self) -> Column:
        """Replicate a record across all grid columns."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.n_columns - 1)))

    def run(
        self,
        kernel: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
        *inputs: DataFrame,
    ) -> DataFrame:
        """Run `kernel` on every tile, one chunk of queries at a time.

        Each input has a `row` and a `column`, and becomes one argument of the kernel: first the
        queries, then all of the tile's movies sorted by `id`, then any extra rows matching the queries on `id`.
        """
        n_inputs = len(inputs)

        @tidy
        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for kernel_args in iter_tile_chunks(batches, n_inputs):
                yield from kernel(*kernel_args)

        records = union_all(
            *(df.withColumn("input", F.lit(i)) for i, df in enumerate(inputs)),
            fill_missing=True,
        )
        tile_id = (F.col("row") * self.n_columns + F.col("column")).cast("int")
        partitioned = (
            records.withColumn("tile", tile_id)
            .drop("row", "column")
            .repartitionById(self.n_tiles, "tile")
        )
        sort_key = F.when(
            F.col("input") != BUILD_SIDE_INPUT, F.coalesce("id", F.lit(0))
        )
        # Replace null arrays with empty ones: Spark converts long runs of null arrays to Arrow very slowly.
        filled_arrays = {
            name: array_or_empty(name)
            for name, dtype in records.dtypes
            if dtype.startswith("array")
        }
        return (
            partitioned.sortWithinPartitions(sort_key, "id")
            .withColumns(filled_arrays | {"turn": sort_key})
            .mapInArrow(score_tile, schema)
        )

    def match(
        self, kernel: Callable[..., Iterator[pa.RecordBatch]], *inputs: DataFrame
    ) -> DataFrame:
        """Run a top-k `kernel` and merge the per-tile lists into one `(id, n_matches, recs)` row per query."""

        def find_matches(
            queries: pa.Table, movies: pa.Table, *extra_inputs: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            if queries.num_rows and movies.num_rows:
                yield from kernel(queries, movies, *extra_inputs)

        lists = self.run(find_matches, LISTS_SCHEMA, *inputs)
        if self.n_columns > 1:
            partitioned = lists.repartition(self.n_tiles, "id").sortWithinPartitions(
                "id"
            )
            lists = partitioned.mapInArrow(tidy(merged_lists), LISTS_SCHEMA)
        return lists.drop("depth")


def top_k_dot_products(
    queries: DataFrame,
    key: str,
    movies: DataFrame,
    floor: float,
    depth: int,
    excluded: DataFrame | None = None,
    tile_shape: tuple[int, int] = TILE_SHAPE,
    counting: bool = False,
) -> DataFrame:
    """Return `(key, recs)` per query, listing the `depth` movies with the highest dot product above `floor`.

    Args:
        queries: Rows of `(key, features)`.
        movies: Rows of `(mid, features)`.
        floor: Exclusive score threshold. Must be non-negative.
        excluded: Pairs of `(key, rid)` to exclude before truncating to `depth`. May contain duplicates.
        counting: Whether to add `n_matches`, the number of matches before truncation.
    """
    grid = TileGrid.covering(queries, movies, tile_shape)
    row = grid.row_of("id")
    column = grid.column_of("id")
    inputs = [
        queries.selectExpr(f"{key} AS id", "features").withColumns(
            {"row": row, "column": grid.each_column()}
        ),
        movies.selectExpr("mid AS id", "features").withColumns(
            {"row": grid.each_row(), "column": column}
        ),
    ]
    if excluded is not None:
        excluded_pairs = excluded.selectExpr(f"{key} AS id", "rid").distinct()
        inputs.append(
            excluded_pairs.withColumns({"row": row, "column": grid.column_of("rid")})
        )
    lists = grid.match(
        partial(dense_tile, floor=floor, depth=depth, counting=counting), *inputs
    )
    return lists.selectExpr(
        f"id AS {key}", *(["n_matches"] if counting else []), "recs"
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows whose feature vector is all zeros."""
    return vectors.where("array_max(features) > 0 OR array_min(features) < 0")


def normalize_vectors(movies: DataFrame) -> DataFrame:
    """Drop zero vectors and normalize the rest to unit length."""
    return drop_zero_vectors(movies).select(
        "mid", F.arrow_udf(normalised, "array<double>")("features").alias("features")
    )


def find_cosine_neighbours(
    movies: DataFrame,
    depth: int = UNLIMITED,
    floor: float = SIMILARITY_THRESHOLD,
    tile_shape: tuple[int, int] = TILE_SHAPE,
    counting: bool = False,
) -> DataFrame:
    """Return `(mid, recs)` per movie, listing the other movies with a cosine similarity above `floor`."""
    unit_vectors = normalize_vectors(movies)
    if depth == UNLIMITED and not counting:
        return _compute_symmetric_dot_products(unit_vectors, floor, tile_shape)
    self_pairs = movies.selectExpr("mid", "mid AS rid")
    return top_k_dot_products(
        unit_vectors,
        "mid",
        unit_vectors,
        floor,
        depth,
        self_pairs,
        tile_shape,
        counting,
    )


def _compute_symmetric_dot_products(
    movies: DataFrame, floor: float, tile_shape: tuple[int, int]
) -> DataFrame:
    """Return `(mid, recs)` per movie, listing all other movies with a dot product above `floor`.

    Without truncation, matches are symmetric, so each pair of grid columns is scored in only one direction.
    """
    grid = TileGrid.covering(movies, movies, tile_shape)
    vectors = movies.selectExpr("mid AS id", "features")
    own_column = grid.column_of("id")
    column = F.col("column")
    should_probe = (own_column == column) | (
        (own_column < column) == ((own_column + column) % 2 == 0)
    )
    # Hash twice so that the movies in one grid column are spread across all grid rows.
    row = grid.row_of(F.xxhash64("id"))
    probe_side = vectors.withColumns({"row": row, "column": grid.each_column()}).where(
        should_probe
    )
    build_side = vectors.withColumns({"row": grid.each_row(), "column": own_column})
    lists = grid.match(
        partial(mutual_tile, floor=floor, depth=UNLIMITED), probe_side, build_side
    )
    return lists.selectExpr("id AS mid", "recs")


def top_k_sparse_dot_products(
    queries: DataFrame,
    postings: DataFrame,
    floor: float = 0.0,
    tile_shape: tuple[int, int] = TEXT_TILE_SHAPE,
) -> DataFrame:
    """Return `(id, recs)` per query, listing the documents with the highest dot product of term weights.

    Each query is first scored in the grid column with the most postings for its rarest term. That gives a
    score threshold, and the query then probes only the columns containing a term needed to reach it.
    A query is shuffled as a single row, with its weighted terms dictionary-encoded. Postings are replicated
    only to the grid rows where a query uses their term.

    With a large `depth`, every column would return a full list, although only its top few survive the merge.
    Such queries estimate their final threshold from the first column, and are retried without the estimate
    if too few documents pass it.

    Args:
        queries: Rows of `(id, term, weight, depth)`; `depth` is the maximum number of results for the query.
        postings: Rows of `(id, term, weight)`. All weights are positive.
    """
    queries = checkpoint_and_clean_shuffle(queries)
    size = f"greatest(approx_count_distinct(id), count(*) DIV {TERMS_PER_SLOT})"
    grid = TileGrid.covering(queries, postings, tile_shape, size)
    queries = queries.select(
        "id", "term", "weight", "depth", grid.row_of("id").alias("row")
    )
    postings = postings.withColumn("column", grid.column_of("id"))
    posting_lists = postings.groupBy("term", "column").agg(
        F.collect_list(F.struct("id", "weight")).alias("holders")
    )
    if grid.n_columns == 1:
        matching_postings = skew_join(
            posting_lists, queries.select("term", "row").distinct(), "term"
        )
        lists = grid.match(
            partial(sparse_tile, floor=floor),
            queries.withColumn("column", F.lit(0)),
            matching_postings,
        )
        return lists.drop("n_matches")

    code_keys = ["row", "term", "weight"]
    codes = checkpoint_and_clean_shuffle(
        queries.select(*code_keys)
        .distinct()
        .withColumn("code", F.monotonically_increasing_id())
    )
    encoded_queries = (
        skew_join(queries, codes, code_keys)
        .groupBy("id", "row", "depth")
        .agg(F.collect_list("code").alias("codes"))
    )
    codebook = codes.groupBy("row", "term").agg(
        F.collect_list(F.struct("code", "weight")).alias("meanings")
    )
    codes_by_term = codebook.groupBy("term").agg(
        F.collect_list(F.struct("row", "meanings")).alias("uses")
    )
    encoded_queries, posting_lists = checkpoint_and_clean_shuffle(
        encoded_queries
    ), checkpoint_and_clean_shuffle(skew_join(posting_lists, codes_by_term, "term"))

    def run_probes(
        probes: DataFrame, build_side: DataFrame = posting_lists
    ) -> DataFrame:
        inputs = encoded_queries.join(probes, "id"), build_side.select(
            "term", "column", "holders", F.inline("uses")
        )
        return grid.match(partial(coded_tile, floor=floor), *inputs).drop("n_matches")

    probes = _visits(queries, posting_lists, grid, run_probes)
    estimates = probes.where("guess > 0").select("id", "guess")
    if estimates.isEmpty():
        return run_probes(probes)
    lists = checkpoint_and_clean_shuffle(run_probes(probes))
    list_stats = lists.selectExpr(
        "id", "size(recs) AS n_found", "array_min(recs.r) AS bar"
    )
    outcomes = (
        estimates.distinct()
        .join(encoded_queries.select("id", "depth"), "id")
        .join(list_stats, "id", "left")
    )
    retry_ids = checkpoint_and_clean_shuffle(
        outcomes.where("n_found IS NULL OR n_found < depth OR bar < guess").select("id")
    )
    if retry_ids.isEmpty():
        return lists
    retry_terms = with_join_hint(
        checkpoint_and_clean_shuffle(
            queries.join(retry_ids, "id").select("term").distinct()
        )
    )
    retried_lists = run_probes(
        probes.join(retry_ids, "id").withColumn("guess", F.lit(0.0)),
        posting_lists.join(retry_terms, "term", "left_semi"),
    )
    return lists.join(with_join_hint(retry_ids), "id", "left_anti").unionByName(
        retried_lists
    )


def _visits(
    queries: DataFrame,
    holders: DataFrame,
    grid: TileGrid,
    match: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `(id, column)` pairs to probe, pruning grid columns that cannot contribute to a query's top k.

    `holders` contains the posting lists. The output column `guess` is the estimated score threshold, or zero if none.
    """
    n_postings = F.size("holders")
    term_stats = holders.groupBy("term").agg(
        F.sum(n_postings).alias("n_holders"),
        F.max(F.array_max("holders.weight")).alias("ceiling"),
        F.max_by("column", F.struct(n_postings, "column")).alias("home"),
        F.expr(f"bit_or(shiftleft(1L, int(column % {MASK_BITS}))) AS held_in"),
    )
    query_terms = checkpoint_and_clean_shuffle(skew_join(queries, term_stats, "term"))
    initial_probes = query_terms.groupBy("id", "depth").agg(
        F.min_by("home", F.struct("n_holders", "term")).alias("column")
    )
    initial_probes = checkpoint_and_clean_shuffle(
        initial_probes.withColumn("guess", F.lit(0.0))
    )
    cutoff_rank = f"int(ceil({ESTIMATE_MULTIPLIER}D * depth / {grid.n_columns})) + {ESTIMATE_MARGIN}"
    estimate_expr = f"coalesce(if({cutoff_rank} <= depth / 2, get(recs, {cutoff_rank} - 1).r, NULL), 0D) AS guess"
    initial_results = match(initial_probes.drop("depth")).join(
        with_join_hint(initial_probes.select("id", "depth")), "id"
    )
    initial_results = initial_results.selectExpr(
        "id", "size(recs) AS n_found", "array_min(recs.r) AS bar", estimate_expr
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("n_holders"), "term")
    upper_bound = F.sum(F.col("weight") * F.col("ceiling")).over(frequency_window)
    term_bounds = query_terms.withColumn(
        "reach", upper_bound * (1 + ROUNDING_UNIT) + 2 * ROUNDING_UNIT
    ).join(initial_results, "id", "left")
    essential_terms = term_bounds.where(
        "n_found IS NULL OR n_found < depth OR reach >= bar"
    )
    masks = checkpoint_and_clean_shuffle(
        essential_terms.groupBy("id", "guess")
        .agg(F.bit_or("held_in").alias("held_in"))
        .fillna(0.0, "guess")
    )
    probes = masks.withColumn("column", grid.each_column()).where(
        f"getbit(held_in, column % {MASK_BITS}) = 1"
    )
    return probes.select("id", "column", "guess")
