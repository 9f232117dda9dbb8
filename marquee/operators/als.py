"""Alternating least squares on explicit ratings, with the weighted regularization of Zhou et al. (2008).

MLlib's ALS fits the same model, but it supports only 32-bit ids, can't warm-start from saved vectors
and puts all ratings of a movie in one task. Here the ratings are hash-partitioned into blocks, once by
user and once by movie. Each half step is one shuffle: vectors are sent to the blocks that need them,
and those blocks are solved. The ratings of a hot user or movie are salted across several blocks, whose
normal equations are then summed.

The replicated vectors are many times the size of the ratings, so each half step processes the blocks
in waves and frees one wave's replicas before creating the next.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import is_finite, is_valid_vector
from marquee.kernels.arrays import from_bytes
from marquee.kernels.least_squares import (
    BLOCK_SCHEMA,
    SOLVED_SCHEMA,
    pack_block,
    solve_block,
    solve_summed,
)
from marquee.operators.joins import (
    group_round_robin,
    semi_join,
    with_join_hint,
    skew_join,
    union_all,
)
from marquee.session import (
    CheckpointScope,
    reliable_checkpoint,
    run_concurrently,
    checkpoint_and_clean_shuffle,
)

# Ratings per block. In the worst case each needs its own vector, which totals 200 MB at 50 factors.
BLOCK_ROWS = 500_000
# Large blocks pay off over many half steps. Fold-in runs only one, so it uses smaller blocks (40 MB worst case).
FOLD_IN_BLOCK_ROWS = 100_000
# Maximum fraction of a block that a single user or movie may occupy.
MAX_BLOCK_FRACTION = 0.25
# Blocks per core in a wave. Raised as needed to stay within MAX_WAVES, because each wave scans all vectors.
WAVE_BLOCKS_PER_CORE = 2
MAX_WAVES = 10
OPPOSITE_KEY = {"uid": "mid", "mid": "uid"}


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters. The defaults are the production values."""

    n_factors: int = 50
    reg: float = 0.01
    iterations: int = 5
    seed: int = 1


PRODUCTION_SETTINGS = Settings()


class Model(NamedTuple):
    """A fitted model.

    Attributes:
        users: Rows of `(uid, n_ratings, features)`.
        movies: Rows of `(mid, n_ratings, features)`.
        progress: Rows of `(iteration, n_rows, rmse)`, the training error after each iteration.
        n_factors: The number of latent factors per vector.
    """

    users: DataFrame
    movies: DataFrame
    progress: DataFrame
    n_factors: int


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into blocks for solving either the user or the movie vectors."""

    blocks: DataFrame
    n_blocks: int
    has_split_ids: bool

    def needs(self) -> DataFrame:
        """Return `(to_block, id)` rows listing the opposite-side vectors that each block requires."""
        return self.blocks.selectExpr("block AS to_block", "explode(partners) AS id")

    def waves(self) -> list[range]:
        """Return the ranges of block ids that are solved together."""
        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        wave_size = n_cores * max(
            WAVE_BLOCKS_PER_CORE, math.ceil(self.n_blocks / n_cores / MAX_WAVES)
        )
        return [
            range(self.n_blocks)[start : start + wave_size]
            for start in range(0, self.n_blocks, wave_size)
        ]

    def solve(
        self, routed_vectors: DataFrame, reg: float, kept: CheckpointScope
    ) -> DataFrame:
        """Solve this side's vectors from the other side's `(to_block, id, features)`, checkpointing them in `kept`."""
        solved = union_all(
            *(
                kept.keep(self._solve_wave(wave, routed_vectors, reg))
                for wave in self.waves()
            )
        )
        return (
            self._rejoin_split_ids(solved, reg, kept) if self.has_split_ids else solved
        )

    def _solve_wave(
        self, wave: range, routed_vectors: DataFrame, reg: float
    ) -> DataFrame:
        grouped_blocks, grouped_vectors = (
            group_round_robin(
                df.where(F.col(block_col).between(wave[0], wave[-1])),
                block_col,
                len(wave),
            )
            for df, block_col in ((self.blocks, "block"), (routed_vectors, "to_block"))
        )
        return grouped_blocks.cogroup(grouped_vectors).applyInArrow(
            lambda block, vectors: solve_block(block, vectors, reg), SOLVED_SCHEMA
        )

    def _rejoin_split_ids(
        self, solved: DataFrame, reg: float, kept: CheckpointScope
    ) -> DataFrame:
        equations = vector_to_array(
            Summarizer.sum(array_to_vector(_deserialize_vector("features")))
        ).alias("features")
        summed = (
            solved.where("is_split")
            .groupBy("id")
            .agg(F.sum("n_ratings").alias("n_ratings"), equations)
        )
        merged = summed.mapInArrow(
            lambda batches: (solve_summed(batch, reg) for batch in batches),
            SOLVED_SCHEMA,
        )
        # A hot id has so many ratings that practically every block needs its vector.
        all_blocks = F.sequence(F.lit(0), F.lit(self.n_blocks - 1))
        return solved.where("NOT is_split").unionByName(
            kept.keep(merged).withColumn("to_blocks", all_blocks)
        )


class TrainingSet(NamedTuple):
    """User and movie rating blocks, reusable across fits."""

    users: RatingBlocks
    movies: RatingBlocks

    def fit(
        self,
        settings: Settings = PRODUCTION_SETTINGS,
        start: DataFrame | None = None,
        kept: CheckpointScope | None = None,
    ) -> Model:
        """Fit the model, initializing the movie vectors randomly or from the `(mid, features)` rows in `start`.

        Each half step writes a checkpoint that replaces the previous one, so losing an executor costs
        at most part of a half step. Releasing `kept` also deletes the final vectors.
        """
        routes = self.users.needs()
        routed_vectors = (
            routes.withColumn("features", _random_vector(settings))
            if start is None
            else _join_movie_vectors(routes, start)
        )
        kept, progress = kept or CheckpointScope(), []
        with CheckpointScope() as user_scope, CheckpointScope() as movie_scope:
            for iteration in range(1, settings.iterations + 1):
                is_last = iteration == settings.iterations
                users = self.users.solve(
                    routed_vectors, settings.reg, kept if is_last else user_scope
                )
                movie_scope.release()
                movies = self.movies.solve(
                    _route_to_blocks(users),
                    settings.reg,
                    kept if is_last else movie_scope,
                )
                user_scope.release()
                routed_vectors = _route_to_blocks(movies)
                metrics = movies.selectExpr(
                    f"{iteration} AS iteration",
                    "coalesce(sum(n_ratings), 0) AS n_rows",
                    "sqrt(sum(squared_error) / sum(n_ratings)) AS rmse",
                )
                progress.append(reliable_checkpoint(metrics))
        return Model(
            _select_vectors(users, "uid"),
            _select_vectors(movies, "mid"),
            union_all(*progress),
            settings.n_factors,
        )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a finite score, for use in training or evaluation."""
    return ratings.where(is_finite("score")).select("uid", "mid", "score")


def filter_valid_vectors(
    vectors: DataFrame, n_factors: int = PRODUCTION_SETTINGS.n_factors
) -> DataFrame:
    """Return the saved vectors that have `n_factors` elements, all finite."""
    return vectors.where(is_valid_vector("features", n_factors))


def build_training_set(
    ratings: DataFrame,
    block_rows: int = BLOCK_ROWS,
    fits_at_once: int = 1,
    kept: CheckpointScope | None = None,
) -> TrainingSet:
    """Partition the ratings with a finite score into enough blocks to use every core, checkpointed in `kept`."""
    return TrainingSet(
        *_build_rating_blocks(
            ratings, ["uid", "mid"], block_rows, fits_at_once, kept or CheckpointScope()
        )
    )


def train(
    ratings: DataFrame,
    settings: Settings = PRODUCTION_SETTINGS,
    block_rows: int = BLOCK_ROWS,
    kept: CheckpointScope | None = None,
) -> Model:
    """Fit the model from a random initialization. Releasing `kept` deletes its vectors."""
    with CheckpointScope() as block_scope:
        return build_training_set(ratings, block_rows, kept=block_scope).fit(
            settings, kept=kept
        )


def resume_training(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    settings: Settings = PRODUCTION_SETTINGS,
) -> Model:
    """Warm-start the model from saved movie vectors, using only the ratings of movies that have one."""
    with CheckpointScope() as block_scope:
        with CheckpointScope() as temp_scope:
            # Checkpoint the join: building the blocks takes five passes, and each would otherwise shuffle all ratings.
            matched_ratings = temp_scope.keep(
                semi_join(filter_valid_ratings(ratings), movie_vectors, "mid")
            )
            training_set = build_training_set(matched_ratings, kept=block_scope)
        return training_set.fit(settings, start=movie_vectors)


def fold_in(
    ratings: DataFrame, movie_vectors: DataFrame, reg: float = PRODUCTION_SETTINGS.reg
) -> DataFrame:
    """Solve for the user vectors that best fit the ratings, holding the movie vectors fixed."""
    with CheckpointScope() as temp_scope:
        matched_ratings = temp_scope.keep(semi_join(ratings, movie_vectors, "mid"))
        (user_blocks,) = _build_rating_blocks(
            matched_ratings,
            ["uid"],
            FOLD_IN_BLOCK_ROWS,
            fits_at_once=1,
            kept=temp_scope,
        )
        return _select_vectors(
            user_blocks.solve(
                _join_movie_vectors(user_blocks.needs(), movie_vectors),
                reg,
                CheckpointScope(),
            ),
            "uid",
        )


def _build_rating_blocks(
    ratings: DataFrame,
    keys: list[str],
    block_rows: int,
    fits_at_once: int,
    kept: CheckpointScope,
) -> list[RatingBlocks]:
    """Assign each rating to a user block and a movie block, then pack the blocks for each side in `keys`."""
    spark, rows = ratings.sparkSession, filter_valid_ratings(ratings)
    slice_rows = math.ceil(block_rows * MAX_BLOCK_FRACTION)
    n_rows, *hot_id_results = run_concurrently(
        spark,
        rows.count,
        *(partial(_find_hot_ids, rows, key, slice_rows) for key in keys),
    )
    hot_ids = {key: ids for key, ids in zip(keys, hot_id_results) if ids is not None}
    n_blocks = max(
        math.ceil(spark.sparkContext.defaultParallelism / fits_at_once),
        math.ceil(n_rows / block_rows),
    )

    for key in OPPOSITE_KEY:
        block = F.pmod(F.xxhash64(key), F.lit(n_blocks))
        is_split = F.lit(False)
        if key in hot_ids:
            rows = skew_join(
                rows.drop("n_slices"), with_join_hint(hot_ids[key]), key, "left"
            )
            salt = F.pmod(
                F.xxhash64(F.monotonically_increasing_id()),
                F.coalesce("n_slices", F.lit(1)),
            )
            block = (block + salt) % n_blocks
            is_split = F.isnotnull("n_slices")
        rows = rows.withColumns(
            {f"{key}_block": block.cast("int"), f"{key}_is_split": is_split}
        )

    def build_side(key: str) -> RatingBlocks:
        opposite_key = OPPOSITE_KEY[key]
        assigned = rows.selectExpr(
            f"{key}_block AS block",
            f"{key} AS id",
            f"{key}_is_split AS is_split",
            f"{opposite_key} AS partner",
            f"{opposite_key}_block AS partner_block",
            "score",
        )
        packed = group_round_robin(assigned, "block", n_blocks).applyInArrow(
            pack_block, BLOCK_SCHEMA
        )
        return RatingBlocks(kept.keep(packed), n_blocks, key in hot_ids)

    with CheckpointScope() as salt_scope:
        if hot_ids:
            # The salt depends on row order, so checkpoint it to keep it consistent across both sides and all retries.
            rows = salt_scope.keep(rows)
        return run_concurrently(spark, *(partial(build_side, key) for key in keys))


def _find_hot_ids(rows: DataFrame, key: str, slice_rows: int) -> DataFrame | None:
    """Return the ids with more than `slice_rows` ratings and the `n_slices` to split each into, or None if none exist."""
    slice_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    hot_ids = checkpoint_and_clean_shuffle(slice_counts.where("n_slices > 1"))
    return None if hot_ids.isEmpty() else hot_ids


def _random_vector(settings: Settings) -> Column:
    """Generate a vector of roughly unit norm by hashing `id`, so that it doesn't depend on partitioning.

    Scores are positive, and a positive initialization gives far lower held-out error after a few iterations.
    """
    scale = math.sqrt(3 / settings.n_factors) / 2**32
    hash_exprs = (
        f"pmod(xxhash64({settings.seed}, id, {factor}), {2**32})"
        for factor in range(settings.n_factors)
    )
    return F.expr(
        f"array({', '.join(f'{hash_expr} * {scale}D' for hash_expr in hash_exprs)})"
    )


def _join_movie_vectors(routes: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    return skew_join(routes, movie_vectors.selectExpr("mid AS id", "features"), "id")


def _route_to_blocks(solved: DataFrame) -> DataFrame:
    return solved.selectExpr("explode(to_blocks) AS to_block", "id", "features")


def _select_vectors(solved: DataFrame, key: str) -> DataFrame:
    return solved.select(
        F.col("id").alias(key),
        "n_ratings",
        _deserialize_vector("features").alias("features"),
    )


def _deserialize_vector(binary_col: str) -> Column:
    return F.arrow_udf(from_bytes, "array<double>")(binary_col)
