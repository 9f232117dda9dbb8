"""Prune a large block of movies to a small set of top-k candidates for each query.

Scores are computed in single precision, keeping only the maximum of each small group of movies. These maxima set
each query's threshold once for the whole block, and only the groups that exceed it are rescored.
"""

import math

import numpy as np

from marquee.functions.numbers import DECIMALS

# Scores are pruned in groups of up to this size, based on each group's maximum.
GROUP_SIZE = 16
# Queries and movies per matrix multiplication, sized so that their scores stay in the CPU cache.
BLOCK_QUERIES = 128
BLOCK_MOVIES = 1_024
# Limit on groups above the threshold per requested result. It is only exceeded when many scores tie.
MAX_GROUPS_PER_RESULT = 4
MAX_DEPTH = 32


class CandidateSelector:
    """Selects candidates from a block of float32 movie vectors, zero-padded to a multiple of `BLOCK_MOVIES`."""

    def __init__(self, vectors: np.ndarray):
        self.n_movies, n_factors = vectors.shape
        padded = np.zeros(
            (math.ceil(self.n_movies / BLOCK_MOVIES) * BLOCK_MOVIES, n_factors),
            np.float32,
        )
        self.vectors = padded[: self.n_movies]
        self.groups = padded.reshape(-1, GROUP_SIZE, n_factors)
        self.vectors[:] = vectors
        self.slabs = padded.reshape(
            -1, BLOCK_MOVIES // GROUP_SIZE, GROUP_SIZE, n_factors
        ).swapaxes(1, 2)

    def suits(self, depth: int) -> bool:
        """Check whether `depth` is small enough for the group maxima to give a tight threshold."""
        return depth <= min(MAX_DEPTH, self.n_movies // (2 * GROUP_SIZE**2))

    def pairs(
        self,
        queries: np.ndarray,
        errors: np.ndarray,
        excluded: np.ndarray,
        min_score: float,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the query and movie indices of all candidate pairs, or None if there are too many.

        Args:
            errors: Error bound on each query's scores.
            excluded: Pairs to exclude, with query indices in row 0 and movie indices in row 1.
            min_score: Exclusive lower bound on a result's score. Must be non-negative.
        """
        queries = queries.astype(np.float32)
        epsilon = 10.0**-DECIMALS
        group_maxima = self._peaks(queries, excluded)
        coarse_maxima = group_maxima.reshape(GROUP_SIZE, -1, len(queries)).max(axis=0)
        kth_largest = np.partition(coarse_maxima.T.astype(float), -depth)[:, -depth]
        thresholds = np.maximum(
            min_score - errors, kth_largest * (1 - epsilon) - 2 * (epsilon + errors)
        )
        thresholds = np.nextafter(thresholds.astype(np.float32), -np.inf)
        group, query = np.divmod(
            np.flatnonzero(group_maxima > thresholds), len(queries)
        )
        if len(group) > MAX_GROUPS_PER_RESULT * depth * len(queries):
            return None
        hit, member = np.nonzero(
            (self.groups[group] @ queries[query, :, None])[..., 0]
            > thresholds[query, None]
        )
        query = query[hit]
        movie = group[hit] * GROUP_SIZE + member
        is_excluded = np.isin(
            movie * len(queries) + query,
            excluded[1] * len(queries) + excluded[0],
            kind="sort",
        )
        is_valid = (movie < self.n_movies) & ~is_excluded
        return query[is_valid], movie[is_valid]

    def _peaks(self, queries: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Return each group's maximum score, ignoring excluded pairs, with shape (n_groups, n_queries)."""
        columns = np.ascontiguousarray(queries.T)
        scores = np.empty((*self.slabs.shape[1:3], len(queries)), np.float32)
        group_maxima = np.empty((len(self.slabs), *scores.shape[1:]), np.float32)
        query, movie = excluded[:, np.argsort(excluded[1])]
        group, member = np.divmod(movie % BLOCK_MOVIES, GROUP_SIZE)
        offsets = np.searchsorted(
            movie, np.arange(len(self.slabs) + 1) * BLOCK_MOVIES
        ).tolist()
        for block, block_maxima, start, stop in zip(
            self.slabs, group_maxima, offsets, offsets[1:]
        ):
            np.matmul(block, columns, out=scores)
            if start < stop:
                scores[member[start:stop], group[start:stop], query[start:stop]] = (
                    -np.inf
                )
            scores.max(axis=0, out=block_maxima)
        return group_maxima.reshape(-1, len(queries))
