"""Score one tile (a block of queries against a block of movies) and keep the top-k matches.

Every kernel yields batches of `LISTS_SCHEMA`: for each query in `askers` with a score above `floor`,
its top `depth` movies ordered by score and then id. `floor` must be non-negative.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.numbers import DECIMALS
from marquee.kernels.arrays import as_lists, as_matrix
from marquee.kernels.pieces import chunk_by_key
from marquee.kernels.shortlists import GROUP_SIZE, BLOCK_QUERIES, CandidateSelector

LISTS_SCHEMA = (
    "id bigint, depth int, n_matches bigint, recs array<struct<rid:bigint,r:double>>"
)
# Queries and movies per matrix multiplication, sized so that the scores fit in the CPU cache.
CHUNK_ASKERS = 256
CHUNK_MOVIES = 4_096
# Queries per probe chunk. Only a fraction of them probes any given cell.
CHUNK_PROBERS = 2_048
# A chunk that produces more matches than this is retried with fewer queries.
CHUNK_MATCHES = 2**20
ROUNDING_UNIT = 10.0**-DECIMALS
# The float32 prefilter is only worthwhile if at most this fraction of the movies needs rescoring.
MAX_RESCORE_FRACTION = 0.4
# Dot products of larger values could overflow float32.
MAX_PREFILTER_VALUE = 1e15


class _TopKAccumulator:
    """Accumulate matches for a chunk of queries. Each query's threshold rises as its top-k fills, pruning most scores.

    If `errors` gives per-query score error bounds, the thresholds allow for them and `recheck` computes exact scores.
    """

    def __init__(
        self,
        ids: np.ndarray,
        rids: np.ndarray,
        floor: float,
        depth: int,
        errors: np.ndarray | None = None,
    ):
        self.ids = ids
        self.rids = rids
        self.depth = depth
        self.least = floor + ROUNDING_UNIT / 2
        self.is_screening = errors is not None
        self.errors = np.zeros(len(ids)) if errors is None else errors
        self.bars = self.least - self.errors
        self.best = np.zeros((len(ids), depth)) if depth < len(rids) else None
        self.found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.n_found = 0

    @property
    def is_crowded(self) -> bool:
        """Whether the chunk has too many matches and must be split."""
        return self.n_found > CHUNK_MATCHES and len(self.ids) > 1

    def add(self, askers: np.ndarray, movies: np.ndarray, scores: np.ndarray) -> None:
        """Add a score matrix with one row per movie, given the indices of its queries and movies."""
        min_groups = 1 if self.is_screening and self.best is None else 2 * self.depth
        group_size = max(1, min(GROUP_SIZE, len(movies) // min_groups))
        n_grouped = len(movies) // group_size * group_size
        if n_grouped < len(movies):
            self.add(askers, movies[n_grouped:], scores[n_grouped:])
        groups = scores[:n_grouped].reshape(group_size, -1, len(askers))
        group_max = groups.max(axis=0) if group_size > 1 else scores
        active = np.flatnonzero(group_max.max(axis=0) > self.bars[askers])
        if not len(active):
            return
        if len(active) < len(askers):
            group_max = group_max.take(active, axis=1)
        if self.best is not None:
            self._raise_bars(askers[active], group_max)
        group, query = np.divmod(
            np.flatnonzero(group_max > self.bars[askers[active]]), len(active)
        )
        query = active[query]
        members = groups[:, group, query]
        member, hit = np.divmod(
            np.flatnonzero(members > self.bars[askers[query]]), max(1, len(query))
        )
        self.found.append(
            (
                askers[query[hit]],
                movies[member * len(group_max) + group[hit]],
                members[member, hit],
            )
        )
        self.n_found += len(hit)

    def recheck(self, left: np.ndarray, right: np.ndarray) -> int:
        """Compute exact scores for matches still above their thresholds. Return the number of movies rescored."""
        queries, movies, scores = map(np.concatenate, zip(*self.found))
        mask = scores > self.bars[queries]
        queries = queries[mask]
        movies = movies[mask]
        exact_scores = np.empty(mask.sum())
        unique_movies, inverse = np.unique(movies, return_inverse=True)
        for chunk_idx, chunk in enumerate(
            _chunk_positions(unique_movies, CHUNK_MOVIES)
        ):
            in_chunk = inverse // CHUNK_MOVIES == chunk_idx
            exact_scores[in_chunk] = (right[chunk] @ left.T)[
                inverse[in_chunk] % CHUNK_MOVIES, queries[in_chunk]
            ]
        self.found, self.bars[:] = [(queries, movies, exact_scores)], self.least
        return len(unique_movies)

    def lists(self, counts: np.ndarray | None = None) -> pa.RecordBatch:
        """Return the final top-k lists."""
        queries, movies, scores = map(np.concatenate, zip(*self.found))
        mask = scores > self.bars[queries]
        matches = queries[mask], movies[mask], scores[mask].round(DECIMALS)
        return build_match_lists(self.ids, self.rids, self.depth, matches, counts)

    def _raise_bars(self, askers: np.ndarray, group_max: np.ndarray) -> None:
        """Raise each threshold to just below the `depth`-th largest group maximum, so ties after rounding pass."""
        top_scores = np.partition(
            np.hstack([self.best[askers], group_max.T]), -self.depth
        )[:, -self.depth :]
        self.best[askers], margins = top_scores, 2 * (
            ROUNDING_UNIT + self.errors[askers]
        )
        self.bars[askers] = np.maximum(
            self.bars[askers], top_scores[:, 0] * (1 - ROUNDING_UNIT) - margins
        )


def dense_tile(
    askers: pa.Table,
    movies: pa.Table,
    excluded: pa.Table | None = None,
    *,
    floor: float,
    depth: int,
    counting: bool,
) -> Iterator[pa.RecordBatch]:
    """Match vectors by dot product, skipping the `(id, rid)` pairs in `excluded`. If `counting`, count all matches.

    When few pairs reach the top-k, all pairs are prefiltered in float32, which is twice as fast. Every pair
    within the worst-case rounding error of the cutoff is then rescored in float64, so results are exact.
    A small top-k over many movies is prefiltered in a single pass; otherwise chunk by chunk, with rising thresholds.
    """
    if not np.array_equal(movies["id"], np.sort(movies["id"])):
        movies = movies.select(["id", "features"]).sort_by("id")
    ids, left = askers["id"].to_numpy(), as_matrix(askers["features"])
    rids, right = movies["id"].to_numpy(), as_matrix(movies["features"])
    exclusions, score_buffer = _excluded_pair_indices(
        askers, movies, excluded
    ), np.empty(CHUNK_MOVIES * CHUNK_ASKERS)
    errors = None if counting else _prefilter_error_bounds(left, right)
    selector = None if errors is None else CandidateSelector(right)
    movie_vectors = selector.vectors if selector else right

    def match_single_pass(first: int, last: int) -> pa.RecordBatch | None:
        chunk = left[first:last]
        min_score = floor + ROUNDING_UNIT / 2
        chunk_exclusions = exclusions[
            :, slice(*np.searchsorted(exclusions[0], [first, last]))
        ] - np.array([[first], [0]])
        pairs = (
            None
            if errors is None
            else selector.pairs(
                chunk, errors[first:last], chunk_exclusions, min_score, depth
            )
        )
        if pairs is None:
            return match_chunk(first, last)
        scores = np.vecdot(chunk[pairs[0]], right[pairs[1]])
        matches = (
            column[scores > min_score] for column in (*pairs, scores.round(DECIMALS))
        )
        return build_match_lists(ids[first:last], rids, depth, matches)

    def match_chunk(first: int, last: int) -> pa.RecordBatch | None:
        nonlocal errors, movie_vectors
        chunk, n_queries = left[first:last].astype(movie_vectors.dtype), last - first
        top_k = _TopKAccumulator(
            ids[first:last],
            rids,
            floor,
            depth,
            None if errors is None else errors[first:last],
        )
        counts = np.zeros(n_queries, np.int64)
        excluded_queries, excluded_movies = exclusions[
            :, slice(*np.searchsorted(exclusions[0], [first, last]))
        ]
        for start in range(0, len(rids), CHUNK_MOVIES):
            stop = min(start + CHUNK_MOVIES, len(rids))
            scores = score_buffer.view(movie_vectors.dtype)[
                : (stop - start) * n_queries
            ].reshape(-1, n_queries)
            np.matmul(movie_vectors[start:stop], chunk.T, out=scores)
            in_chunk = (excluded_movies >= start) & (excluded_movies < stop)
            scores[
                excluded_movies[in_chunk] - start, excluded_queries[in_chunk] - first
            ] = -np.inf
            if counting:
                counts += (scores > floor + ROUNDING_UNIT / 2).sum(
                    axis=0, dtype=np.uint16
                )
            top_k.add(np.arange(n_queries), np.arange(start, stop), scores)
            if top_k.is_crowded:
                errors, movie_vectors = None, right
                return None
        if top_k.is_screening and top_k.recheck(
            left[first:last], right
        ) > MAX_RESCORE_FRACTION * len(rids):
            errors, movie_vectors = None, right
        return top_k.lists(counts if counting else None)

    if selector and selector.suits(depth):
        return _match_in_chunks(match_single_pass, len(ids), BLOCK_QUERIES)
    return _match_in_chunks(match_chunk, len(ids), CHUNK_ASKERS)


def mutual_tile(
    askers: pa.Table, movies: pa.Table, *, floor: float, depth: int
) -> Iterator[pa.RecordBatch]:
    """Match movies against other movies. For queries from another block, also emit the reverse matches."""
    self_pairs = pa.table({"id": askers["id"], "rid": askers["id"]})
    block_ids = movies["id"].to_numpy()
    for lists in chunk_by_key(
        dense_tile(
            askers, movies, self_pairs, floor=floor, depth=depth, counting=False
        ),
        "id",
    ):
        yield from lists.combine_chunks().to_batches()
        cross_block = lists.filter(~np.isin(lists["id"].to_numpy(), block_ids))
        if len(cross_block):
            matched_ids, scores = (
                field.to_numpy()
                for field in pc.list_flatten(cross_block["recs"]).flatten()
            )
            ids, query_indices = np.unique(matched_ids, return_inverse=True)
            rids, inverse = np.unique(cross_block["id"].to_numpy(), return_inverse=True)
            movie_indices = inverse.repeat(
                pc.list_value_length(cross_block["recs"]).to_numpy()
            )
            yield build_match_lists(
                ids, rids, depth, (query_indices, movie_indices, scores)
            )


def probed_tile(
    askers: pa.Table, movies: pa.Table, *, floor: float, depth: int
) -> Iterator[pa.RecordBatch]:
    """Match vectors by dot product, but only where the movie's `cell` is among the query's `cells`."""
    movies = movies.sort_by("id")
    rids = movies["id"].to_numpy()
    right = as_matrix(movies["features"])
    cells = movies["cell"].to_numpy()
    blocks = [
        (cell, members)
        for cell in np.unique(cells)
        for members in _chunk_positions(np.flatnonzero(cells == cell), CHUNK_MOVIES)
    ]

    def match_chunk(first: int, last: int) -> pa.RecordBatch | None:
        (chunk,) = askers[first:last].combine_chunks().to_batches()
        left = as_matrix(chunk["features"])
        probes = pc.list_flatten(chunk["cells"]).to_numpy()
        probe_mask = np.zeros((max(probes.max(), cells.max()) + 1, len(left)), bool)
        probe_mask[probes, pc.list_parent_indices(chunk["cells"]).to_numpy()] = True
        top_k = _TopKAccumulator(chunk["id"].to_numpy(), rids, floor, depth)
        for cell, members in blocks:
            for queries in _chunk_positions(
                np.flatnonzero(probe_mask[cell]),
                CHUNK_MOVIES * CHUNK_ASKERS // len(members),
            ):
                top_k.add(queries, members, right[members] @ left[queries].T)
                if top_k.is_crowded:
                    return None
        return top_k.lists()

    return _match_in_chunks(match_chunk, len(askers), CHUNK_PROBERS)


def merged_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-tile lists into one list per query. The input must be sorted by `id`."""
    for lists in chunk_by_key(batches, "id"):
        ids, group_starts, inverse = np.unique(
            lists["id"].to_numpy(), return_index=True, return_inverse=True
        )
        entries = pc.list_flatten(lists["recs"])
        matched_ids, scores = (
            pc.struct_field(entries, name).to_numpy() for name in ("rid", "r")
        )
        rids, movie_indices = np.unique(matched_ids, return_inverse=True)
        query_indices = inverse.repeat(pc.list_value_length(lists["recs"]).to_numpy())
        depths = np.maximum.reduceat(lists["depth"].to_numpy(), group_starts)
        counts = (
            None
            if lists["n_matches"].null_count
            else np.add.reduceat(lists["n_matches"].to_numpy(), group_starts)
        )
        yield build_match_lists(
            ids, rids, depths, (query_indices, movie_indices, scores), counts
        )


def _match_in_chunks(
    match: Callable[..., pa.RecordBatch | None], n_queries: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield match lists for `size` queries at a time. If `match` returns None (too many matches), halve and retry."""
    start = 0
    while start < n_queries:
        lists = match(start, min(start + size, n_queries))
        if lists is None:
            size //= 2
        else:
            start += size
            yield lists


def _chunk_positions(positions: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (positions[start : start + size] for start in range(0, len(positions), size))


def _prefilter_error_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray | None:
    """Return twice the worst-case float32 dot product error per query, or None if float32 could overflow."""
    if not all(
        -MAX_PREFILTER_VALUE < side.min() and side.max() < MAX_PREFILTER_VALUE
        for side in (left, right)
    ):
        return None
    query_norms = np.sqrt(np.vecdot(left, left))
    max_movie_norm = np.sqrt(np.vecdot(right, right).max())
    return (
        (left.shape[1] + 2)
        * float(np.finfo(np.float32).eps)
        * query_norms
        * max_movie_norm
    )


def _excluded_pair_indices(
    askers: pa.Table, movies: pa.Table, excluded: pa.Table | None
) -> np.ndarray:
    """Return the excluded pairs as a (2, n) array of query and movie indices, sorted by query index."""
    if excluded is None:
        return np.empty((2, 0), np.int32)
    query_idx = pc.index_in(excluded["id"], askers["id"])
    movie_idx = pc.index_in(excluded["rid"], movies["id"])
    pairs = (
        pa.table({"asker": query_idx, "movie": movie_idx}).drop_null().sort_by("asker")
    )
    return np.array([column.to_numpy() for column in pairs.columns])


def build_match_lists(
    ids: np.ndarray,
    rids: np.ndarray,
    depth: np.ndarray | int,
    matches: Iterable[np.ndarray],
    counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build top-k lists from unordered `matches`: indices into `ids`, indices into the sorted `rids`, and scores."""
    queries, movies, scores = matches
    unique_scores, score_ranks = np.unique(-scores, return_inverse=True)
    order = np.argsort(
        (queries * len(unique_scores) + score_ranks) * len(rids) + movies
    )
    depths = np.full(len(ids), depth, np.int32)
    sizes = np.bincount(queries, minlength=len(ids))
    ranks = np.arange(len(order)) - (np.cumsum(sizes) - sizes).repeat(sizes)
    top_indices = order[ranks < depths.repeat(sizes)]
    entries = pa.StructArray.from_arrays(
        [rids[movies[top_indices]], scores[top_indices]], ["rid", "r"]
    )
    n_matches = pa.nulls(len(ids), pa.int64()) if counts is None else counts
    columns = {
        "id": ids,
        "depth": depths,
        "n_matches": n_matches,
        "recs": as_lists(entries, np.minimum(sizes, depths)),
    }
    return pa.record_batch(columns).filter(sizes > 0)
