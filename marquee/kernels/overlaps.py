"""Score one tile of queries against the postings of a document block, skipping most postings of frequent terms.

This is a vectorized MaxScore (Turtle and Flood, 1995). A query's rarest terms retrieve initial
candidates, whose scores set a threshold. The most frequent terms are non-essential as long as their combined
upper bounds stay well below that threshold, because they can't put a document in the top k on their own. They
are only looked up for documents whose partial score from the essential terms is close to the threshold.

A query may supply an estimated threshold in `guess` instead. Documents scoring well below it are not returned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.numbers import DECIMALS
from marquee.kernels.tiles import ROUNDING_UNIT, build_match_lists

# Number of postings expanded or looked up per chunk.
CHUNK_POSTINGS = 2**18
# Number of encoded queries decoded per chunk.
CHUNK_QUERIES = 4_096
# To estimate the threshold, scan the rarest terms up to this many postings per requested result.
SAMPLED_POSTINGS_PER_RESULT = 32
# Maximum fraction of the threshold that non-essential terms may add. More would leave too many documents to look up.
NON_ESSENTIAL_FRACTION = 0.5


class Scores(NamedTuple):
    """Query-document pairs, identified by tile-local indices, with their sums of weight products."""

    query: np.ndarray
    document: np.ndarray
    total: np.ndarray

    def where(self, kept: np.ndarray) -> "Scores":
        """Select pairs by boolean mask or index array."""
        return Scores(*(column[kept] for column in self))


class Postings:
    """Inverted index mapping each term to its documents and their weights."""

    def __init__(self, rows: pa.Table):
        flat = pc.list_flatten(rows["holders"])
        self.sizes = pc.list_value_length(rows["holders"]).to_numpy()
        doc_ids = pc.struct_field(flat, "id")
        self._starts = _starts(self.sizes)
        self.ids = np.sort(pc.unique(doc_ids))
        self._cells = (np.arange(len(self.sizes)) * len(self.ids)).repeat(self.sizes)
        self._cells += pc.index_in(doc_ids, pa.array(self.ids)).to_numpy()
        self._weights = pc.struct_field(flat, "weight").to_numpy()[
            np.argsort(self._cells)
        ]
        self._cells.sort()
        self.ceilings = np.maximum.reduceat(self._weights, self._starts)

    def read(
        self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> Scores:
        """Accumulate scores over all postings of the given query terms, sorted by query and then document."""
        idx = _concat_ranges(self._starts[terms], self.sizes[terms])
        sizes = self.sizes[terms]
        keys = ((queries - terms) * len(self.ids)).repeat(sizes) + self._cells[idx]
        keys, inverse = np.unique(keys, return_inverse=True)
        return Scores(
            *np.divmod(keys, len(self.ids)),
            np.bincount(inverse, weights.repeat(sizes) * self._weights[idx]),
        )

    def look_up(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the weight of each term-document pair, or zero if it has no posting."""
        keys = terms * len(self.ids) + documents
        idx = np.searchsorted(self._cells, keys).clip(max=len(self._cells) - 1)
        return self._weights[idx] * (self._cells[idx] == keys)


class Queries:
    """Query terms that occur in the postings, sorted by query and then by ascending document frequency."""

    def __init__(self, rows: pa.Table, terms: pa.ChunkedArray, postings: Postings):
        rows = rows.append_column(
            "code", pc.index_in(rows["term"], terms).cast(pa.int64())
        )
        rows = rows.filter(rows["code"].is_valid())
        rows = rows.append_column(
            "size", [postings.sizes[rows["code"].to_numpy()].astype(np.int64)]
        )
        rows = rows.sort_by(
            [("id", "ascending"), ("size", "ascending"), ("term", "ascending")]
        )
        self.ids, self.owner, n_terms = np.unique(
            rows["id"].to_numpy(), return_inverse=True, return_counts=True
        )
        self.terms, self.weights, self.sizes = (
            rows[name].to_numpy() for name in ("code", "weight", "size")
        )
        self.firsts = _starts(n_terms)
        self.postings = postings
        self.depths = rows["depth"].to_numpy()[self.firsts].astype(np.int64)
        self.guesses = (
            rows["guess"].to_numpy()
            if "guess" in rows.column_names
            else np.zeros(len(rows))
        )[self.firsts]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each query, rarest term first."""
        prefix_sums = _starts(values)
        return prefix_sums - prefix_sums[self.firsts][self.owner]

    def read(self, mask: np.ndarray) -> Iterator[Scores]:
        """Yield partial scores over the terms selected by `mask`, in chunks that never split a query."""
        chunk_ids = (
            _starts(np.bincount(self.owner, self.sizes * mask)) // CHUNK_POSTINGS
        )
        term_idx = np.flatnonzero(mask)
        for chunk in np.split(
            term_idx, np.flatnonzero(np.diff(chunk_ids[self.owner[term_idx]])) + 1
        ):
            yield self.postings.read(
                self.owner[chunk], self.terms[chunk], self.weights[chunk]
            )

    def completed(self, scores: Scores, mask: np.ndarray) -> Scores:
        """Add the remaining terms to partial scores over `mask`, which must select a prefix of each query's terms."""
        n_scored, n_left = (
            np.bincount(self.owner[subset], minlength=len(self.ids))
            for subset in (mask, ~mask)
        )
        starts = (self.firsts + n_scored)[scores.query]
        sizes = n_left[scores.query]
        total = scores.total.astype(float)
        for chunk in np.split(
            np.arange(len(sizes)),
            np.flatnonzero(np.diff(_starts(sizes) // CHUNK_POSTINGS)) + 1,
        ):
            pairs = np.arange(len(chunk)).repeat(sizes[chunk])
            terms = _concat_ranges(starts[chunk], sizes[chunk])
            products = self.weights[terms] * self.postings.look_up(
                self.terms[terms], scores.document[chunk][pairs]
            )
            total[chunk] += np.bincount(pairs, products, len(chunk))
        return scores._replace(total=total)


def sparse_tile(
    query_rows: pa.Table, posting_rows: pa.Table, *, floor: float
) -> Iterator[pa.RecordBatch]:
    """Match `(id, term, weight, depth)` queries against each term's postings (`holders`) by sparse dot product."""
    postings = Postings(posting_rows)
    return _search_top_documents(
        Queries(query_rows, posting_rows["term"], postings), postings, floor
    )


def coded_tile(
    query_rows: pa.Table, posting_rows: pa.Table, *, floor: float
) -> Iterator[pa.RecordBatch]:
    """Like `sparse_tile`, for `(id, depth, guess, codes)` queries. `meanings` lists a term's `(code, weight)` pairs."""
    postings = Postings(posting_rows)
    terms = pc.rank(posting_rows["term"])
    codes, weights = pc.list_flatten(posting_rows["meanings"]).flatten()
    term_idx = np.arange(len(terms)).repeat(
        pc.list_value_length(posting_rows["meanings"]).to_numpy()
    )
    codebook = pa.table(
        {"code": codes, "term": terms.take(term_idx), "weight": weights}
    ).sort_by("code")
    codes = codebook["code"].to_numpy()
    for chunk in query_rows.to_batches(CHUNK_QUERIES):
        query_codes = pc.list_flatten(chunk["codes"]).to_numpy()
        idx = np.searchsorted(codes, query_codes).clip(max=len(codes) - 1)
        is_match = codes[idx] == query_codes
        query_idx = pc.list_parent_indices(chunk["codes"]).to_numpy()[is_match]
        queries = chunk.select(["id", "depth", "guess"]).take(query_idx)
        entries = codebook.take(idx[is_match])
        rows = pa.table(
            [*queries.columns, entries["term"], entries["weight"]],
            [*queries.column_names, "term", "weight"],
        )
        yield from _search_top_documents(
            Queries(rows, terms, postings), postings, floor
        )


def _search_top_documents(
    queries: Queries, postings: Postings, floor: float
) -> Iterator[pa.RecordBatch]:
    if not len(queries.ids):
        return
    min_score = floor + ROUNDING_UNIT / 2 if floor else 0
    # Lower the thresholds slightly so that ties aren't lost to rounding or summation order.
    thresholds = (
        np.maximum(_estimate_score_thresholds(queries), min_score) * (1 - ROUNDING_UNIT)
        - 2 * ROUNDING_UNIT
    )
    upper_bounds = queries.weights * postings.ceilings[queries.terms]
    suffix_bounds = np.bincount(queries.owner, upper_bounds)[
        queries.owner
    ] - queries.before(upper_bounds)
    is_essential = suffix_bounds >= NON_ESSENTIAL_FRACTION * thresholds[queries.owner]
    min_partial_scores = thresholds - np.bincount(
        queries.owner, upper_bounds * ~is_essential
    )
    for partial in queries.read(is_essential):
        scores = queries.completed(
            partial.where(partial.total >= min_partial_scores[partial.query]),
            is_essential,
        )
        query, document, total = scores.where(
            (scores.total >= thresholds[scores.query]) & (scores.total > min_score)
        )
        query_idx, query = np.unique(query, return_inverse=True)
        matches = query, document, total.round(DECIMALS)
        yield build_match_lists(
            queries.ids[query_idx], postings.ids, queries.depths[query_idx], matches
        )


def _estimate_score_thresholds(queries: Queries) -> np.ndarray:
    """Return each query's `guess` if set, else a lower bound on its k-th best score (zero if too few are found)."""
    thresholds = queries.guesses.copy()
    n_before = queries.before(queries.sizes)
    k = queries.depths[queries.owner]
    # Always scan up to and including the first term with at least k postings.
    is_sampled = (queries.before(queries.sizes >= k) == 0) | (
        n_before + queries.sizes <= SAMPLED_POSTINGS_PER_RESULT * k
    )
    for partial in queries.read(is_sampled & (thresholds == 0)[queries.owner]):
        partial = partial.where(np.lexsort((-partial.total, partial.query)))
        ranks = np.arange(len(partial.query)) - np.searchsorted(
            partial.query, partial.query
        )
        top_k = queries.completed(
            partial.where(ranks < queries.depths[partial.query]), is_sampled
        )
        query_idx, starts, counts = np.unique(
            top_k.query, return_index=True, return_counts=True
        )
        thresholds[query_idx] = np.minimum.reduceat(top_k.total, starts) * (
            counts == queries.depths[query_idx]
        )
    return thresholds


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + (starts - _starts(sizes)).repeat(sizes)
