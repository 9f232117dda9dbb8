"""Look up the Cartesian product of two short id arrays in the sorted lists of one tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels.arrays import as_lists

# Number of pairs materialized per chunk.
CHUNK_PAIRS = 2**17


def search_tile(
    rows: pa.Table,
    lists: pa.Table,
    *,
    lefts: str,
    rights: str,
    kept: list[str],
    window: tuple[str, int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the `kept` columns with each row's matches in `found`. A list is `(id, entries)`, sorted by right id."""
    keys, values = pc.list_flatten(lists["entries"]).flatten()
    keys = keys.to_numpy()
    offsets = _list_offsets(lists["entries"])
    left_ids, right_ids = (
        pc.list_flatten(rows[name].combine_chunks()) for name in (lefts, rights)
    )
    left_offsets = _list_offsets(rows[lefts])
    right_offsets = _list_offsets(rows[rights])
    n_lefts = np.diff(left_offsets)
    n_rights = np.diff(right_offsets)
    parent_rows = np.arange(len(rows)).repeat(n_lefts)
    window_starts = np.zeros(len(parent_rows), np.int32)
    window_size = n_rights.max(initial=0)
    if window:
        window_starts = pc.list_flatten(rows[window[0]]).to_numpy()
        window_size = window[1]
    targets = right_ids.fill_null(0).to_numpy()
    is_valid = np.asarray(right_ids.is_valid())
    # Map ids without a list to an empty sentinel list at the end.
    list_idx = pc.index_in(left_ids, lists["id"]).fill_null(len(lists)).to_numpy()
    starts = offsets[list_idx]
    stops = np.append(offsets, offsets[-1])[list_idx + 1]

    splits = (
        np.flatnonzero(
            np.diff(np.cumsum(n_lefts * n_rights.clip(max=window_size)) // CHUNK_PAIRS)
        )
        + 1
    )
    for row_start, row_stop in zip([0, *splits], [*splits, len(rows)]):
        left = np.arange(left_offsets[row_start], left_offsets[row_stop])
        sizes = (n_rights[parent_rows[left]] - window_starts[left]).clip(0, window_size)
        right_starts = right_offsets[parent_rows[left]] + window_starts[left]
        right = np.arange(sizes.sum()) + (
            right_starts - np.cumsum(sizes) + sizes
        ).repeat(sizes)
        left = left.repeat(sizes)[is_valid[right]]
        right = right[is_valid[right]]
        pair, entry = _find_matching_keys(
            keys, starts[left], stops[left], targets[right]
        )
        row_idx = parent_rows[left[pair]]
        positions = (right[pair] - right_offsets[row_idx]).astype(np.int32)
        fields = {
            "left": left_ids.take(left[pair]),
            "place": positions,
            "value": values.take(entry).combine_chunks(),
        }
        if window:
            fields["start"] = window_starts[left[pair]]
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        match_lists = as_lists(
            matches, np.bincount(row_idx - row_start, minlength=row_stop - row_start)
        )
        yield from rows.select(kept)[row_start:row_stop].append_column(
            "found", match_lists
        ).to_batches()


def _list_offsets(lists: pa.ChunkedArray) -> np.ndarray:
    return np.append(
        0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
    )


def _find_matching_keys(
    keys: np.ndarray, cursors: np.ndarray, stops: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search each range of `keys` for its target. Return all matches as rows [sorted range index, key index]."""
    active = np.flatnonzero(cursors < stops)
    low, high = cursors[active], stops[active]
    while len(active):
        middle = (low + high) >> 1
        is_below = keys[middle] < targets[active]
        low = np.where(is_below, middle + 1, low)
        high = np.where(is_below, high, middle)
        cursors[active], pending = low, np.flatnonzero(low < high)
        active = active[pending]
        low = low[pending]
        high = high[pending]
    match_chunks = [np.empty((2, 0), np.int64)]
    active = np.arange(len(cursors))
    while len(active):
        active = active[cursors[active] < stops[active]]
        active = active[keys[cursors[active]] == targets[active]]
        match_chunks.append(np.array([active, cursors[active]]))
        cursors[active] += 1
    matches = np.hstack(match_chunks)
    return matches[:, np.argsort(matches[0], kind="stable")]
