"""Read a task's sorted rows in chunks of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 16 * 2**20
# Index of a tile's build side (its movies), which is held fully in memory. The other inputs are streamed.
BUILD_SIDE_INPUT = 1

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tidy(task: ArrowMapFunction) -> ArrowMapFunction:
    """Wrap a task to release the worker's unused memory before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def chunk_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `PIECE_BYTES`, never splitting a key across tables."""
    buffered, n_bytes = [], 0
    for batch in _slice_batches(batches):
        if n_bytes >= PIECE_BYTES:
            n_same_key = np.searchsorted(
                batch[key].to_numpy(), buffered[-1][key][-1].as_py(), "right"
            )
            if n_same_key < len(batch):
                yield pa.Table.from_batches([*buffered, batch.slice(0, n_same_key)])
                buffered = []
                n_bytes = 0
                batch = batch.slice(n_same_key)
        buffered.append(batch)
        n_bytes += batch.nbytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `PIECE_BYTES / 4`. Spark batches by row count, so long lists can make them far larger."""
    for batch in filter(len, batches):
        step = max(1, len(batch) * PIECE_BYTES // (4 * batch.nbytes))
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def iter_tile_chunks(
    batches: Iterable[pa.RecordBatch], n_inputs: int
) -> Iterator[list[pa.Table]]:
    """Yield a list with one table per `input` for each chunk of a tile's queries.

    Rows must be sorted by `turn`, which is null for the build side and the query id otherwise.
    """
    batches, build_side = iter(batches), []
    for batch in batches:
        n_build_rows = batch["turn"].null_count
        build_side.append(batch.slice(0, n_build_rows))
        if n_build_rows < len(batch):
            break
    else:
        return
    build_side = pa.Table.from_batches(build_side).combine_chunks()
    release_memory()
    for chunk in chunk_by_key(
        itertools.chain([batch.slice(n_build_rows)], batches), "turn"
    ):
        yield [
            (
                build_side
                if i == BUILD_SIDE_INPUT
                else chunk.filter(pc.equal(chunk["input"], i))
            )
            for i in range(n_inputs)
        ]
