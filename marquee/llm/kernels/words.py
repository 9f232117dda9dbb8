"""Vectorized word tokenization and hashing, computed directly on a batch's UTF-8 buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
IS_WORD_BYTE = np.array([chr(code).isalnum() or code >= 0x80 for code in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with two xorshift-multiply rounds."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(31))) * GOLDEN_RATIO_64
    return values


POSITION_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def slabs(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, about 1 MiB each. Always yields at least one batch."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


class TokenizedTexts:
    """Non-null texts tokenized into lowercase alphanumeric words; `row` maps each word to the index of its text."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
        word_mask = IS_WORD_BYTE.take(data)
        word_mask[_find_multibyte_punctuation(data)] = False
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(boundaries[::2], offsets))
        self.row = np.repeat(np.arange(len(texts)), self.counts)

        word_bytes = data[word_mask]
        self._starts = np.cumsum(self.lengths) - self.lengths
        positions = np.arange(len(word_bytes)).astype(np.uint8) - np.repeat(
            self._starts.astype(np.uint8), self.lengths
        )
        self._sums = np.zeros(len(word_bytes) + 1, np.uint64)
        np.cumsum(
            POSITION_MULTIPLIERS.take(positions & 63) * word_bytes, out=self._sums[1:]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix64(self._sums[self._starts + self.lengths] - self._sums[self._starts])

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words at least `n_bytes` long, and the hashes of their prefixes of that length."""
        word_indices = np.flatnonzero(self.lengths >= n_bytes)
        starts = self._starts[word_indices]
        return word_indices, mix64(
            self._sums[starts + n_bytes] - self._sums[starts] + GOLDEN_RATIO_64
        )

    def ngrams(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `max_n`, yield the row indices and hashes of the word n-grams within each text."""
        ngram_hashes = word_hashes = self.hashes()
        yield self.row, word_hashes
        for offset in range(1, max_n):
            ngram_hashes = mix64(
                ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[offset:]
            )
            same_row = self.row[offset:] == self.row[: len(ngram_hashes)]
            yield self.row[offset:][same_row], ngram_hashes[same_row]


class Vocabulary:
    """A sorted set of feature hashes. A prefilter on leading bits rejects most misses before the binary search."""

    SHIFT = np.uint64(64 - 20)

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary indices of the hashes found in the vocabulary."""
        prefix_bitmap = np.zeros(2**20, bool)
        prefix_bitmap[self.hashes >> self.SHIFT] = True
        candidates = np.flatnonzero(
            prefix_bitmap.take((hashes >> self.SHIFT).view(np.int64))
        )
        vocab_indices = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self) - 1
        )
        is_match = self.hashes[vocab_indices] == hashes[candidates]
        return candidates[is_match], vocab_indices[is_match]


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of Latin-1 symbols and of general and CJK punctuation, e.g. curly quotes and dashes."""
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data | 1) == 0xE3)
    punct_starts = punct_starts[data.take(punct_starts + 1, mode="clip") == 0x80]
    return np.concatenate(
        [
            symbol_starts,
            symbol_starts + 1,
            punct_starts,
            punct_starts + 1,
            punct_starts + 2,
        ]
    )
