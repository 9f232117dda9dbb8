"""Pre-tokenization for byte-pair encoding (BPE), and lookup of words that are already encoded."""

import heapq
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits added after Unicode 16.0. tiktoken uses that version and treats them as symbols.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
NEWER_UNICODE_CLASS = (
    "["
    + "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in NEWER_UNICODE_RANGES
    )
    + "]"
)
# Split pattern that excludes them from letters and digits. It is slower, so it is only used on chunks containing one.
PINNED_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{NEWER_UNICODE_CLASS}]", SPLIT_PATTERN
)
# Bytes that can start a UTF-8 whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
SINGLE_WORD_PATTERN = r"^ ?\pL+$"
# The SQL implementation copies a word once per merge, so its cost is quadratic in the word length.
MAX_SQL_MERGE_BYTES = 256


class Split(NamedTuple):
    """A batch of texts pre-tokenized into words.

    The pattern always starts a word at a space before a non-whitespace character, and at a comma or
    period after a letter. Splitting there is much cheaper than regex matching, so the pattern only
    runs on the distinct chunks in between, skipping the majority that are clearly a single word.

    Attributes:
        chunks: The chunk indices of each text.
        chunk_words: The word indices of each distinct chunk.
        words: The distinct words.
    """

    chunks: pa.ListArray
    chunk_words: pa.ListArray
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Split":
        """Split UTF-8 texts, given as bytes."""
        buffer = b"".join(texts.to_pylist())
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
        data = np.frombuffer(buffer, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        punctuation = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[
                ~IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]
            ]
        ] = True
        is_boundary[punctuation[IS_LETTER[data[punctuation - 1]]]] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        raw_chunks = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(buffer)],
        )
        chunks = raw_chunks.dictionary_encode()
        words_by_chunk = _matches(chunks.dictionary)
        words = words_by_chunk.values.dictionary_encode()
        chunks_by_text = pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), chunks.indices
        )
        return cls(
            chunks_by_text,
            pa.ListArray.from_arrays(words_by_chunk.offsets, words.indices),
            words.dictionary,
        )


def counted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in the texts and their frequencies."""
    chunks, chunk_words, words = Split.of(texts)
    counts = np.bincount(chunks.values, minlength=len(chunk_words)).repeat(
        np.diff(chunk_words.offsets)
    )
    return words, np.bincount(chunk_words.values, counts).astype(np.int64)


def look_up(
    texts: pa.Array, word_cache: pa.Table, ranks: dict[bytes, int]
) -> dict[str, pa.Array]:
    """Return each text's distinct unencoded `words`, their `order` in it, and the `runs` of token IDs around them."""
    chunks, chunk_words, words = Split.of(texts)
    ids_by_text = _gather_and_concat(
        chunks,
        _gather_and_concat(
            chunk_words, _token_ids_or_placeholders(words, word_cache, ranks)
        ),
    )
    ids = ids_by_text.values.to_numpy()
    text_offsets = ids_by_text.offsets.to_numpy()
    placeholders = np.flatnonzero(ids < 0)
    placeholder_offsets = np.searchsorted(placeholders, text_offsets)
    run_offsets = np.sort(
        np.concatenate(
            [
                text_offsets - placeholder_offsets,
                placeholders - np.arange(len(placeholders)),
            ]
        )
    )

    rows = np.arange(len(texts)).repeat(np.diff(placeholder_offsets))
    unique_keys, key_indices = np.unique(
        rows << 32 | ~ids[placeholders], return_inverse=True
    )
    word_offsets = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    columns = {
        "words": (word_offsets, words.take(unique_keys & 0xFFFFFFFF)),
        "order": (
            placeholder_offsets,
            pa.array(key_indices - word_offsets[rows], pa.int32()),
        ),
        "runs": (
            placeholder_offsets + np.arange(len(texts) + 1),
            pa.ListArray.from_arrays(run_offsets, ids[ids >= 0]),
        ),
    }
    return {name: pa.ListArray.from_arrays(*arrays) for name, arrays in columns.items()}


def _matches(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into words."""
    is_single = pc.match_substring_regex(
        chunks.view(pa.string()), SINGLE_WORD_PATTERN
    ).to_numpy(False)
    single_words = chunks.filter(is_single)
    other_chunks = chunks.filter(~is_single)
    has_newer_unicode = (
        pc.match_substring_regex(other_chunks.view(pa.string()), NEWER_UNICODE_CLASS)
        .to_numpy(False)
        .tolist()
    )
    split_default, split_pinned = (
        regex.compile(pattern).findall for pattern in (SPLIT_PATTERN, PINNED_PATTERN)
    )
    matches = [
        (split_pinned if use_pinned else split_default)(chunk.decode(errors="replace"))
        for chunk, use_pinned in zip(other_chunks.to_numpy(False), has_newer_unicode)
    ]
    word_lists = pa.array(matches, pa.list_(pa.binary())), pa.ListArray.from_arrays(
        np.arange(len(single_words) + 1), single_words
    )
    return pa.concat_arrays(word_lists).take(
        np.where(is_single, len(matches) + is_single.cumsum(), (~is_single).cumsum())
        - 1
    )


def _token_ids_or_placeholders(
    words: pa.Array, word_cache: pa.Table, ranks: dict[bytes, int]
) -> pa.Array:
    """Return each word's token IDs, or the placeholder `~index` if the word is left to be merged in SQL."""
    word_indices = pc.index_in(word_cache["word"], words).fill_null(-1).to_numpy()
    hits = np.flatnonzero(word_indices >= 0)
    take_indices = np.full(len(words), -1)
    np.maximum.at(take_indices, word_indices[hits], np.arange(len(hits)))
    misses = np.flatnonzero(take_indices < 0)
    take_indices[misses] = len(hits) + np.arange(len(misses))
    uncached_ids = [
        merge_long_word(word, ranks) if len(word) > MAX_SQL_MERGE_BYTES else [~index]
        for index, word in zip(misses.tolist(), words.take(misses).to_numpy(False))
    ]
    ids_type = pa.list_(pa.int32())
    cached_ids = word_cache["ids"].filter(word_indices >= 0).cast(ids_type)
    return pa.concat_arrays(
        [*cached_ids.chunks, pa.array(uncached_ids, ids_type)]
    ).take(take_indices)


def _gather_and_concat(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each row of `indices`, concatenate the entries of `lists` at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the same token IDs as the SQL merge in O(n log n), using a min-heap of candidate merges keyed by rank."""
    token_end = list(range(1, len(word) + 1))
    prev_start = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := token_end[start]) < len(word):
            if (rank := ranks.get(word[start : token_end[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, token_end[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] == middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, -1, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(token_end) if end > 0]
