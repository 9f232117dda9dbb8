"""Vectorised bitwise context-mixing model based on the PAQ compressors (Mahoney, 2005).

Each byte is modelled as eight binary decisions. Four predictors count past outcomes by context:
the previous 2, 3 and 4 bytes, and the current word prefix. A logistic mixer combines their
log-odds using a weight set selected by a gate. An adaptive probability map (APM) then corrects
the mixer's systematic error at that confidence level.

A byte and its contexts are packed into one 64-bit event. Identical events get identical predictions, so
events are deduplicated per block. A predictor's key is the event with unused context masked out, and
each key is counted exactly. A word prefix is identified by its last four bytes and a 24-bit hash.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from marquee.llm.kernels.descent import sigmoid
from marquee.llm.kernels.words import GOLDEN_RATIO_64, POSITION_MULTIPLIERS, mix64

END, SPACE, HISTORY = ord("\n"), ord(" "), 4
# Event layout: the previous four bytes, a hash of the word prefix if it spans all four, and the current byte.
CONTEXT_MASKS = np.array(
    [0xFFFF << 32, 0xFFFFFF << 32, 0xFFFFFFFF << 32, 0xFFFFFFFFFFFFFF << 8], np.uint64
)
ORDER_2, ORDER_3, ORDER_4, WORD = range(len(CONTEXT_MASKS))
BYTE_MASK = np.uint64(0xFF)
N_INPUTS = len(CONTEXT_MASKS) + 1
# For each byte value and bit position, the preceding bits prefixed with a sentinel 1.
PARTIAL_BYTES = (np.arange(256)[:, None] + 256) >> (8 - np.arange(8))

# A predictor's confidence rises by one level at each of these counts.
CONFIDENCE_STEPS = (1, 8, 64)
N_GATES = 8 * (len(CONFIDENCE_STEPS) + 1) ** 2
APM_BUCKETS = 24
START_WEIGHT = 0.25
LEARNING_RATE = 0.04
COUNT_PRIOR = 0.2
MAP_PRIOR = 50.0

PIECE_BYTES = 2**17
FIRST_BLOCK = 2**9
LARGEST_BLOCK = 2**23
EVENTS_PER_STEP = 2**11
KEYS_PER_STEP = 2**13


def normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters, collapse whitespace and append the end marker."""
    return b" ".join(text.lower().split()) + bytes([END])


class Counts(NamedTuple):
    """Sorted distinct keys and their frequencies. Memory use grows with every new key."""

    keys: np.ndarray = np.empty(0, np.uint64)
    times: np.ndarray = np.empty(0)

    @classmethod
    def total(cls, partial_counts: Iterable["Counts"]) -> "Counts":
        """Sum partial counts, flushing the buffer once it has more keys than the running total to limit memory."""
        total, buffer, n_buffered = cls(), [cls()], 0

        def merge_buffer() -> "Counts":
            keys, frequencies = map(np.concatenate, zip(*buffer))
            keys, inverse = np.unique(keys, return_inverse=True)
            return total.plus(cls(keys, np.bincount(inverse, frequencies)))

        for part in partial_counts:
            buffer.append(part)
            n_buffered += len(part.keys)
            if n_buffered > len(total.keys):
                total, buffer, n_buffered = merge_buffer(), [cls()], 0
        return merge_buffer()

    def plus(self, other: "Counts") -> "Counts":
        """Return these counts merged with `other`, summing the frequencies of matching keys."""
        indices = self.keys.searchsorted(other.keys)
        is_new = (
            self.keys.take(indices, mode="clip") != other.keys
            if len(self.keys)
            else np.ones(len(indices), bool)
        )
        frequencies = np.insert(self.times, indices[is_new], 0)
        frequencies[indices + np.cumsum(is_new) - is_new] += other.times
        return Counts(
            np.insert(self.keys, indices[is_new], other.keys[is_new]), frequencies
        )

    def only(self, selection: np.ndarray) -> "Counts":
        """Return the counts selected by a boolean mask or index array."""
        return Counts(self.keys[selection], self.times[selection])

    def evidence(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and confidence level of each key's eight bit decisions. `keys` must be sorted."""
        log_odds = np.zeros((len(keys), 8), np.float32)
        confidence = np.zeros((len(keys), 8), np.uint8)
        for start in range(0, len(keys), KEYS_PER_STEP):
            batch = slice(start, start + KEYS_PER_STEP)
            zeros, ones = self.outcomes(keys[batch]) + np.float32(COUNT_PRIOR)
            totals = zeros + ones
            log_odds[batch] = np.log(ones / zeros).T
            confidence[batch] = sum(
                (totals >= threshold).view(np.uint8) for threshold in CONFIDENCE_STEPS
            ).T
        return log_odds, confidence

    def outcomes(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts of each bit decision, indexed by (outcome, bit, key). `keys` must be sorted.

        Within a context, bytes sharing a bit prefix are contiguous, so each successive bit splits the range in two.
        """
        bit_counts = np.zeros((2, 8, len(keys)), np.float32)
        min_keys = keys & ~BYTE_MASK
        max_keys = keys | BYTE_MASK
        span = slice(
            self.keys.searchsorted(min_keys[0]),
            self.keys.searchsorted(max_keys[-1], "right"),
        )
        span_keys = self.keys[span]
        prefix_sums = np.append(0, np.cumsum(self.times[span]))
        if not len(span_keys):
            return bit_counts
        low = span_keys.searchsorted(min_keys)
        high = span_keys.searchsorted(max_keys, "right")
        for bit, shift in enumerate(np.arange(8, dtype=np.uint64)[::-1]):
            split_keys = (keys >> shift | np.uint64(1)) << shift
            mid = low + (high - low) * (span_keys.take(low, mode="clip") < split_keys)
            unresolved = np.flatnonzero(mid - low > 1)
            mid[unresolved] = span_keys.searchsorted(split_keys[unresolved])
            mid_sums = prefix_sums.take(mid)
            bit_counts[0, bit], bit_counts[1, bit] = (
                mid_sums - prefix_sums.take(low),
                prefix_sums.take(high) - mid_sums,
            )
            is_one = keys >= split_keys
            low = low + (mid - low) * is_one
            high = mid + (high - mid) * is_one
        return bit_counts


class ContextStatistics:
    """Per-predictor log-odds and confidence levels for a set of events, computed once per distinct key."""

    def __init__(self, counts: list[Counts], events: np.ndarray):
        distinct = (
            np.unique(_context_keys(events, predictor), return_inverse=True)
            for predictor in range(len(counts))
        )
        self.keys, self.numbers = zip(*distinct)
        self._log_odds, self._confidence = zip(*map(Counts.evidence, counts, self.keys))

    def about(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixer inputs (bias last) and gates for the bit decisions in a batch of events."""
        key_indices = [inverse[batch].copy() for inverse in self.numbers]
        inputs = np.ones((N_INPUTS, len(key_indices[0]), 8), np.float32)
        for predictor, log_odds in enumerate(self._log_odds):
            inputs[predictor] = log_odds.take(key_indices[predictor], axis=0)
        return inputs, _select_gates(
            [self._confidence[i].take(key_indices[i], axis=0) for i in (ORDER_4, WORD)]
        )


class Predictor(NamedTuple):
    """A trained model, or one shard of it: context counts, mixer weight sets and APM corrections."""

    counts: list[Counts]
    weights: np.ndarray
    corrections: np.ndarray

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return each event's code length in bits, rounded to a multiple of 2^-20 so sums are order-independent."""
        events, inverse = np.unique(events, return_inverse=True)
        stats = ContextStatistics(self.counts, events)
        costs = np.empty(len(events), np.float32)
        for start in range(0, len(events), EVENTS_PER_STEP):
            batch = slice(start, start + EVENTS_PER_STEP)
            (inputs, gates), (outcomes, partial_bytes) = stats.about(
                batch
            ), _bit_decisions(events[batch])
            logits = _mix(inputs, self.weights, gates)
            corrected_logits = logits + self.corrections.take(
                _apm_indices(logits, partial_bytes)
            )
            error_logits = np.where(outcomes, -corrected_logits, corrected_logits)
            nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            costs[batch] = sum(nats.T) / np.log(np.float32(2))
        return (np.rint(costs * 2**20) / 2**20)[inverse]


class Head(NamedTuple):
    """A hash table caching the code lengths of frequent events. Cache misses must be scored from the counts."""

    events: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(
        cls, events: np.ndarray, frequencies: np.ndarray, costs: np.ndarray
    ) -> "Head":
        """Build a cache of the given events, keeping the most frequent event on a hash collision."""
        size = 2 << (len(events) - 1).bit_length()
        order = np.argsort(-frequencies)
        slots, first_indices = np.unique(
            _hash_slots(events[order], size), return_index=True
        )
        # All ones is a safe sentinel for empty slots because UTF-8 never contains byte 255.
        cache = cls(np.full(size, 2**64 - 1, np.uint64), np.zeros(size, np.float32))
        cache.events[slots], cache.costs[slots] = (
            events[order[first_indices]],
            costs[order[first_indices]],
        )
        return cache

    def code_lengths(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return each text's normalised byte length, total bits for cached events, and serialised cache misses."""
        n_bytes = np.zeros(len(texts), np.int64)
        n_bits = np.zeros(len(texts))
        misses_by_row: list[list[bytes]] = [[] for _ in texts]
        for rows, chunks in _iter_text_batches(texts, PIECE_BYTES):
            events = _encode_events(chunks)
            lengths = np.array([len(chunk) - HISTORY for chunk in chunks])
            slots = _hash_slots(events, len(self.events))
            starts = np.cumsum(lengths) - lengths
            costs = self.costs.take(slots)
            miss_indices = np.flatnonzero(self.events.take(slots) != events)
            costs[miss_indices] = 0
            np.add.at(n_bytes, rows, lengths)
            np.add.at(n_bits, rows, np.add.reduceat(costs.astype(np.float64), starts))
            for row, misses in zip(
                rows,
                np.split(events[miss_indices], miss_indices.searchsorted(starts[1:])),
            ):
                misses_by_row[row].append(misses.tobytes())
        return n_bytes, n_bits, [b"".join(misses) for misses in misses_by_row]


class TrainingState:
    """One worker's context counts and flat vector of mixer and APM statistics. Both can be summed across workers."""

    SIZES = (N_INPUTS * N_GATES, N_GATES, 256 * APM_BUCKETS, 256 * APM_BUCKETS)

    def __init__(self):
        self.counts, self.vector = [Counts() for _ in CONTEXT_MASKS], np.zeros(
            sum(self.SIZES), np.float32
        )
        weights, self.gate_use, self.errors, self.variances = np.split(
            self.vector, np.cumsum(self.SIZES[:-1])
        )
        self.weights_by_use = weights.reshape(N_INPUTS, N_GATES)

    def count(self, stats: ContextStatistics, frequencies: np.ndarray) -> None:
        """Add the events in `stats` to every predictor's counts."""
        for predictor, (keys, inverse) in enumerate(zip(stats.keys, stats.numbers)):
            self.counts[predictor] = self.counts[predictor].plus(
                Counts(keys, np.bincount(inverse, frequencies))
            )

    def corrections(self) -> np.ndarray:
        """Return each APM bucket's log-odds correction, a clipped Newton step from its accumulated errors."""
        return (self.errors / (self.variances + MAP_PRIOR)).clip(-1, 1)

    def predictor(self) -> Predictor:
        """Build the trained model. Each weight set is the usage-weighted mean across workers."""
        weights = (self.weights_by_use + _initial_weights()) / (self.gate_use + 1)
        return Predictor(self.counts, weights, self.corrections())


def train_online(texts: Iterable[bytes]) -> TrainingState:
    """Train in a single online pass, predicting each block from earlier blocks before adding it to the counts.

    This ensures the mixer and APM are fitted on text the predictors have not yet seen.
    """
    state = TrainingState()
    weights = _initial_weights()
    squared_grad_sums = np.full(weights.shape, 1e-6)
    for events, frequencies in _iter_event_blocks(texts):
        stats = ContextStatistics(state.counts, events)
        n_steps = -(-len(events) // EVENTS_PER_STEP)
        for step in range(n_steps):
            outcomes, partial_bytes = _bit_decisions(events[step::n_steps])
            sample_weights = np.repeat(frequencies[step::n_steps], 8).reshape(-1, 8)
            inputs, gates = stats.about(slice(step, None, n_steps))
            logits = _mix(inputs, weights, gates)
            probs = sigmoid(logits)
            errors = sample_weights * (outcomes - probs)

            gate_counts = _sums(gates, sample_weights, N_GATES)
            grad = np.stack(
                [_sums(gates, errors * column, N_GATES) for column in inputs]
            ) / (gate_counts + 1)
            squared_grad_sums += grad**2
            weights += LEARNING_RATE * grad / np.sqrt(squared_grad_sums)
            state.gate_use += gate_counts
            buckets = _apm_indices(logits, partial_bytes)
            state.errors += _sums(buckets, errors, len(state.errors))
            state.variances += _sums(
                buckets, sample_weights * probs * (1 - probs), len(state.errors)
            )
        state.count(stats, frequencies)
        del stats
    state.weights_by_use[:] = weights * state.gate_use
    return state


def sections(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each event or key to a shard by hashing its last three context bytes.

    An event maps to the same shard as all of its keys except the short-context ones.
    """
    return (
        (mix64(keys & CONTEXT_MASKS[ORDER_3]) >> np.uint64(32)) % np.uint64(n_shards)
    ).view(np.int64)


def is_short_context(keys: np.ndarray, predictor: int) -> np.ndarray:
    """Flag keys with under three context bytes. Every shard needs these; the alphabet size bounds their number."""
    return (
        _has_word_boundary(keys, 3)
        if predictor == WORD
        else np.full(len(keys), predictor == ORDER_2)
    )


def most_frequent_events(counts: list[Counts], n_events: int) -> Counts:
    """Return the `n_events` most frequent events.

    An event equals its order-4 key near the start of a word, and its word key otherwise.
    """
    order4_boundary, word_boundary = (
        _has_word_boundary(counts[i].keys, HISTORY) for i in (ORDER_4, WORD)
    )
    events = (
        counts[WORD].only(~word_boundary).plus(counts[ORDER_4].only(order4_boundary))
    )
    return events.only(np.sort(np.argsort(-events.times, kind="stable")[:n_events]))


def _iter_event_blocks(
    texts: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's distinct events and their counts. Block size grows with the input read, up to a limit."""
    events, size, n_processed = (
        np.empty(LARGEST_BLOCK + 2 * PIECE_BYTES, np.uint64),
        0,
        0,
    )

    def aggregate_events() -> tuple[np.ndarray, np.ndarray]:
        events[:size].sort()
        starts = np.flatnonzero(np.append(True, events[1:size] != events[: size - 1]))
        return events[starts], np.diff(starts, append=size).astype(np.float32)

    for _, chunks in _iter_text_batches(texts, FIRST_BLOCK):
        batch_events = _encode_events(chunks)
        events[size : size + len(batch_events)] = batch_events
        size += len(batch_events)
        if size >= min(n_processed // 3, LARGEST_BLOCK):
            yield aggregate_events()
            size, n_processed = 0, n_processed + size
    if size:
        yield aggregate_events()


def _iter_text_batches(
    texts: Iterable[bytes], initial_size: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield (source row indices, chunks) in batches small enough for the CPU cache.

    A chunk is a normalised text, or part of a very long one, prefixed with four bytes of history.
    """
    rows, chunks, size, n_processed = [], [], 0, 0
    for row, text in enumerate(texts):
        stream = bytes([END]) * HISTORY + normalise_text(text)
        for start in range(HISTORY, len(stream), PIECE_BYTES):
            rows.append(row)
            chunks.append(stream[start - HISTORY : start + PIECE_BYTES])
            size += len(chunks[-1])
            if size >= min(max(initial_size, n_processed // 8), PIECE_BYTES):
                yield rows, chunks
                rows, chunks, size, n_processed = [], [], 0, n_processed + size
    if chunks:
        yield rows, chunks


def _encode_events(chunks: list[bytes]) -> np.ndarray:
    """Encode every byte of the chunks as an event, excluding their history prefixes."""
    joined = b"".join(chunks)
    data = np.frombuffer(joined, np.uint8)
    lengths = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(lengths) - lengths
    is_word_start = np.roll((data == SPACE) | (data == END), 1)
    is_word_start[chunk_starts] = True
    starts = np.flatnonzero(is_word_start)
    sizes = np.diff(starts, append=len(data))
    positions = np.arange(len(data), dtype=np.uint32).astype(np.uint8) - np.repeat(
        starts.astype(np.uint8), sizes
    )
    terms = POSITION_MULTIPLIERS.astype(np.uint32).take(positions & 63) * (
        data + np.uint32(1)
    )
    prefix_sums = np.cumsum(terms, dtype=np.uint32) - terms

    in_long_word = ~is_word_start
    for lag in range(1, HISTORY):
        in_long_word[lag:] &= ~is_word_start[:-lag]
    hashes = (prefix_sums - np.repeat(prefix_sums[starts], sizes)) * in_long_word

    halves = np.empty((len(data) - HISTORY, 2), "<u4")
    halves[:, 0] = (hashes & np.uint32(0xFFFFFF00) | data)[HISTORY:]
    halves[:, 1] = np.ndarray(len(halves), ">u4", joined, strides=(1,))
    is_target = np.ones(len(data), bool)
    is_target[chunk_starts[:, None] + np.arange(HISTORY)] = False
    return halves.view("<u8").ravel()[is_target[HISTORY:]]


def _context_keys(events: np.ndarray, predictor: int) -> np.ndarray:
    """Mask events to one predictor's keys. For the word predictor, bytes before the word are replaced with spaces."""
    keys = events & (CONTEXT_MASKS[predictor] | BYTE_MASK)
    if predictor == WORD:
        outside_word = np.zeros(len(keys), bool)
        for byte in _history_bytes(keys):
            outside_word |= (byte == SPACE) | (byte == END)
            byte[outside_word] = SPACE
    return keys


def _history_bytes(keys: np.ndarray) -> np.ndarray:
    """Return a view of the history bytes with one row per lag, most recent first."""
    return keys.view(np.uint8).reshape(-1, 8).T[-HISTORY:]


def _has_word_boundary(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    return np.any(
        [(byte == SPACE) | (byte == END) for byte in _history_bytes(keys)[:n_bytes]],
        axis=0,
    )


def _hash_slots(events: np.ndarray, table_size: int) -> np.ndarray:
    return (events * GOLDEN_RATIO_64 >> np.uint64(65 - table_size.bit_length())).view(
        np.int64
    )


def _bit_decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight target bits of each event and the partial byte preceding each bit."""
    byte = events.astype(np.uint8)
    return np.unpackbits(byte).reshape(-1, 8), PARTIAL_BYTES.take(byte, axis=0)


def _select_gates(confidence: list[np.ndarray]) -> np.ndarray:
    """Select each decision's weight set from its bit position and the confidence of the two longest contexts."""
    levels = confidence[0] * np.uint8(len(CONFIDENCE_STEPS) + 1) + confidence[1]
    return levels * np.int64(8) + np.arange(8)


def _mix(inputs: np.ndarray, weights: np.ndarray, gates: np.ndarray) -> np.ndarray:
    return sum(
        column * gate_weights.take(gates)
        for column, gate_weights in zip(inputs, weights)
    )


def _apm_indices(logits: np.ndarray, partial_bytes: np.ndarray) -> np.ndarray:
    return partial_bytes * APM_BUCKETS + (logits + APM_BUCKETS // 2).clip(
        0, APM_BUCKETS - 1
    ).astype(np.int64)


def _initial_weights() -> np.ndarray:
    weights = np.full((N_INPUTS, N_GATES), START_WEIGHT, np.float32)
    weights[-1] = 0
    return weights


def _sums(bins: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
    return np.bincount(bins.ravel(), values.ravel(), n_bins)
